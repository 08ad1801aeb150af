"""Main text of web pages by tag-path ratios.

A page becomes a row of text blocks, each under its path of block elements from the root. Text length,
punctuation and link text are added up per path, because repeated layout (menus, teasers) shares its
paths just as paragraphs of an article do. Each path gets two ratios, text per block and punctuation
per character outside links; they are smoothed over the neighbouring blocks, fused by a product, and
paths above a share of the page's best are content. The text is all that the smallest element around the
whole content holds, or the article or main element around that; its short lines, such as headings, stay. Where
no such element marks the article, lines of links beside its main part go.
Elements that by tag, role or class are menus, headers, footers, sidebars, notices, adverts, forms, scripts,
styles or comments do not count, unless a name or a form is around an article or most of the page.

Pages are independent: one pass, no shuffle. Null, empty and textless pages give an empty text; broken
markup is read as browsers do (unclosed paragraphs end at the next, a cut-off tag is dropped).
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.common import map_batches, read

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(?=/?[a-zA-Z]).*\Z""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
#: Elements that hold no article text.
FURNITURE = frozenset("head nav header footer aside form button select dialog menu svg canvas object audio video".split())
#: Elements that stay inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math meter nobr output picture q ruby rp rt s samp small source span strike strong sub sup time track tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of the same group.
IMPLIED_END = {t: group for group in (frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"td", "th"}), frozenset({"tr"}), frozenset({"option"}), frozenset({"thead", "tbody", "tfoot"})) for t in group}
#: Words in class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent "
    "contentinfo cookie cookies complementary disqus footer gdpr header login menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promoted promotion recommended related replies reviews search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription teaser teasers toolbar widget".split())
#: Words that may stand at the end of such a name.
NEUTRAL_NAMES = frozenset("area bar block body box container content inner item list section wrapper".split())
#: A name that begins so, as in "has-sidebar", says something about the element around.
ABOUT_OTHERS = frozenset("has hide no not show with without".split())
#: The header of these holds the headline.
HEADED = frozenset("article content entry page post story".split())
LINES = frozenset("p li td th dt dd h1 h2 h3 h4 h5 h6 blockquote pre figcaption caption".split())
ARTICLE = frozenset("article main".split())

PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،।]")
HEADING = re.compile(r"/h[1-6]$")
BY_NAME, BY_TAG = 1, 2
SHARE_OF_BEST = 0.1
#: Without an article element, lines of links go outside the smallest element with this share of the content.
SHARE_OF_CORE = 0.9


@dataclass
class Block:
    text: str
    path: str
    inside: tuple[int, ...]
    linked: int


def is_named_furniture(attributes: str) -> bool:
    """Whether a class, id or role begins or ends with a word for page furniture, or the element is hidden."""
    for value in (a or b or c for a, b, c in NAMES.findall(attributes)):
        for name in value.split():
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
            while len(words) > 1 and words[-1] in NEUTRAL_NAMES:
                words.pop()
            if words and not (words[0] in ABOUT_OTHERS or words[-1] == "header" and HEADED & set(words)) and FURNITURE_NAMES & {words[0], words[-1]}:
                return True
    return bool(HIDDEN.search(attributes))


def furniture(tag: str, attributes: str, inside: list[str]) -> int:
    """0 for an element that may hold article text, ``BY_NAME`` or ``BY_TAG`` for page furniture."""
    if tag in FURNITURE:
        return BY_NAME if tag == "form" else 0 if tag == "header" and any(t in ARTICLE for t in inside) else BY_TAG
    if not attributes or tag in ("html", "body", "article", "main"):
        return 0
    return BY_NAME * is_named_furniture(attributes)


def blocks(page: str) -> list[Block]:
    """Text blocks outside page furniture, in page order."""
    found, wrappers = parsed(page, frozenset())
    return parsed(page, wrappers)[0] if wrappers else found


def parsed(page: str, wrappers: frozenset[int]) -> tuple[list[Block], frozenset[int]]:
    """Text blocks, and the places of elements that are named as furniture but are around the article.

    Those are around an article or main element (one inside another article is a comment), or around most of
    the text while no other article or main element has a claim to it. ``wrappers`` count as plain elements.
    """
    out: list[Block] = []
    tags: list[str] = []
    ids: list[int] = []
    dropped: list[int] = []
    parts: list[str] = []
    #: Per named element: its place, the text and articles before it and up to its end, and the articles around it.
    named: dict[int, list[int]] = {}
    linked = size = articles = free = 0
    in_link = False

    def leave(k: int) -> None:
        for place in ids[k:]:
            if place in named:
                named[place][2:4] = size, articles
        del tags[k:], ids[k:], dropped[k:]

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            out.append(Block(text, "/".join(tags), tuple(ids), linked))
        parts.clear()
        linked = 0

    def shown(text: str) -> None:
        nonlocal linked, size
        if not (dropped and dropped[-1] == BY_TAG):
            size += len(text.strip())
        if text and not (dropped and dropped[-1]):
            parts.append(text)
            linked += len(text) * in_link

    at = 0
    while at < len(page):
        m = TOKEN.search(page, at)
        shown(page[at:m.start() if m else len(page)])
        if not m:
            break
        place, at, ending, tag = m.start(), m.end(), m[1], (m[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not ending:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag in INLINE and not (dropped and dropped[-1]) and (ending or tag in VOID or place in wrappers or not furniture(tag, m[3], tags)):
            in_link = not ending if tag == "a" else in_link
            if tag in ("br", "img"):
                parts.append(" ")
            if not (ending and tag in tags):
                continue
        if tag in VOID:
            if tag == "hr":
                close()
            continue
        if ending:
            if tag in tags:
                close()
                leave(len(tags) - 1 - tags[::-1].index(tag))
            continue
        if tag in INLINE and dropped and dropped[-1]:
            continue
        close()
        last = tags[-1] if tags else ""
        if last == "p" and tag not in INLINE or last in IMPLIED_END.get(tag, ()):
            leave(len(tags) - 1)
        kind, around = 0 if place in wrappers else furniture(tag, m[3], tags), dropped[-1] if dropped else 0
        if kind == BY_NAME and around != BY_TAG:
            named[place] = [size, articles, 0, 0, sum(t in ARTICLE for t in tags)]
        if tag in ARTICLE and around != BY_TAG and "article" not in tags and not is_named_furniture(m[3]):
            articles += 1
        free += tag in ARTICLE and not around
        dropped.append(max(kind, around))
        tags.append(tag)
        ids.append(place)
    close()
    leave(0)
    return out, frozenset(place for place, (before, earlier, after, later, outer) in named.items()
                          if later > earlier or 2 * (after - before) > size and free == outer)


def main_text(page: str | None) -> str:
    """The article of one page, a line for each block."""
    found = blocks(page or "")
    if not found:
        return ""
    length = np.array([len(b.text) for b in found], float)
    marks = np.array([len(PUNCTUATION.findall(b.text)) for b in found], float)
    linked = np.minimum([b.linked for b in found], length)
    paths, path = np.unique([b.path for b in found], return_inverse=True)
    count = np.bincount(path)
    chars, plain = np.bincount(path, length), np.bincount(path, length - linked)
    ratios = np.stack([plain / count, (np.bincount(path, marks) + 1) * plain / chars ** 2 * count])[:, path]
    padded = np.pad(ratios, ((0, 0), (1, 1)), mode="edge")
    smooth = (padded[:, :-2] + 2 * padded[:, 1:-1] + padded[:, 2:]) / 4
    score = np.bincount(path, smooth[0] * np.minimum(smooth[1], 0.05)) / count
    if not score.max() > 0:
        return ""
    content = (score >= SHARE_OF_BEST * score.max())[path]
    # The text is around a paragraph, never the paragraph itself.
    around = [b.inside[:-1] if b.path.rpartition("/")[2] in LINES else b.inside for b in found]
    holding = [a for a, is_content in zip(around, content, strict=True) if is_content]
    whole = os.path.commonprefix([min(holding), max(holding)])
    tags = found[int(content.argmax())].path.split("/")[:len(whole)]
    article = max((k for k, tag in enumerate(tags) if tag in ARTICLE), default=None)
    if article is not None:
        # Paths that hold mostly links are menus here too, but a headline may be a link.
        listed = (2 * plain < chars)[path]
        return "\n".join(b.text for b, is_listed in zip(found, listed, strict=True)
                         if b.inside[:article + 1] == whole[:article + 1] and not (is_listed and not HEADING.search(b.path)))
    inside: Counter[int] = Counter()
    for places, size in zip(holding, length[content], strict=True):
        inside.update(dict.fromkeys(places, size))
    core = max((k for k, size in inside.items() if size >= SHARE_OF_CORE * length[content].sum()), default=None)
    menu = (linked > length / 2) & ~content
    return "\n".join(b.text for b, is_menu in zip(found, menu, strict=True) if b.inside[:len(whole)] == whole and (not is_menu or core is None or core in b.inside))


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page of ``pages`` (page_id, url, html): the text of its article."""

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for page_id, url, page in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
            text = main_text(page)
            yield page_id, url, text, len(text)

    return map_batches(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")), rows,
                       "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_text(read(spark, folder, "pages"))
