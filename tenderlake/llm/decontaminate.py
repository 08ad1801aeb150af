"""Benchmark decontamination: mark the places where documents repeat passages of test items.

Every run of ten consecutive item words (an item of fewer words: the whole item) is a pattern of one
Aho-Corasick automaton over normalised text. Each document is scanned once; hits are counted in words
and mapped back to code points of the original text.

The items are a test set, not a corpus, but their number is not assumed: they are read in blocks whose
automaton stays within ``BLOCK_CHARS`` characters, and a document passes block after block, adding up
its hits in its own row. There is no join and no shuffle.

Rows: null or wordless text gives zero words and hits; repeated documents are judged one by one; items
without words match nothing, items without id mark words but are not named; no items, no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.common import kept, map_batches, merged, read

WINDOW_WORDS = 10
#: Characters of patterns in one automaton; a character takes some 50 bytes there.
BLOCK_CHARS = 2_000_000
#: Letters A-Z fold to lower case, other ASCII but digits and letters to a blank; the rest stays.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def item_windows(text: bytes, size: int = WINDOW_WORDS) -> set[str]:
    words = text.translate(FOLDED).decode("latin-1").split(" ")
    words = [w for w in words if w]
    return {f" {' '.join(words[k:k + size])} " for k in range(max(1, len(words) - size + 1))} if words else set()


def pattern_blocks(benchmark: DataFrame, size: int, block_chars: int) -> Iterator[dict[str, list[str]]]:
    """Patterns with the ids of their items, block by block."""
    block: dict[str, list[str]] = {}
    held = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        for pattern in item_windows(bytes(text or b""), size):
            if pattern not in block:
                held += len(pattern)
            block.setdefault(pattern, []).extend([item] if item is not None else [])
        if held >= block_chars:
            yield block
            block, held = {}, 0
    yield block


def automaton(block: dict[str, list[str]]):
    import ahocorasick

    made = ahocorasick.Automaton()
    for pattern, items in block.items():
        made.add_word(pattern, (len(pattern), items))
    made.make_automaton()
    return made


def scan(text: bytes, found) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, word intervals that patterns cover, and the items hit."""
    words = text.translate(FOLDED).split()
    if not words or not len(found):
        return len(words), [], set()
    line = b" " + b" ".join(words) + b" "
    ends, items = [], set()
    for end, (length, ids) in found.iter(line.decode("latin-1")):
        ends.append((end - length + 1, end))
        items.update(ids)
    if not ends:
        return len(words), [], items
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    return len(words), merged(map(tuple, np.searchsorted(blanks, np.array(ends)).tolist())), items


def original_spans(text: bytes, hits: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word intervals as code point intervals of the text as it was."""
    if not hits:
        return []
    word = np.frombuffer(text.translate(FOLDED), np.uint8) != 32
    edge = np.diff(np.concatenate(([False], word, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    points = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [{"start": int(points[starts[a]]), "end": int(points[ends[b - 1]])} for a, b in hits]


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its words, hit words, the items hit and the hit passages."""
    sc = docs.sparkSession.sparkContext
    state = "doc_id long, text binary, n_words long, hits array<struct<a:long,b:long>>, items array<string>, spans array<struct<start:long,end:long>>"
    out = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.lit(None).cast("array<struct<a:long,b:long>>").alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    for block in pattern_blocks(benchmark, size, block_chars):
        sent = sc.broadcast(block)

        def rows(batch: pa.RecordBatch, sent=sent) -> Iterator[tuple]:
            found = kept(lambda: automaton(sent.value))
            for doc_id, text, before, named in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "hits", "items")), strict=True):
                n, hits, items = scan(text or b"", found)
                hits = merged([*hits, *((h["a"], h["b"]) for h in before or ())])
                yield doc_id, text, n, [{"a": a, "b": b} for a, b in hits], sorted(items.union(named or ())), original_spans(text or b"", hits)

        out = map_batches(out.select("doc_id", "text", "hits", "items"), rows, state)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["b"] - h["a"])
    return out.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans", (F.size("hits") > 0).alias("contaminated"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document held against every benchmark item."""
    found = decontaminate(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    named = F.sha2(F.concat_ws(",", "items").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), named.alias("items_sha256"), "contaminated", "spans")
