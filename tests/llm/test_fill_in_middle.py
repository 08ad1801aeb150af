"""Fill-in-the-middle samples against a plain version with regular expressions, on small made-up texts."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tenderlake.llm import fill_in_middle as fim

UNITS = {"lines": r"[^\n]*\n|[^\n]+", "sentences": r"[^.!?。！？\n]*[.!?。！？\n]|[^.!?。！？\n]+"}
TEXTS = [None, "", "\n", "one line", "a\nb\nc\n", "\n\n\nlast", "mark <S> inside\nsecond", "almost <S\n< P>\n<", "naïve 日本語\n𝒳 wide\n" * 3,
         "One. Two! Three? \n Four", "line\n" * 700 + "tail", "a\nb\nc\n"]


def expected(text, doc_id, unit, seed=7, rate=100, suffix_first=50):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    form = "spm" if h[3] % 100 < suffix_first else "psm"
    return len(units), form, len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("unit", "rate"), [("lines", 100), ("lines", 40), ("sentences", 100)])
def test_samples_equal_the_plain_version_and_restore(documents, unit, rate):
    texts = TEXTS * 4
    made = fim.fill_in_middle(documents(texts, form="x", output="y"), rate=rate, unit=unit)
    rows = made.withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:-1] == expected(texts[r.doc_id], r.doc_id, unit, rate=rate)
        assert r.back == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_words_are_cut_at_their_first_letter():
    text = "  two words,  and\nmore "
    found = fim.Boundaries(text, "words")
    places = [found.place(k) for k in range(found.n + 1)]
    assert [text[a:b] for a, b in zip(places, places[1:])] == ["  ", "two ", "words,  ", "and\n", "more "]


def test_ranks_count_every_prefix():
    symbols = fim.np.array([3, 0, 1, 2, 2, 0, 3, 1] * 40, fim.np.uint8)
    matrix = fim.WaveletMatrix(symbols)
    assert all(matrix.rank(s, end) == (symbols[:end] == s).sum() for s in range(4) for end in range(len(symbols) + 1))


def test_long_texts_and_empty_tables(documents):
    text = "def f():\n    return 1\n\n" * 150_000
    (row,) = fim.fill_in_middle(documents([text])).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert row.back == text and row.n == 450_000
    assert fim.fill_in_middle(documents([text]).limit(0)).count() == 0
