"""Fill-in-the-middle samples: a text cut in three, the middle moved to the end behind marks.

Cuts fall between units of the text: lines, words or sentences. Each character gets a class, and a wavelet
matrix over the classes counts any class in any prefix in constant time. The counts of the classes that end
or begin a unit add up to the number of boundaries before a place, and bisection on that number finds a cut.

The cuts and the order of the parts come from a hash of seed and doc_id, so every run and every cluster makes
the same samples. A text that holds one of the marks stays as it is, since it could not be told from a sample.

Rows: a null text is an empty one, and empty texts stay plain; rows without doc_id are hashed with an empty
one; repeated rows give the same sample each. Columns beyond doc_id and text are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.common import map_batches, read

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

OTHER, WORD, STOP, NEWLINE = range(4)
BLANKS = " \t\v\f\r\n  　"
STOPS = ".!?。！？"
#: Per unit: classes at its boundaries, and whether the boundary comes after such a character or before it.
UNITS = {"lines": ((NEWLINE,), True), "words": ((WORD,), False), "sentences": ((STOP, NEWLINE), True)}

_CLASS = np.zeros(0x10000, np.uint8)
_CLASS[[ord(c) for c in STOPS]] = STOP
_CLASS[ord("\n")] = NEWLINE
_BLANK = np.zeros(0x10000, bool)
_BLANK[[ord(c) for c in BLANKS]] = True


def classes(text: str) -> np.ndarray:
    """One class per character; the first character of a word counts as WORD, unless it ends a sentence."""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 0xFFFF)
    found, blank = _CLASS[codes], _BLANK[codes]
    found[1:][blank[:-1] & ~blank[1:] & (found[1:] == OTHER)] = WORD
    return found


class WaveletMatrix:
    """Symbols of two bits, one packed bit vector per bit; each is stably sorted by the bits above it."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for bit in (1, 0):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate((packed, np.zeros(8 - len(packed) % 8, np.uint8))).view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((bit, words.tolist(), before.tolist(), len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: int, end: int) -> int:
        """How often ``symbol`` stands among the first ``end`` symbols."""
        start = 0
        for bit, words, before, zeros in self.levels:
            ones = [before[at >> 6] + (words[at >> 6] & (1 << (at & 63)) - 1).bit_count() for at in (start, end)]
            start, end = (zeros + n for n in ones) if symbol >> bit & 1 else (start - ones[0], end - ones[1])
        return end - start


class Boundaries:
    """Where the units of a text end: their number ``n``, and the place after the first k of them."""

    def __init__(self, text: str, unit: str) -> None:
        self.kinds, self.after = UNITS[unit]
        self.length = len(text)
        found = classes(text)
        self.matrix = WaveletMatrix(found)
        self.inner = self.count(self.length)
        closed = self.length == 0 or (self.after and found[-1] in self.kinds)
        self.n = self.inner + (not closed)

    def count(self, end: int) -> int:
        return sum(self.matrix.rank(kind, end) for kind in self.kinds)

    def place(self, k: int) -> int:
        if k == 0 or k > self.inner:
            return self.length if k else 0
        return bisect_left(range(self.length + 1), k, key=self.count) - (not self.after)


def sample(text: str, key: str, rate: int, suffix_first: int, unit: str) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of prefix and middle, and the text in that form."""
    found = Boundaries(text, unit)
    digest = sha256(key.encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or any(mark in text for mark in MARKS) or h3 % 100 >= rate:
        return found.n, "plain", None, None, text
    start, end = (found.place(k) for k in sorted((h1 % (found.n + 1), h2 % (found.n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if h4 % 100 < suffix_first:
        return found.n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return found.n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, unit: str = "lines") -> DataFrame:
    """Each document of ``docs`` (doc_id, text) as a sample: doc_id, n, form, prefix_chars, middle_chars, output.

    ``rate`` per cent of the texts are cut; of these, ``suffix_first`` per cent begin with the suffix (form spm)
    and the others with the prefix (psm). All other texts are plain.
    """
    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            yield doc_id, *sample(text or "", f"{seed}:{'' if doc_id is None else doc_id}", rate, suffix_first, unit)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), rows, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that a sample was made from, read from the sample alone."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)), -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    return reduce(lambda other, f: F.when(form == f, F.concat(*(F.get(parts, F.lit(k)) for k in order[f]))).otherwise(other), order, output)


def middle_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample, with digests of the sample and of the text rebuilt from it."""
    made = fill_in_middle(read(spark, folder, "documents"))
    back = restored(F.col("output"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(name) for name, c in (("output_sha256", F.col("output")), ("restored_sha256", back))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
