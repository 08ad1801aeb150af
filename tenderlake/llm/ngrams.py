"""Character models of languages: modified Kneser-Ney over four symbols, counted by Spark.

Text is read as bytes folded to 64 symbols (letters keep their identity, capitals, digits and rare signs
share one), so a four-gram packs into 24 bits: that packed number is its hash, and no model can exceed
2^24 entries. Every task adds up its own counts per language, Spark sums them, and each language's model
is made in a task of its own. It consists of sorted hashes with their log probabilities, and of small
direct tables for the shorter contexts that unseen four-grams back off to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.session import ship_package

ORDER, BITS = 4, 6
GRAMS, CONTEXTS = 1 << (ORDER * BITS), 1 << ((ORDER - 1) * BITS)
#: Bytes of text that are worked on at a time.
SLICE = 1 << 21

SIGNS = ".,;:!?'\"-()|#*$%"


def _folding() -> np.ndarray:
    fold = np.full(256, 31, np.uint32)  # other ASCII
    fold[97:123] = np.arange(1, 27)
    fold[65:91] = 27
    fold[48:58] = 28
    fold[[9, 11, 12, 13, 32]] = 29
    fold[10] = 30
    for k, sign in enumerate(SIGNS):
        fold[ord(sign)] = 32 + k
    fold[128:] = 48 + np.arange(128) % 16
    return fold


FOLD = _folding()


def grams(text: bytes) -> Iterator[np.ndarray]:
    """The packed four-grams of a text with a blank around it, in slices of bounded size."""
    for at in range(0, max(len(text), 1), SLICE):
        part = (b"   " if at == 0 else text[at - ORDER + 1:at]) + text[at:at + SLICE] + (b" " if at + SLICE >= len(text) else b"")
        s = FOLD[np.frombuffer(part, np.uint8)]
        yield (s[:-3] << np.uint32(18)) | (s[1:-2] << np.uint32(12)) | (s[2:-1] << np.uint32(6)) | s[3:]


def gram_counts(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over all texts of ``docs`` (lang, text); rows without text or lang add nothing.

    With a column ``weight``, which has few different values, a text adds that to ``n`` for each gram instead of 1.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[tuple[str, float], list[np.ndarray]] = {}
        size = 0

        def add() -> None:
            for (lang, weight), parts in waiting.items():
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                n = n * weight
                if lang in total:
                    keys, where = np.unique(np.concatenate([total[lang][0], keys]), return_inverse=True)
                    n = np.bincount(where, np.concatenate([total[lang][1], n]))
                total[lang] = keys, n
            waiting.clear()

        for batch in batches:
            for lang, weight, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "weight", "text")), strict=True):
                for part in grams(text):
                    waiting.setdefault((lang, weight), []).append(part)
                    size += len(part)
                    if size > 4 * SLICE:
                        add()
                        size = 0
        add()
        for lang, (keys, n) in total.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(keys)), "gram": pa.array(keys.astype(np.int32)), "n": pa.array(n, pa.float64())})

    weight = F.col("weight") if "weight" in docs.columns else F.lit(1.0)
    texts = docs.select("lang", F.col("text").cast("binary"), weight.alias("weight")).filter("lang is not null and text is not null")
    return texts.mapInArrow(count, "lang string, gram int, n double").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def discounts(n: np.ndarray) -> np.ndarray:
    """The amount taken off a count of 0, 1, 2 and more, from how many entries have counts of 1 to 4."""
    one, two, three, four = (max(int((n == k).sum()), 1) for k in (1, 2, 3, 4))
    y = one / (one + 2 * two)
    off = np.array([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three])
    return np.clip(off, [0, 0.05, 0.1, 0.15], [0, 0.9, 1.8, 2.7])


def smoothed(keys: np.ndarray, n: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of ``keys``, and the weight each context leaves to ``lower``, the next shorter order."""
    off = discounts(n)[np.minimum(n, 3)]
    context = keys >> BITS
    total, left = (np.bincount(context, x, len(lower)) for x in (n, off))
    weight = np.where(total > 0, left / np.maximum(total, 1), 1)
    return (n - off) / total[context] + weight[context] * lower[keys & (len(lower) - 1)], weight


def model(keys: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
    """Sorted hashes with log probabilities, log back-off weights, and log probabilities of three symbols."""
    lower = np.full(1, 1 / (1 << BITS))
    orders = [(keys, n)]
    for k in range(ORDER - 1, 0, -1):  # a shorter gram counts once for each symbol seen before it
        orders.append(np.unique(orders[-1][0] & ((1 << k * BITS) - 1), return_counts=True))
    for k, (shorter, seen) in enumerate(reversed(orders[1:]), 1):
        p, weight = smoothed(shorter, seen, lower)
        every = np.arange(1 << k * BITS)
        lower = weight[every >> BITS] * lower[every & (len(lower) - 1)]
        lower[shorter] = p
    p, weight = smoothed(keys, n, lower)
    return {"keys": keys.astype(np.int32), "logp": np.log(p).astype(np.float32), "back": np.log(np.maximum(weight, 1e-9)).astype(np.float32), "lower": np.log(lower).astype(np.float32)}


def language_models(docs: DataFrame) -> dict[str, dict[str, bytes]]:
    """A model for each language of ``docs``, from whole counts of 1 and more; at most 2^24 entries of eight bytes, some 100,000 in practice."""
    def fit(group: pa.Table) -> pa.Table:
        keys, n = group["gram"].to_numpy().astype(np.int64), np.maximum(np.rint(group["n"].to_numpy()), 1).astype(np.int64)
        order = np.argsort(keys)
        return pa.table({"lang": [group["lang"][0].as_py()], **{k: pa.array([v.tobytes()], pa.binary()) for k, v in model(keys[order], n[order]).items()}})

    rows = gram_counts(docs).groupBy("lang").applyInArrow(fit, "lang string, keys binary, logp binary, back binary, lower binary").toLocalIterator()
    return {r["lang"]: {k: bytes(r[k]) for k in ("keys", "logp", "back", "lower")} for r in rows}


class Scorer:
    """Log probabilities of four-grams under every language at once."""

    def __init__(self, models: dict[str, dict[str, bytes]]) -> None:
        self.langs = sorted(models)
        own = [{k: np.frombuffer(v, np.int32 if k == "keys" else np.float32) for k, v in models[lang].items()} for lang in self.langs]
        self.back, self.lower = np.stack([m["back"] for m in own], 1), np.stack([m["lower"] for m in own], 1)
        keys = np.unique(np.concatenate([m["keys"] for m in own]))
        self.row = np.full(GRAMS, len(keys), np.int32)
        self.row[keys] = np.arange(len(keys))
        self.logp = np.vstack([self.backed_off(keys), np.zeros((1, len(own)), np.float32)])
        for k, m in enumerate(own):
            self.logp[self.row[m["keys"]], k] = m["logp"]

    def backed_off(self, keys: np.ndarray) -> np.ndarray:
        return self.back[keys >> BITS] + self.lower[keys & (CONTEXTS - 1)]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """(len(keys), languages)"""
        rows = self.row[keys]
        out = self.logp[rows]
        unseen = rows == len(self.logp) - 1
        if unseen.any():
            out[unseen] = self.backed_off(keys[unseen])
        return out
