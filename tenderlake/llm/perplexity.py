"""Quality rules: plain counts of each text, and perplexity bands per language.

The language models (``ngrams``) and the bands come from all texts that hold a word. Exact copies count as one
text, and near copies share about the weight of one, however many rows hold them. Each run of a text is scored with the model
that fits it best, so mixed texts and missing or wrong language labels do no harm. Each language has a lower band, which
text repeating itself falls under, and an upper one, which noise exceeds: the median of the log perplexity
of its texts by weight, less or more ``BAND`` times their median distance from it.

Texts without a language label share a model and a band of their own, and their language stays null. A text
without a score is judged by the plain rules alone.

Scores are one small row per document; only the bands, a row per language, are broadcast. Null and empty
texts have no words and fail the plain rules; repeated rows are judged alike; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.common import WordHashes, kept, map_batches, read, stored, windows
from tenderlake.llm.ngrams import Scorer, grams, language_models

MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words
#: A text may change its language from one run of this many symbols to the next.
RUN = 128
BAND = 5.0
#: Short texts vary more by chance: a band is wider by so many nats, divided by the root of their length.
SHORT_BAND = 1.0
#: Texts alike in three quarters of their runs of words share at least two of these minima in 95 % of cases.
SKETCHES = np.array([0, 0x5555555555555555, 0x9E3779B97F4A7C15, 0xFF51AFD7ED558CCD], np.uint64)

BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])
CONTINUED = (np.arange(256) & 0xC0) == 0x80
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def text_counts(text: bytes, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines seen before, and words in repeated runs of three."""
    words = text.split()
    if not words:  # a symbol would be a word
        return 0, 0, 0, 0, 0
    each = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    _, run, times = np.unique(windows(hashes.of(words), 3), return_inverse=True, return_counts=True)
    again = np.zeros(len(words) + 1, np.int64)
    if len(run):
        starts = np.flatnonzero(times[run] > 1)
        again[starts] += 1
        np.subtract.at(again, starts + 3, 1)
    return len(words), int(each[~BLANKS & ~CONTINUED].sum()), int(each[SYMBOLS].sum()), len(lines) - len(set(lines)), int((np.cumsum(again[:-1]) > 0).sum())


def text_key() -> Column:
    return F.xxhash64(F.col("text").cast("binary"))


def text_weights(docs: DataFrame) -> DataFrame:
    """(text_key, weight) of every distinct text with a word: 1, or less the more texts share two of its minima.

    Weights are powers of two, so that their sums do not depend on the order of rows.
    """
    minima = [f"m{k}" for k in range(len(SKETCHES))]

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        hashes = WordHashes()
        for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words = hashes.of(text.split())
            if len(words):
                runs = windows(words, min(3, len(words)))
                yield key, *(int((runs ^ seed).min().view(np.int64)) for seed in SKETCHES)

    texts = docs.filter("text is not null").select(text_key().alias("text_key"), F.col("text").cast("binary"))
    distinct = stored(map_batches(texts, rows, "text_key long, " + ", ".join(f"{m} long" for m in minima)).groupBy("text_key").agg(*[F.first(m).alias(m) for m in minima]), "text-minima")
    pairs = distinct.select("text_key", F.explode(F.array(*[F.xxhash64(F.lit(k), *pair) for k, pair in enumerate(combinations(minima, 2))])).alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    alike = pairs.join(shared, "pair", "left").groupBy("text_key").agg(F.coalesce(F.max("n"), F.lit(1)).alias("n"))
    return alike.select("text_key", F.pow(F.lit(2.0), 1 - F.length(F.bin("n"))).alias("weight"))


def distinct_texts(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """(text, lang, weight), a row for each of ``weights``; each task drops its copies before the shuffle. No label becomes ""."""
    rows = docs.select(text_key().alias("text_key"), F.col("text").cast("binary").alias("text"), "lang", F.lit(None).cast("double").alias("weight"))
    marks = weights.select("text_key", F.lit(None).cast("binary").alias("text"), F.lit(None).cast("string").alias("lang"), "weight")
    return (rows.union(marks).groupBy("text_key").agg(F.first("text", ignorenulls=True).alias("text"), F.min("lang").alias("lang"), F.max("weight").alias("weight"))
            .filter("weight is not null").select("text", F.coalesce("lang", F.lit("")).alias("lang"), "weight"))


def middles(rows: DataFrame, value: Column) -> DataFrame:
    """(of, middle): per ``lang`` the median of ``value`` by weight, to four decimals, so that a task holds few values."""
    steps = rows.groupBy(F.col("lang").alias("of"), F.round(value, 4).alias("value")).agg(F.sum(F.greatest(F.col("weight") * (1 << 20), F.lit(1)).cast("long")).alias("times"))
    return steps.filter("value is not null").groupBy("of").agg(F.percentile("value", 0.5, F.col("times")).alias("middle"))


def score_documents(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text, lang): its counts, best-fitting language and log perplexity."""
    models = docs.sparkSession.sparkContext.broadcast(language_models(distinct_texts(docs, weights)))

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        hashes = WordHashes()
        for doc_id, text_key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text")), strict=True):
            counts, lang, nats = text_counts(text or b"", hashes), None, None
            if counts[0] and models.value:
                own = kept(lambda: Scorer(models.value))
                n, best, total = 0, 0.0, np.zeros(len(own.langs))
                for part in grams(text):
                    runs = np.add.reduceat(own(part), np.arange(0, len(part), RUN), 0, np.float64)
                    n, best, total = n + len(part), best + runs.max(1).sum(), total + runs.sum(0)
                lang, nats = own.langs[total.argmax()] or None, -best / n
            yield doc_id, text_key, *counts, lang, nats

    return map_batches(docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("text").cast("binary")), rows,
                       "doc_id long, text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, lang string, nats double")


def judge_quality(docs: DataFrame, band: float = BAND) -> DataFrame:
    """``score_documents`` with the verdicts ``base_failed`` and ``kept``."""
    weights = stored(text_weights(docs), "text-weights")
    scored = stored(score_documents(docs, weights), "quality-scores").withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    passed = (scored.filter("not base_failed").groupBy("text_key").agg(F.first("lang").alias("lang"), F.first("nats").alias("nats"))
              .join(weights, "text_key"))
    medians = stored(middles(passed, F.col("nats")).withColumnRenamed("middle", "median"), "quality-medians")
    centred = passed.join(F.broadcast(medians), F.col("lang").eqNullSafe(F.col("of"))).drop("of")
    widths = middles(centred, F.abs(F.col("nats") - F.col("median"))).select(F.col("of").alias("band_of"), (band * F.col("middle")).alias("width"))
    spread = medians.join(widths, F.col("of").eqNullSafe(F.col("band_of"))).drop("band_of")
    inside = F.abs(F.col("nats") - F.col("median")) <= F.col("width") + SHORT_BAND / F.sqrt("word_chars")
    return scored.join(F.broadcast(spread), F.col("lang").eqNullSafe(F.col("of")), "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).drop("text_key", "of")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", F.exp("nats").alias("perplexity"), "lang")
