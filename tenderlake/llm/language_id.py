"""Language identification by multilingual mixture inference.

Each language has a character model (``ngrams``) learned from labelled documents. A text is cut into
short runs of four-grams; expectation-maximisation estimates which share of the runs each language wrote.
Starting from the one best language, others join the set only while the likelihood gained exceeds a
penalty per language. The language with the largest share is the prediction, its share the score.

The whole text counts, slice by slice. Nothing but the models is broadcast (see there for their size).
Null texts and texts without a letter are ``und`` with score 0; without any labelled text all are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.common import kept, map_batches, read
from tenderlake.llm.ngrams import Scorer, grams, language_models

RUN = 32
#: Nats that a further language must gain, times the log of the number of runs.
PENALTY = 4.0
STEPS = 30
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def run_scores(text: bytes, score: Scorer) -> np.ndarray:
    """Log likelihood of each run of four-grams (rows) in each language."""
    return np.concatenate([np.add.reduceat(score(part), np.arange(0, len(part), RUN), 0, np.float64) for part in grams(text)])


def proportions(runs: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights of the languages (columns) and the log likelihood they reach."""
    top = runs.max(1, keepdims=True)
    likely = np.exp(runs - top)
    share = np.full(runs.shape[1], 1 / runs.shape[1])
    for _ in range(STEPS):
        joint = likely * share
        new = (joint / joint.sum(1, keepdims=True)).mean(0)
        done = np.abs(new - share).max() < 1e-4
        share = new
        if done:
            break
    return share, float((np.log((likely * share).sum(1)) + top[:, 0]).sum())


def mixture(runs: np.ndarray) -> dict[int, float]:
    """The languages chosen for a text, with their shares."""
    alone = runs.sum(0)
    chosen, reached, shares = [int(alone.argmax())], float(alone.max()), np.ones(1)
    cost = PENALTY * np.log(len(runs) + 1)
    best = runs.max(1)
    while len(chosen) < runs.shape[1] and best.sum() - reached > cost:  # else no further language can pay
        gain = np.maximum(runs - runs[:, chosen].max(1, keepdims=True), 0).sum(0)
        more = [*chosen, int(gain.argmax())]
        new_shares, likelihood = proportions(runs[:, more])
        if gain.max() <= 0 or likelihood - reached <= cost:
            break
        chosen, reached, shares = more, likelihood, new_shares
    return dict(zip(chosen, shares.tolist(), strict=True))


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): language, score and all shares, learned from ``labelled`` (text, lang)."""
    models = docs.sparkSession.sparkContext.broadcast(language_models(labelled))

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if not (text and models.value and has_letter(text)):
                yield doc_id, "und", 0.0, {}
                continue
            score = kept(lambda: Scorer(models.value))
            found = mixture(run_scores(text, score))
            top = max(found, key=found.get)
            yield doc_id, score.langs[top], min(found[top], 1.0), {score.langs[k]: v for k, v in found.items()}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), rows,
                       "doc_id long, lang_pred string, score double, languages map<string,double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, docs.filter(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
