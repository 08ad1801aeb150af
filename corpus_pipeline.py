"""Documents to training pieces: filter, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, folder of the tables) and works on all that the one before it kept. The
first four return documents with all their columns, the last one the encoded texts. Rows without doc_id
cannot be named by a verdict, so the filters keep them; rows that share a doc_id go or stay together,
except that near-duplicate removal leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.common import read, stored
from tenderlake.llm.decontaminate import decontaminate
from tenderlake.llm.minhash import link_documents
from tenderlake.llm.perplexity import judge_quality
from tenderlake.llm.piece_sampling import sample_pieces
from tenderlake.llm.secret_scan import redact_secrets


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the plain rules or leave their language's perplexity band."""
    return without(docs, judge_quality(docs).filter("not kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates."""
    kept = without(docs, link_documents(docs).filter("doc_id != component_id"))
    row = "_".join(["row", *docs.columns])  # longer than any column's name, so it is none of them
    return kept.withColumn(row, F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2(F.col("text").cast("binary"), 256)), F.lit(""))).dropDuplicates([row]).drop(row)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return without(docs, decontaminate(docs, read(spark, folder, "benchmark")).filter("contaminated"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return redact_secrets(docs)


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts in sampled pieces."""
    return sample_pieces(docs)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("benchmark_passages", benchmark_passages), ("secrets", secrets), ("encoding", encoding)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
