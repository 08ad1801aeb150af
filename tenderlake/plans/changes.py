"""What freshly fetched contract pages would change in the contract table, before anything is merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.missing import null_missing
from tenderlake.plans.pages import valid_records
from tenderlake.schemas import CONTRACT_COLUMNS
from tenderlake.sources.tables import load

FIELDS = [c for c in CONTRACT_COLUMNS if c != "url"]


def changed_fields(held: DataFrame, fresh: DataFrame) -> DataFrame:
    """(url, fetch_id, field, old_value, new_value), a row for each field in which ``fresh`` records differ.

    Per url the last row of ``held`` (by row_ord) meets the newest of ``fresh`` (by fetched_at, then
    fetch_id). Missing values equal each other and are NULL. A url that is not held gives one row, with
    field 'url'.
    """
    text = [F.col(c).cast("string").alias(c) for c in FIELDS]
    old = null_missing(held.select("url", "row_ord", *text), FIELDS).groupBy("url").agg(F.max_by(F.struct(*FIELDS), "row_ord").alias("old"))
    new = null_missing(fresh.select("url", "fetch_id", "fetched_at", *text), FIELDS).groupBy("url").agg(
        F.max_by(F.struct("fetch_id", *FIELDS), F.struct("fetched_at", "fetch_id")).alias("new"))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value")) for c in FIELDS])
    differing = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    added = F.array(F.struct(F.lit("url").alias("field"), F.lit(None).cast("string").alias("old_value"), F.col("url").alias("new_value")))
    rows = new.join(old, "url", "left").select("url", F.col("new.fetch_id").alias("fetch_id"), F.explode(F.when(F.col("old").isNull(), added).otherwise(differing)).alias("change"))
    return rows.select("url", "fetch_id", "change.*")


def crawl_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """New records and changed fields of the fetched contract pages, against the landed export."""
    return changed_fields(load(spark, base_dir, "contract_mods"), valid_records(spark, base_dir))
