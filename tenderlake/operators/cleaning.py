"""Deduplication, distinct vendors, first-row dictionaries and last-wins lookups.

All are single aggregations keyed on the natural key; grouping treats NULL as equal to NULL, which
is the rule for repeats and for vendor triples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.names import normalize_name


def dedup_rows(df: DataFrame, ignore: list[str], order_col: str, keep: list[str]) -> DataFrame:
    """Collapse rows equal on every column but ``ignore``; keep the first row's ``keep`` columns.

    Returns ``order_col`` (smallest in the group), ``keep`` of that row and ``copies``.
    """
    keys = [c for c in df.columns if c not in ignore]
    carried = [c for c in keep if c not in keys]
    aggs = [F.min(order_col).alias(order_col), F.count(F.lit(1)).alias("copies")]
    if carried:
        aggs.append(F.min_by(F.struct(*carried), F.col(order_col)).alias("_first"))
    agg = df.groupBy(*keys).agg(*aggs)
    return agg.select(order_col, *[F.col(c) if c in keys else F.col("_first")[c].alias(c) for c in keep],
                      "copies")


def distinct_firms(mods: DataFrame, order_col: str = "row_ord") -> DataFrame:
    """Distinct (legal_business_name, city, state) of rows whose missing values are NULL."""
    return (mods.filter(F.col("legal_business_name").isNotNull())
            .groupBy("legal_business_name", "city", "state")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min(order_col).alias("first_row_ord")))


def company_dictionary(dump: DataFrame, order_col: str = "row_ord") -> DataFrame:
    """One row per normalised company name: company, city, state of its first dump row."""
    rows = dump.filter(F.col("company").isNotNull()).withColumn("norm", normalize_name("company"))
    agg = rows.groupBy("norm").agg(
        F.min_by(F.struct("company", "city", "state", order_col), F.col(order_col)).alias("_f"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.select("norm", "_f.company", "_f.city", "_f.state",
                      F.col("_f")[order_col].alias("first_row_ord"), "n_rows")


def last_wins(df: DataFrame, key: str, value: str, order_col: str) -> DataFrame:
    """One row per ``key``: ``value`` of the row with the largest ``order_col`` (null kept)."""
    return df.groupBy(key).agg(F.max_by(F.col(value), F.col(order_col)).alias(value),
                               F.count(F.lit(1)).alias("n_entries"))


def override_lookup(overrides: DataFrame) -> DataFrame:
    """The manual override sheet reduced to one decision per firm, the later entry winning."""
    return last_wins(overrides, "firm", "company", "entry_id")
