"""Money obligated by contract modifications, by funding agency, vendor state and signing year, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions import values
from tenderlake.functions.missing import null_missing
from tenderlake.operators.cleaning import dedup_rows
from tenderlake.sources.tables import load

LEVELS = ["funding_request", "state", "year"]
CONTRACT = ["award_id", "ref_idv_id"]
TOTAL = "decimal(38,2)"


def obligations(mods: DataFrame) -> DataFrame:
    """One row per group of every choice of ``LEVELS``, named in ``level``; columns not chosen are NULL.

    Rows of ``mods`` that landed again count once. Amounts are added exactly; those that cannot be read are
    counted in ``n_unreadable``. Rows without award_id are left out, and an empty table gives no row.
    """
    once = null_missing(dedup_rows(mods, ["row_ord", "loaded_at"], "row_ord", ["funding_request", "state", "signed_date", "legal_business_name", "obligated_amount", *CONTRACT]))
    rows = once.filter("award_id is not null").withColumn("year", F.year(values.date("signed_date"))).withColumn("amount", values.exact_money("obligated_amount"))
    # The subtotals multiply rows by eight, so the modifications of a contract are added up before.
    contracts = rows.groupBy(*LEVELS, *CONTRACT, "legal_business_name").agg(
        F.count("*").alias("mods"), F.sum("amount").alias("amount"), F.count_if(F.col("amount").isNull()).alias("unreadable"))
    chosen = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in LEVELS])
    totals = contracts.cube(*LEVELS).agg(
        chosen.alias("level"), F.sum("mods").alias("n_mods"), F.count_distinct(F.struct(*CONTRACT)).alias("n_contracts"),
        F.count_distinct("legal_business_name").alias("n_vendors"), F.coalesce(F.sum("amount"), F.lit(0).cast(TOTAL)).cast(TOTAL).alias("obligated"),
        F.sum("unreadable").alias("n_unreadable"))
    return totals.select("level", *LEVELS, "n_mods", "n_contracts", "n_vendors", "obligated", "n_unreadable")


def obligation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Obligated money by funding agency, vendor state and signing year, each modification counted once."""
    return obligations(load(spark, base_dir, "contract_mods"))
