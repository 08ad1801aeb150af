"""From research awards to contracts: what each vendor was funded with, and what was obligated where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions import values
from tenderlake.functions.missing import null_missing
from tenderlake.operators import rollup
from tenderlake.plans import awards
from tenderlake.plans.contracts import clean_mods
from tenderlake.plans.matching import vendor_key
from tenderlake.schemas import AWARD_COLUMNS
from tenderlake.session import cut_lineage
from tenderlake.sources.tables import load


def award_totals(rows: DataFrame, by: str) -> DataFrame:
    """Per ``by``: number of awards, of second phases, their money and the first year; every row of ``rows`` counts."""
    return rows.groupBy(by).agg(
        F.count("*").alias("n_awards"), F.count_if(F.col("phase") == "Phase II").alias("n_phase2"),
        F.sum(values.money("amount")).alias("award_total"), F.min(values.year("year")).alias("first_award_year"))


def backfilled_totals(joined: DataFrame, dump: DataFrame) -> DataFrame:
    """``award_totals`` of each firm in the backfilled award table, repeated rows counted once.

    ``joined``: firms with their awards before the backfill. The awards of a company are summed up once, and
    never repeated for each firm that they fill.
    """
    special, awarded = awards.is_special(), joined.filter("company is not null and company != ''").select(*AWARD_COLUMNS)
    known, filling = awarded.filter(special).select("firm", "company").distinct(), awards.dump_awards(dump).distinct()
    kept = awarded.filter(~special)
    # A kept row may equal one of those that fill its firm.
    again = known.join(kept.drop("firm").intersect(filling), "company").select(*AWARD_COLUMNS)
    both = award_totals(kept.subtract(again), "firm").unionByName(known.join(award_totals(filling, "company"), "company").drop("company"))
    return both.groupBy("firm").agg(*[F.sum(c).alias(c) for c in ("n_awards", "n_phase2", "award_total")], F.min("first_award_year").alias("first_award_year"))


def funding_history(rolled: DataFrame, award_table: DataFrame) -> DataFrame:
    """``vendor_history`` with the rows of ``award_table`` that have the vendor as firm and a company; repeated rows count once."""
    return vendor_history(rolled, award_totals(award_table.filter("company is not null and company != ''").distinct(), "firm"))


def vendor_history(rolled: DataFrame, funded: DataFrame) -> DataFrame:
    """Per vendor of ``rolled`` (the contract rollup): contracts, research awards, money, and the years between.

    ``funded``: ``award_totals`` by firm. Amounts and dates that cannot be read are left out of sums and minima,
    but their rows count.
    """
    contracts = rolled.filter("legal_business_name is not null").groupBy(F.col("legal_business_name").alias("firm")).agg(
        F.count("*").alias("n_contracts"), F.sum(values.money("total_obligated_amount")).alias("contract_total"), F.min(values.date("signed_date")).alias("first_signed"))
    both = contracts.join(funded, "firm", "left").fillna(0, ["n_awards", "n_phase2", "contract_total", "award_total"])
    return both.select("firm", "n_contracts", "contract_total", "first_signed", "n_awards", "n_phase2", "award_total", "first_award_year",
                       (F.year("first_signed") - F.col("first_award_year")).alias("years_between"))


def firm_funding_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How earlier research awards led to later contracts, per contract vendor."""
    joined = cut_lineage(awards.firm_awards_join(spark, base_dir))
    return vendor_history(rollup.contract_rollup(clean_mods(spark, base_dir)), backfilled_totals(joined, load(spark, base_dir, "award_dump")))


def transitions(dump: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per agency and year of first funding: companies, those with a second phase, those with a contract, and the years between.

    ``dump``: the award dump, whose spellings of a company meet in its match key; ``contracts``: (keyword,
    signed_date) of each contract. Only what happened in the year of first funding or later counts. Years that
    are missing or cannot be read are left out.
    """
    companies = null_missing(dump.select("company", "agency", "phase", "award_year"), ["company"]).withColumn("key", vendor_key("company")).filter("key != ''")
    cohorts = companies.groupBy("agency", "key").agg(
        F.min(F.when(F.col("phase") == "Phase I", F.col("award_year"))).alias("cohort_year"),
        F.max(F.when(F.col("phase") == "Phase II", F.col("award_year"))).alias("last_phase2")).filter("cohort_year is not null")
    signed = contracts.select(vendor_key("keyword").alias("key"), F.year(values.date("signed_date")).alias("signed")).filter("key != '' and signed is not null").distinct()
    # A company has a row per year here, however many contracts it has.
    first = cohorts.join(signed, "key").filter("signed >= cohort_year").groupBy("agency", "key").agg(F.min("signed").alias("signed"))
    return cohorts.join(first, ["agency", "key"], "left").groupBy("agency", "cohort_year").agg(
        F.count("*").alias("n_companies"), F.count_if(F.col("last_phase2") >= F.col("cohort_year")).alias("n_phase2"),
        F.count("signed").alias("n_contract"), F.median(F.col("signed") - F.col("cohort_year")).alias("median_years"))


def transition_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many companies that an agency first funded in a year went on to a second phase and to a contract."""
    rolled = rollup.contract_rollup(clean_mods(spark, base_dir)).select(F.col("legal_business_name").alias("firm"), "signed_date")
    return transitions(load(spark, base_dir, "award_dump"), rolled.join(awards.firm_keywords(spark, base_dir), "firm"))
