"""Jobs over the landed modification export and the award dump (no page parsing).

Each job takes the session and the folder holding the landed tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.missing import null_missing
from tenderlake.functions.names import drop_latin1, match_key, normalize_name
from tenderlake.operators import cleaning, rollup
from tenderlake.session import work_dir
from tenderlake.sources.tables import load, write_table

ROLLUP_HEAD = ["award_id", "ref_idv_id", "mod_count", "total_obligated_amount", "signed_date", "description"]


def clean_mods(spark: SparkSession, base_dir: str) -> DataFrame:
    """contract_mods with every missing text token made NULL."""
    return null_missing(load(spark, base_dir, "contract_mods"))


def missing_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award-dump text columns with missing tokens turned into NULL."""
    cols = ["company", "contract", "proposal_award_date", "solicitation_number", "duns", "city", "state"]
    dump = load(spark, base_dir, "award_dump").select("row_ord", *cols)
    return null_missing(dump, cols)


def normalize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct dump companies with their normalised name."""
    companies = load(spark, base_dir, "award_dump").select("company").filter(F.col("company").isNotNull())
    return companies.distinct().select("company", normalize_name("company").alias("norm"))


def match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct dump companies with the key the scorers compare, plus its Latin-1-free form."""
    companies = load(spark, base_dir, "award_dump").select("company").filter(F.col("company").isNotNull())
    return companies.distinct().select(
        "company",
        match_key(normalize_name("company")).alias("key"),
        match_key(normalize_name(drop_latin1("company"))).alias("key_ascii"))


def distinct_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vendors named by the modifications: the input of name matching."""
    mods = clean_mods(spark, base_dir).select("legal_business_name", "city", "state", "row_ord")
    return cleaning.distinct_firms(mods)


def company_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised dump company name -> company, city, state of its first dump row."""
    dump = load(spark, base_dir, "award_dump").select("row_ord", "company", "city", "state")
    return cleaning.company_dictionary(dump).drop("first_row_ord")


def override_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One decision per firm of the manual override sheet; the later entry wins."""
    return cleaning.override_lookup(load(spark, base_dir, "name_overrides"))


def contract_mods_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modification records that landed more than once, collapsed to their first landing."""
    mods = load(spark, base_dir, "contract_mods")
    return cleaning.dedup_rows(mods, ["row_ord", "loaded_at"], "row_ord",
                               ["url", "award_id", "mod_number", "loaded_at"])


def award_dump_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated award-dump rows collapsed to their first row."""
    dump = load(spark, base_dir, "award_dump")
    return cleaning.dedup_rows(dump, ["row_ord"], "row_ord", ["company", "contract", "award_year", "award_amount"])


def ingest_mods(mods: DataFrame) -> DataFrame:
    """Missing tokens made NULL and each row validated: award_id first, then mod_number."""
    clean = null_missing(mods)
    reason = (F.when(F.col("award_id").isNull(), F.lit("no_award_id"))
              .when(F.col("mod_number").isNull(), F.lit("no_mod_number")))
    cols = [c for c in clean.columns if c != "loaded_at"]
    return clean.select(*cols, reason.isNull().alias("valid"), reason.alias("reason"), "loaded_at")


def write_ingest(checked: DataFrame, path: str) -> DataFrame:
    """Valid rows to the clean table ``valid=true`` under ``path``, the others with their reason to the
    quarantine table ``valid=false``, in one write; returns all rows as written."""
    write_table(checked, path, split="valid")
    return checked.sparkSession.read.schema(checked.schema).parquet(path).select(*checked.columns)


def contract_mods_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed modification export read with its declared schema, validated, and written as a
    clean table and a quarantine table in a fresh run folder; returns every row with its check."""
    return write_ingest(ingest_mods(load(spark, base_dir, "contract_mods")), work_dir(spark, "mods-ingest"))


def contract_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per contract and referenced vehicle: the aggregate table, written sorted by the keys
    to a fresh run folder and returned as written."""
    path = work_dir(spark, "contract-rollup")
    write_rollup(rollup.contract_rollup(clean_mods(spark, base_dir)), path)
    return spark.read.parquet(path)


def write_rollup(rolled: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write the aggregate table: key and rollup columns first, sorted by award_id, ref_idv_id; return its rows."""
    out = rolled.select(*ROLLUP_HEAD, *[c for c in rolled.columns if c not in ROLLUP_HEAD])
    return write_table(out.orderBy("award_id", "ref_idv_id"), path, fmt, {"rows": F.count(F.lit(1))})["rows"]


def ordered_distinct_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct descriptions of each contract in first-seen order, with their count."""
    mods = (clean_mods(spark, base_dir).filter(F.col("award_id").isNotNull())
            .select("award_id", F.coalesce(F.col("ref_idv_id"), F.lit("")).alias("ref_idv_id"),
                    F.coalesce(F.col("description"), F.lit("nan")).alias("description"), "row_ord"))
    return rollup.ordered_distinct(mods, ["award_id", "ref_idv_id"], "description", "row_ord")


def vendor_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each contract's vendor name was spelled, in order of first appearance."""
    mods = clean_mods(spark, base_dir).select("award_id", "legal_business_name", "row_ord")
    return rollup.vendor_name_history(mods)


def hot_contract_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rollup of the single contract with the most modification rows."""
    mods = clean_mods(spark, base_dir)
    hot = rollup.largest_group(mods.select("award_id"), "award_id")
    rows = mods.join(F.broadcast(hot), "award_id", "left_semi")
    return rollup.contract_rollup(rows).select(*ROLLUP_HEAD)
