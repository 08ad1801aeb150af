"""Which names belong to one legal entity, judged by the entity identifiers that contracts and award dump share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.missing import null_missing
from tenderlake.functions.values import has_text
from tenderlake.operators.components import components
from tenderlake.plans import awards
from tenderlake.plans.matching import vendor_key
from tenderlake.sources.tables import load


def identified_names(rows: DataFrame, name: str, identifier: str) -> DataFrame:
    """Distinct (name, id) of ``rows``; a missing or blank identifier is NULL, missing names are left out."""
    clean = null_missing(rows.select(F.col(name).alias("name"), F.col(identifier).alias("id")))
    return clean.filter("name is not null").select("name", F.when(has_text("id"), F.col("id")).alias("id")).distinct()


def group_names(vendors: DataFrame, companies: DataFrame) -> DataFrame:
    """Every name of ``vendors`` and ``companies`` (name, id) with its entity.

    Names with one match key or one identifier belong together, over any number of such links. All keys
    that an identifier stands with are linked to the smallest of them, so an identifier that very many
    names share makes as many links as names, not pairs.
    """
    both = vendors.withColumn("contracts", F.lit(True)).union(companies.withColumn("contracts", F.lit(False)))
    rows = both.withColumn("key", vendor_key("name")).filter("key != ''")
    held = rows.filter("id is not null").select("key", "id").distinct()
    links = held.join(held.groupBy("id").agg(F.min("key").alias("first")), "id").filter("key != first").select(F.col("key").alias("a"), F.col("first").alias("b"))
    group = F.coalesce("component", "key").alias("component")
    rows = rows.join(components(links), F.col("key") == F.col("node"), "left").select("name", "id", "contracts", group)

    names = rows.groupBy("component", "name").agg(F.max("contracts").alias("in_contracts"), F.max(~F.col("contracts")).alias("in_awards"))
    n_ids = rows.filter("id is not null").select("component", "id").distinct().groupBy("component").agg(F.count("*").alias("n_ids"))
    entities = names.groupBy("component").agg(F.min("name").alias("entity"), F.count("*").alias("n_names")).join(n_ids, "component", "left")
    return names.join(entities, "component").select("name", "entity", "in_contracts", "in_awards", "n_names", F.coalesce("n_ids", F.lit(0)).cast("long").alias("n_ids"))


def _named(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return (identified_names(load(spark, base_dir, "contract_mods"), "legal_business_name", "unique_entity_id"),
            identified_names(load(spark, base_dir, "award_dump"), "company", "uei"))


def entity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """All vendor and company names, grouped by legal entity, to follow renamed and respelled firms."""
    return group_names(*_named(spark, base_dir))


def check_keywords(keywords: DataFrame, vendors: DataFrame, companies: DataFrame) -> DataFrame:
    """Hold each vendor's search keyword against the companies that share an entity identifier with it.

    ``keywords``: (firm, keyword); ``vendors`` and ``companies``: (name, id). The verdict is 'unknown' without
    such a company, 'missed' without a keyword, and else 'confirmed' or 'contradicted', compared by match key.
    """
    shared = vendors.join(companies.select(F.col("name").alias("company"), "id"), "id")
    found = shared.groupBy("name").agg(F.array_sort(F.collect_set("company")).alias("companies"))
    rows = keywords.filter(has_text("firm")).join(found, F.col("firm") == F.col("name"), "left").select(
        F.col("firm").alias("legal_business_name"), F.coalesce("keyword", F.lit("")).alias("keyword"),
        F.coalesce("companies", F.array().cast("array<string>")).alias("companies"))
    agrees = F.exists("companies", lambda c: vendor_key(c) == vendor_key("keyword"))
    verdict = (F.when(F.size("companies") == 0, "unknown").when(F.col("keyword") == "", "missed")
               .when(agrees, "confirmed").otherwise("contradicted"))
    return rows.withColumn("verdict", verdict)


def match_id_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vendor's search keyword checked by entity identifiers, to find wrong and missed name matches."""
    vendors, _ = _named(spark, base_dir)
    dump = load(spark, base_dir, "award_dump").filter("company is not null")
    # Companies are listed as the dump has them, so only their identifiers are cleaned.
    companies = null_missing(dump.select(F.col("company").alias("name"), F.col("uei").alias("id")), ["id"]).filter(has_text("id")).distinct()
    return check_keywords(awards.firm_keywords(spark, base_dir), vendors, companies)
