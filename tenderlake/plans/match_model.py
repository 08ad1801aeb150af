"""How likely a vendor's best company match is the same legal entity, learned from shared entity identifiers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.missing import null_missing
from tenderlake.functions.values import has_text
from tenderlake.plans import matching
from tenderlake.session import cut_lineage
from tenderlake.sources.tables import load

#: One in so many vendor names is held out from learning.
HELD_OUT = 5


def identifiers(rows: DataFrame, name: Column, identifier: str) -> DataFrame:
    """Distinct (name, id) of ``rows`` with an identifier."""
    return null_missing(rows.select(name.alias("name"), F.col(identifier).alias("id")), ["id"]).filter(has_text("id")).distinct()


def label_matches(matches: DataFrame, vendors: DataFrame, companies: DataFrame) -> DataFrame:
    """``matches`` with same_entity: whether vendor and best company share an identifier, NULL where one has none.

    ``vendors``: (name, id) by exact vendor name; ``companies``: (name, id) by match key.
    """
    pairs = matches.select("legal_business_name", matching.vendor_key("best_company").alias("key"), "best_company").distinct()
    held = companies.select(F.col("name").alias("key"), "id")
    shared = (pairs.join(vendors, F.col("legal_business_name") == F.col("name")).join(held, ["key", "id"])
              .select("legal_business_name", "best_company", F.lit(True).alias("shares")).distinct())
    known = (pairs.join(vendors, F.col("legal_business_name") == F.col("name"), "left_semi").join(held, "key", "left_semi")
             .join(shared, ["legal_business_name", "best_company"], "left")
             .select("legal_business_name", "best_company", F.coalesce("shares", F.lit(False)).alias("same_entity")))
    return matches.join(known, ["legal_business_name", "best_company"], "left")


def signs() -> dict[str, Column]:
    """What names, scores and places say about a match, each from 0 to 1."""
    a, b = matching.vendor_key("legal_business_name"), matching.vendor_key("best_company")
    words = [F.array_distinct(F.filter(F.split(k, " "), lambda w: w != "")) for k in (a, b)]
    score = F.col("score") / 100
    return {
        "score": score, "accepted": F.col("accepted"), "certain": F.col("score") > matching.ACCEPT_SCORE, "possible": F.col("score") > matching.LOCATION_SCORE,
        "same_city": F.lower("city") == F.lower("best_city"), "same_state": F.col("state") == F.col("best_state"), "other_state": F.col("state") != F.col("best_state"),
        "edits": F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1)), "first_word": F.get(words[0], F.lit(0)) == F.get(words[1], F.lit(0)),
        "shared_words": F.size(F.array_intersect(*words)) / F.greatest(F.size(F.array_union(*words)), F.lit(1)),
    }


def with_probability(labelled: DataFrame) -> DataFrame:
    """``labelled`` matches with held_out and probability, learned from rows that are known and not held out.

    Where those rows are all alike, or there are none, every match gets their smoothed share of true ones.
    """
    features = signs()
    rows = cut_lineage(labelled.select(
        "legal_business_name", "city", "state", "best_company", "same_entity", (F.pmod(F.xxhash64("legal_business_name"), F.lit(HELD_OUT)) == 0).alias("held_out"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"sign_{k}") for k, c in features.items()]))
    known = rows.filter("not held_out and same_entity is not null")
    n, true = known.agg(F.count("*"), F.count_if("same_entity")).first()
    columns = ["legal_business_name", "city", "state", "best_company", "same_entity", "held_out"]
    if true in (0, n):
        return rows.select(*columns, F.lit((true + 1) / (n + 2)).alias("probability"))
    assembler = VectorAssembler(inputCols=[f"sign_{k}" for k in features], outputCol="signs")
    learner = LogisticRegression(featuresCol="signs", labelCol="label", regParam=0.001)
    model = learner.fit(assembler.transform(known.withColumn("label", F.col("same_entity").cast("double"))))
    # The logistic function of the weighted signs, as a plain expression: rows need no copy of the model.
    weighted = sum((F.lit(float(w)) * F.col(f"sign_{k}") for k, w in zip(features, model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return rows.select(*columns, (1 / (1 + F.exp(-weighted))).alias("probability"))


def match_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vendor's best match with the probability that it is the same entity, to review only doubtful ones."""
    firms, candidates = matching.match_inputs(spark, base_dir)
    vendors = identifiers(load(spark, base_dir, "contract_mods"), F.col("legal_business_name"), "unique_entity_id")
    companies = identifiers(load(spark, base_dir, "award_dump").filter("company is not null"), matching.vendor_key("company"), "uei")
    return with_probability(label_matches(matching.accept(matching.match_rows(firms, candidates)), vendors, companies))
