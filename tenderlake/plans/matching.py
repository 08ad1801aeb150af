"""Vendor-to-company matching jobs: best match, acceptance, manual overrides, scorer reports.

Vendors are the distinct legal names of the modification export; candidates are the award-dump
companies reduced to the first row per match key. Matching compares match keys with the
sequence-matching ratio (query = vendor) through the exact block comparison of
``tenderlake.operators.fuzzy``: each distinct key is matched once, and few pairs are scored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions import similarity
from tenderlake.functions.names import match_key, match_key_ascii, normalize_name
from tenderlake.operators import cleaning, fuzzy
from tenderlake.plans.contracts import clean_mods
from tenderlake.session import ship_package, work_dir
from tenderlake.sources.tables import load, write_table

ACCEPT_SCORE = 95
LOCATION_SCORE = 70


def vendor_key(c: Column | str) -> Column:
    return match_key(normalize_name(c))


def company_candidates(dump: DataFrame) -> DataFrame:
    """One candidate per match key: company, city, state of the earliest dump row with that key."""
    rows = dump.filter(F.col("company").isNotNull()).select(
        "row_ord", "company", "city", "state", vendor_key("company").alias("k"))
    return (rows.groupBy("k").agg(F.min_by(F.struct("row_ord", "company", "city", "state"), F.col("row_ord")).alias("f"))
            .select("k", F.col("f.row_ord").alias("cid"), F.col("f.row_ord").alias("ord"),
                    F.col("f.company").alias("company"), F.col("f.city").alias("city"), F.col("f.state").alias("state")))


def best_companies(names: DataFrame, candidates: DataFrame, above: int | None = None) -> DataFrame:
    """Per distinct ``legal_business_name``: best company, its city and state, and the score."""
    keyed = names.select("legal_business_name").distinct().withColumn("q", vendor_key("legal_business_name"))
    best = fuzzy.best_match(keyed.select(F.col("q").alias("qid"), "q").distinct(),
                            candidates.select("cid", "k", "ord"), above=above)
    chosen = best.join(candidates.select("cid", "company", "city", "state"), "cid")
    return keyed.join(chosen, keyed.q == chosen.qid).select(
        "legal_business_name", "company", "city", "state", F.col("score").cast("int").alias("score"))


def match_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    firms = cleaning.distinct_firms(clean_mods(spark, base_dir).select("legal_business_name", "city", "state", "row_ord"))
    return firms, company_candidates(load(spark, base_dir, "award_dump"))


def best_company_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vendor name with its most similar dump company (no cut-off; earliest row wins ties)."""
    firms, candidates = match_inputs(spark, base_dir)
    return best_companies(firms, candidates)


def best_match_min70(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best matches that can be accepted (score > 70); pairs that cannot reach that are never scored."""
    firms, candidates = match_inputs(spark, base_dir)
    return best_companies(firms, candidates, above=LOCATION_SCORE)


def accept(matches: DataFrame) -> DataFrame:
    """Add accepted, search_keyword and branch: score > 95, or > 70 with the same city and state."""
    by_score = F.col("score") > ACCEPT_SCORE
    by_place = ((F.col("score") > LOCATION_SCORE) & (F.lower("city") == F.lower("best_city"))
                & (F.col("state") == F.col("best_state")))
    accepted = F.coalesce(by_score | by_place, F.lit(False))
    return matches.select(
        "*", accepted.alias("accepted"),
        F.when(accepted, F.col("best_company")).otherwise(F.lit("")).alias("search_keyword"),
        F.when(F.coalesce(by_score, F.lit(False)), F.lit("score")).when(accepted, F.lit("location"))
        .otherwise(F.lit("rejected")).alias("branch"))


def apply_overrides(table: DataFrame, overrides: DataFrame, keyword: str = "search_keyword",
                    out: str = "search_keyword") -> DataFrame:
    """The override sheet's decision replaces ``keyword`` for listed firms, a NULL decision included."""
    lookup = cleaning.override_lookup(overrides).select(
        F.col("firm").alias("legal_business_name"), F.col("company").alias("_override"), F.lit(True).alias("_hit"))
    joined = table.join(lookup, "legal_business_name", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    value = F.when(hit, F.col("_override")).otherwise(F.col(keyword))
    return joined.withColumn(out, value).withColumn("overridden", hit).drop("_override", "_hit")


def match_rows(firms: DataFrame, candidates: DataFrame) -> DataFrame:
    """Vendor triples with their best company, before acceptance."""
    best = best_companies(firms, candidates).select(
        "legal_business_name", F.col("company").alias("best_company"), F.col("city").alias("best_city"),
        F.col("state").alias("best_state"), "score")
    return firms.select("legal_business_name", "city", "state", "first_row_ord").join(best, "legal_business_name")


MATCH_COLUMNS = ["legal_business_name", "city", "state", "best_company", "best_city", "best_state", "score",
                 "search_keyword"]


def decided_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor triples with ``first_row_ord`` and the search keyword that acceptance and overrides leave."""
    firms, candidates = match_inputs(spark, base_dir)
    return apply_overrides(accept(match_rows(firms, candidates)), load(spark, base_dir, "name_overrides"))


def match_table(firms: DataFrame, candidates: DataFrame, overrides: DataFrame) -> DataFrame:
    accepted = accept(match_rows(firms, candidates))
    return apply_overrides(accepted, overrides).select(*MATCH_COLUMNS)


def built_match_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The match table as a plan, not written."""
    firms, candidates = match_inputs(spark, base_dir)
    return match_table(firms, candidates, load(spark, base_dir, "name_overrides"))


def firm_match_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vendor triple matched, accepted by score and location, then overridden by the sheet;
    the match table is written to a fresh run folder and returned as written."""
    path = work_dir(spark, "match-table")
    write_match_table(built_match_table(spark, base_dir), path)
    return spark.read.parquet(path)


def write_match_table(table: DataFrame, path: str) -> None:
    write_table(table.select(*MATCH_COLUMNS), path)


def match_accept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acceptance decision of every vendor's best match, with the branch that decided it."""
    firms, candidates = match_inputs(spark, base_dir)
    return accept(match_rows(firms, candidates)).select(
        "legal_business_name", "city", "state", "accepted", "search_keyword", "branch")


def manual_override(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted keywords of all vendors after the manual override sheet."""
    firms, candidates = match_inputs(spark, base_dir)
    accepted = accept(match_rows(firms, candidates))
    final = apply_overrides(accepted, load(spark, base_dir, "name_overrides"), out="final_keyword")
    return final.select("legal_business_name", "city", "state", "final_keyword", "overridden")


def resume_match_table(spark: SparkSession, base_dir: str, partial: DataFrame) -> DataFrame:
    """Finish a match table from a partial one: reuse its rows, score only the firms it lacks.

    ``partial`` holds rows an earlier stopped run wrote (at least the firm triple, best company,
    best city and state, and score). Overrides are applied again to every row.
    """
    firms, candidates = match_inputs(spark, base_dir)
    trio = ["legal_business_name", "city", "state"]
    done = (partial.select(*trio, "best_company", "best_city", "best_state", "score")
            .dropDuplicates(trio).alias("done"))
    firms = firms.alias("firms")
    same = reduce(lambda a, b: a & b, [F.col(f"done.{c}").eqNullSafe(F.col(f"firms.{c}")) for c in trio])
    done, todo = done.join(firms, same, "left_semi"), firms.join(done, same, "left_anti")
    fresh = match_rows(todo, candidates)
    rows = done.unionByName(fresh.select(*done.columns))
    table = apply_overrides(accept(rows), load(spark, base_dir, "name_overrides"))
    return table.select("legal_business_name", "city", "state", "best_company", "score", "search_keyword")


def resume_match_table_at(spark: SparkSession, base_dir: str, partial_path: str, out_path: str) -> DataFrame:
    """Read the partial match table a stopped run left at ``partial_path``, complete it, write the
    completed table to ``out_path`` (a new folder: a table is never rewritten while being read)
    and return it as written."""
    table = resume_match_table(spark, base_dir, spark.read.parquet(partial_path))
    write_table(table, out_path)
    return spark.read.parquet(out_path)


def legacy_award_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vendor's best company joined to all dump awards of that company; unmatched vendors appended."""
    mods = clean_mods(spark, base_dir).select("legal_business_name").filter(F.col("legal_business_name").isNotNull())
    dump = load(spark, base_dir, "award_dump")
    best = best_companies(mods.distinct(), company_candidates(dump))
    awards = dump.filter(F.col("company").isNotNull()).select(
        "company", "agency", "award_year", "award_amount", "program", "phase")
    matched = best.join(awards, "company").select(
        "legal_business_name", "company", F.col("score").alias("fuzz_score"), "agency", "award_year",
        "award_amount", "program", "phase")
    unmatched = mods.distinct().join(best, "legal_business_name", "left_anti").select(
        "legal_business_name", F.lit(None).cast("string").alias("company"), F.lit(0).alias("fuzz_score"),
        F.lit(None).cast("string").alias("agency"), F.lit(None).cast("int").alias("award_year"),
        F.lit(None).cast("double").alias("award_amount"), F.lit(None).cast("string").alias("program"),
        F.lit(None).cast("string").alias("phase"))
    return matched.unionByName(unmatched)


def near_duplicate_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of dump company keys (a < b) whose ratio is at least 90: near spellings to clean up."""
    dump = load(spark, base_dir, "award_dump").filter(F.col("company").isNotNull())
    keys = dump.select(vendor_key("company").alias("k")).distinct().filter(F.col("k") != "")
    keyed = keys.select(F.xxhash64("k").alias("id"), "k")
    return fuzzy.threshold_pairs(keyed, 90)


PRUNING_REPORT = "step string, queries bigint, pairs_formed bigint, pairs_scored bigint, all_pairs bigint"


def match_pruning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the vendor x company pair space the exact best match forms and scores, step by step.

    Per step (first guess, best match): vendor keys, pairs left by what is quickly told of all, pairs scored, and the
    number of all pairs. The best match itself is the one best_company_match computes.
    """
    firms, candidates = match_inputs(spark, base_dir)
    keys = firms.select(vendor_key("legal_business_name").alias("q")).distinct()
    steps: list[dict] = []
    fuzzy.best_match(keys.select(F.col("q").alias("qid"), "q"), candidates.select("cid", "k", "ord"), report=steps)
    return spark.createDataFrame(steps, PRUNING_REPORT)


# ---------------------------------------------------------------- scorer reports over the override sheet

def _override_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    return load(spark, base_dir, "name_overrides").filter(F.col("company").isNotNull()).select("entry_id", "firm", "company")


def similarity_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratio of firm and company as written, and after match-key processing."""
    pairs = _override_pairs(spark, base_dir)
    return pairs.select("entry_id", similarity.ratio_udf("firm", "company").alias("score"),
                        similarity.ratio_udf(vendor_key("firm"), vendor_key("company")).alias("score_p"))


def _prepared_scores(spark: SparkSession, base_dir: str, udf) -> DataFrame:
    pairs = _override_pairs(spark, base_dir)
    return pairs.select("entry_id", udf(*(F.coalesce(match_key_ascii(c), F.lit("")) for c in ("firm", "company"))).alias("score"))


def similarity_partial(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the shorter processed name fits inside the longer one."""
    return _prepared_scores(spark, base_dir, similarity.partial_ratio_udf)


def similarity_token_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratio after sorting the words of both processed names."""
    return _prepared_scores(spark, base_dir, similarity.token_sort_ratio_udf)


def similarity_token_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best ratio among the shared-word and differing-word combinations."""
    return _prepared_scores(spark, base_dir, similarity.token_set_ratio_udf)


def similarity_weighted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted best-of score that ranks review candidates."""
    return _prepared_scores(spark, base_dir, similarity.weighted_ratio_udf)
