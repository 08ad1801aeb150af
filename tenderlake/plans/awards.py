"""Award-table jobs: each matched firm's awards, placeholders, backfill from the dump, void firms
and review candidates.

The keyword of a firm is the final (overridden) search keyword of its latest-seen city row. Its
awards are the extracted award pages found under that keyword; a keyword with no awards becomes a
"special" placeholder, replaced by every dump award of that company. Firms left with nothing get
review candidates ranked by the weighted scorer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.names import drop_latin1, match_key, normalize_name
from tenderlake.operators import topk
from tenderlake.operators.rollup import contract_rollup
from tenderlake.plans import matching, pages
from tenderlake.plans.contracts import clean_mods, write_rollup
from tenderlake.schemas import AWARD_COLUMNS, AWARD_HEADERS
from tenderlake.session import cut_lineage, work_dir
from tenderlake.sources.tables import load, write_table

def _null() -> Column:
    return F.lit(None).cast("string")


def firm_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """One keyword per vendor name: the final keyword of its row with the largest first_row_ord."""
    return last_keywords(matching.decided_matches(spark, base_dir))


def last_keywords(matches: DataFrame) -> DataFrame:
    return matches.groupBy("legal_business_name").agg(
        F.max_by("search_keyword", "first_row_ord").alias("keyword")).withColumnRenamed("legal_business_name", "firm")


def awards_for_keywords(keywords: DataFrame, extracted: DataFrame) -> DataFrame:
    """Firm rows with their extracted awards; placeholders for no keyword or no awards."""
    no_kw = keywords.filter(F.col("keyword").isNull() | (F.col("keyword") == "")).select(
        "firm", *[_null().alias(c) for c in AWARD_COLUMNS[1:]])
    with_kw = keywords.filter(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
    found = with_kw.join(extracted, "keyword", "left").select(
        "firm", F.col("keyword").alias("company"), F.col("award_year").alias("year"), "agency", "amount", "program",
        "phase", "url", "contract_id", "duns")
    return no_kw.unionByName(found)


def firm_awards_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vendor with the awards extracted for its keyword, placeholders where there are none."""
    return awards_for_keywords(firm_keywords(spark, base_dir), pages.award_page_extraction(spark, base_dir))


def is_special(year: str = "year", company: str = "company") -> Column:
    """Names a company but has no award year: to be backfilled from the dump."""
    year, company = F.col(year), F.col(company)
    return company.isNotNull() & (company != "") & (year.isNull() | (year == ""))


def special_awards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award rows that name a company but carry no year."""
    return firm_awards_join(spark, base_dir).filter(is_special()).select("firm", "company", "url")


def amount_text(c: Column) -> Column:
    """An amount as text the way tabular tools print it: Spark's own text below 1e7, and plain digits
    with at least one decimal above (15000000.0, not 1.5E7)."""
    plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,6)").cast("string"), "0+$", ""), "\\.$", ".0")
    return F.when(F.abs(c) >= 1e7, plain).otherwise(c.cast("string"))


def dump_awards(dump: DataFrame) -> DataFrame:
    """The dump's awards as rows of the award table, without a firm."""
    return dump.filter(F.col("company").isNotNull()).select(
        "company", F.col("award_year").cast("string").alias("year"), "agency",
        amount_text(F.col("award_amount")).alias("amount"), "program", "phase", F.lit("").alias("url"),
        F.col("contract").alias("contract_id"), "duns")


def backfill(table: DataFrame, dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace special rows by all dump rows of their company; return (table, rejected specials)."""
    specials = table.filter(is_special())
    keep = table.filter(~is_special())
    awards = dump_awards(dump)
    filled = specials.select("firm", "company").join(awards, "company").select(*AWARD_COLUMNS)
    rejects = specials.join(awards.select("company").distinct(), "company", "left_anti").select("firm", "company", "url")
    return keep.select(*AWARD_COLUMNS).unionByName(filled), rejects


def award_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The award table with placeholders lacking a year replaced by the dump's awards of that
    company; the specials no dump row could fill are written as rejects to a fresh run folder."""
    joined = cut_lineage(firm_awards_join(spark, base_dir))
    table, rejects = backfill(joined, load(spark, base_dir, "award_dump"))
    write_table(rejects, work_dir(spark, "backfill-rejects"))
    return table


def backfilled_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every award of each matched firm, placeholders kept, specials backfilled from the dump."""
    table, _ = backfill(firm_awards_join(spark, base_dir), load(spark, base_dir, "award_dump"))
    return table


def export_awards(table: DataFrame) -> DataFrame:
    """The award table under its export headers, in export order."""
    return table.select(*[F.col(c).alias(AWARD_HEADERS[c]) for c in AWARD_COLUMNS])


def write_award_table(spark: SparkSession, base_dir: str, joined: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the award table with its export headers (csv), and the specials no dump row could fill, from the
    ``joined`` firms and awards; returns the table under its own column names, and its number of rows."""
    table, rejects = backfill(joined, load(spark, base_dir, "award_dump"))
    rows = write_table(export_awards(table), f"{path}/awards", "csv", {"rows": F.count(F.lit(1))})["rows"]
    write_table(rejects, f"{path}/rejects")
    return table, rows


def firm_award_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every award of each matched firm, placeholders kept, specials backfilled from the dump; the
    table and its rejects are written to a fresh run folder."""
    return write_award_table(spark, base_dir, cut_lineage(firm_awards_join(spark, base_dir)), work_dir(spark, "award-table"))[0]


def award_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final award table as the export writes it."""
    return export_awards(backfilled_table(spark, base_dir))


def award_search_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted search keyword: its award search address, and how many of its result pages
    landed (0 for a search never fetched), so unfetched searches can be queued."""
    keywords = (firm_keywords(spark, base_dir).filter(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
                .select("keyword").distinct())
    landed = load(spark, base_dir, "award_search_pages").groupBy("keyword").agg(
        F.count(F.lit(1)).alias("pages_landed"))
    url = F.concat(F.lit(pages.AWARD_SEARCH_PATH), F.replace(F.col("keyword"), F.lit("&"), F.lit("%20%26%20")))
    joined = keywords.join(landed, "keyword", "left")
    n = F.coalesce(F.col("pages_landed"), F.lit(0)).cast("bigint")
    return joined.select("keyword", url.alias("url"), n.alias("pages_landed"), (n > 0).alias("fetched"))


def missing_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendors whose accepted keyword found no extracted award: their search is repeated."""
    keywords = firm_keywords(spark, base_dir).filter(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
    found = pages.award_page_extraction(spark, base_dir).select("keyword").distinct()
    return keywords.join(found, "keyword", "left_anti").select("firm", "keyword")


def void_rows(table: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() | (F.col(c) == "") for c in AWARD_COLUMNS[1:]])


def void_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firms with at least one award-table row that carries nothing but the firm name."""
    table = backfilled_table(spark, base_dir)
    return table.filter(void_rows(table)).select("firm").distinct()


def award_summary(joined: DataFrame, dump: DataFrame) -> DataFrame:
    """Per firm of ``joined``, which has one keyword for each firm: what its rows in the backfilled table add up to.

    The dump's awards are summed up once for each company, and never repeated for each firm that it fills.
    """
    real = F.count_if(F.col("year").isNotNull() & (F.col("year") != ""))
    contract = F.when(F.col("contract_id") != "", F.col("contract_id"))
    awards = dump.filter(F.col("company").isNotNull()).select("company", F.col("award_year").cast("string").alias("year"), F.col("contract").alias("contract_id"))
    filling = awards.groupBy("company").agg(F.count(F.lit(1)).alias("rows"), real.alias("awards"), F.countDistinct(contract).alias("contracts"))
    filled = joined.filter(is_special()).groupBy("firm", "company").agg(F.count(F.lit(1)).alias("times")).join(filling, "company").select(
        "firm", (F.col("times") * F.col("rows")).alias("n_rows"), (F.col("times") * F.col("awards")).alias("n_awards"), F.col("contracts").alias("n_contracts"))
    kept = joined.filter(~is_special())
    counted = kept.groupBy("firm").agg(F.count(F.lit(1)).alias("n_rows"), real.alias("n_awards"), F.lit(0).cast("bigint").alias("n_contracts"))
    # A contract of a kept row counts unless the dump's awards that fill the same firm have it too.
    known = joined.filter(is_special()).select("firm", "company").distinct().withColumnRenamed("company", "filler")
    own = kept.select("firm", contract.alias("contract_id")).filter("contract_id is not null").distinct().join(known, "firm", "left")
    held = awards.select(F.col("company").alias("filler"), "contract_id").distinct()
    new = own.join(held, ["filler", "contract_id"], "left_anti").groupBy("firm").agg(F.count(F.lit(1)).alias("n_contracts")).select(
        "firm", F.lit(0).cast("bigint").alias("n_rows"), F.lit(0).cast("bigint").alias("n_awards"), "n_contracts")
    return filled.unionByName(counted).unionByName(new).groupBy("firm").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_awards", "n_contracts")])


def firm_award_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vendor: award-table rows, real awards, distinct contracts, and whether it is void."""
    joined = cut_lineage(firm_awards_join(spark, base_dir))
    return award_summary(joined, load(spark, base_dir, "award_dump")).withColumn("void", F.col("n_awards") == 0)


# ---------------------------------------------------------------- review candidates for void firms

def review_candidates(dump: DataFrame) -> DataFrame:
    """Distinct normalised dump names, their scorer form, and the original text of their last row."""
    rows = dump.filter(F.col("company").isNotNull()).select("row_ord", "company", normalize_name("company").alias("candidate"))
    return rows.groupBy("candidate").agg(F.max_by("company", "row_ord").alias("company")) \
        .withColumn("cand_p", match_key(drop_latin1("candidate")))


def ranked_candidates(void: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` candidates per void firm by the weighted scorer (ties: candidate in code-point order).

    The exact top-k of ``tenderlake.operators.topk``: pairs are formed inside tasks, and only those that can
    reach a firm's top k are scored.
    """
    firms = void.select(F.col("firm").alias("qid"), match_key(drop_latin1(normalize_name("firm"))).alias("q")).distinct()
    ranked = topk.top_k(firms, candidates.select(F.col("candidate").alias("cid"), F.col("cand_p").alias("k")), k=k)
    return ranked.join(candidates.select(F.col("candidate").alias("cid"), "company"), "cid").select(
        F.col("qid").alias("firm"), F.col("cid").alias("candidate"), "company", "score", "rank")


def void_top5_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each void firm's five best company names with rank and score."""
    ranked = ranked_candidates(void_firms(spark, base_dir), review_candidates(load(spark, base_dir, "award_dump")))
    return ranked.select("firm", F.col("rank").cast("int").alias("rank"), "candidate", "company",
                         F.col("score").cast("int").alias("score"))


def wide_candidates(ranked: DataFrame, void: DataFrame, k: int = 5) -> DataFrame:
    wide = ranked.groupBy("firm").pivot("rank", list(range(1, k + 1))).agg(F.first("company"))
    wide = void.select("firm").join(wide, "firm", "left")
    return wide.select(F.col("firm").alias("company"), *[F.col(str(i)).alias(f"top{i}") for i in range(1, k + 1)])


def void_candidate_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """For firms without any award, the five most similar dump company names for manual review."""
    void = cut_lineage(void_firms(spark, base_dir))
    ranked = ranked_candidates(void, review_candidates(load(spark, base_dir, "award_dump")))
    return wide_candidates(ranked, void)


def run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A full run: the record, rollup, match and award tables are written to a fresh run folder, and their rows
    counted on the way: pages read, records, rejects, contracts, firms, accepted firms, awards."""
    root = work_dir(spark, "full-run")
    _, extracted = pages.write_records(pages.contract_records(spark, base_dir), f"{root}/records")
    contracts = write_rollup(contract_rollup(clean_mods(spark, base_dir)), f"{root}/contracts")
    accepted = F.count_if(F.col("search_keyword") != "")
    matched = write_table(matching.decided_matches(spark, base_dir), f"{root}/matches", counts={"firms": F.count(F.lit(1)), "accepted": accepted})
    joined = cut_lineage(awards_for_keywords(last_keywords(spark.read.parquet(f"{root}/matches")), pages.award_page_extraction(spark, base_dir)))
    _, awards = write_award_table(spark, base_dir, joined, f"{root}/award-table")
    return spark.createDataFrame([
        ("pages_read", extracted["pages_read"]),
        ("records_extracted", extracted["records_extracted"]),
        ("pages_rejected", extracted["pages_read"] - extracted["records_extracted"]),
        ("contracts", contracts),
        ("firms", matched["firms"]),
        ("firms_accepted", matched["accepted"]),
        ("awards_written", awards),
    ], "measure string, n bigint")
