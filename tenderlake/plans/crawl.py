"""How complete a crawl is: result pages that searches still lack, and detail pages that links still wait for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.operators import pages as page_ops
from tenderlake.plans import pages
from tenderlake.session import work_dir
from tenderlake.sources.tables import write_table

#: Parameters of a contract page's address that name its record, in whatever order they stand.
RECORD_PARAMETERS = ["PIID", "modNumber", "idvPIID"]


def coverage(parsed: DataFrame) -> DataFrame:
    """Per query of the ``parsed`` contract search pages: results announced, pages due and offsets not landed.

    The total is the one the latest page shows; each offset counts with its latest page. A query whose pages
    show no total is left out.
    """
    latest = F.struct("fetched_at", "page_id")
    total = F.regexp_extract("heading_text", r"^\s*([0-9]+)\s*$", 1).try_cast("long")
    landed = parsed.withColumn("shown", total).groupBy("query", "start").agg(
        F.max_by(F.size("boxes"), latest).alias("boxes"),
        F.max(F.when(F.col("shown").isNotNull(), F.struct("fetched_at", "page_id", "shown"))).alias("heading"))
    per_query = landed.groupBy("query").agg(F.max("heading").alias("heading"), F.collect_list(F.struct("start", "boxes")).alias("landed")).filter("heading is not null")
    last = F.floor(F.col("heading.shown") / pages.CONTRACT_PAGE_SIZE).cast("int")
    due = F.transform(F.sequence(F.lit(0), last), lambda i: i * pages.CONTRACT_PAGE_SIZE)
    counted = F.filter("landed", lambda p: (p["start"] >= 0) & (p["start"] % pages.CONTRACT_PAGE_SIZE == 0) & (p["start"] <= last * pages.CONTRACT_PAGE_SIZE))
    return per_query.select("query", F.col("heading.shown").alias("total"), (last + 1).cast("long").alias("pages_due"),
                            F.array_except(due, F.col("landed.start")).alias("missing"),
                            F.aggregate(counted, F.lit(0).cast("long"), lambda n, p: n + p["boxes"]).alias("results"))


def search_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contract search with the result pages that are still to be fetched."""
    return coverage(pages.parsed_search_pages(spark, base_dir))


def record_key(url: Column) -> Column:
    """What a contract page's address names. Without an award id it names nothing, so it equals only itself."""
    award, mod, vehicle = (F.regexp_extract(url, f"[?&]{p}=([^&#]*)", 1) for p in RECORD_PARAMETERS)
    return F.struct(award.alias("award"), F.when(award == "", url).otherwise(mod).alias("mod"), vehicle.alias("vehicle"))


def trace(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each distinct link with the search it came from and the state of its fetches.

    ``links``: (page_id, search, link, key), one row per place that shows the link; ``fetches``: (id, fetched_at,
    usable, key). A link is fetched by every fetch with its key.
    """
    shown = links.filter("link is not null").groupBy("link", "key").agg(
        F.min_by("search", "page_id").alias("search"), F.min("page_id").alias("page_id"), F.count("*").alias("n_links"))
    newest = F.when(F.col("usable"), F.struct("fetched_at", "id"))
    fetched = fetches.groupBy("key").agg(F.count("*").alias("n_fetches"), F.max(newest).alias("newest"))
    n = F.coalesce("n_fetches", F.lit(0)).cast("long")
    state = F.when(F.col("newest").isNotNull(), "usable").when(n > 0, "unusable").otherwise("never_fetched")
    return shown.join(fetched, "key", "left").select("link", "search", "page_id", "n_links", n.alias("n_fetches"), F.col("newest.id").alias("fetch_id"), state.alias("state"))


def write_lineage(spark: SparkSession, base_dir: str, lineage_path: str, worklist_path: str) -> DataFrame:
    """Write the lineage of all links, and the links without a usable fetch as the next crawl's work list."""
    contract_links = page_ops.detail_links(pages.parsed_search_pages(spark, base_dir), keep=("query",)).select(
        "page_id", F.col("query").alias("search"), "link", record_key(F.col("link")).alias("key"))
    contract_fetches = pages.contract_records(spark, base_dir).select(
        F.col("fetch_id").alias("id"), "fetched_at", F.col("valid").alias("usable"), record_key(F.col("url")).alias("key")).filter("key.award != ''")
    award_url = F.concat(F.lit(page_ops.AWARD_BASE_URL), F.col("href"))
    award_links = pages.award_search_links(spark, base_dir).select("page_id", F.col("keyword").alias("search"), award_url.alias("link"), award_url.alias("key"))
    award_fetches = pages.parsed_award_pages(spark, base_dir).select(
        F.col("page_id").alias("id"), "fetched_at", F.col("has_wrapper").alias("usable"), F.col("url").alias("key"))
    traced = [trace(*sides).select(F.lit(source).alias("source"), "*") for source, sides in
              (("contract", (contract_links, contract_fetches)), ("award", (award_links, award_fetches)))]
    write_table(traced[0].unionByName(traced[1]), lineage_path)
    lineage = spark.read.parquet(lineage_path)
    write_table(lineage.filter("state != 'usable'").select("source", "link", "search"), worklist_path)
    return lineage


def crawl_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every detail page that search results link to, from its search to its fetches; the table and the next
    crawl's work list are written to a fresh run folder."""
    root = work_dir(spark, "crawl-lineage")
    return write_lineage(spark, base_dir, f"{root}/lineage", f"{root}/worklist")
