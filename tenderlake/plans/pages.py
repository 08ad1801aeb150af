"""Jobs over landed pages: contract detail pages, contract search pages, award search and detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.missing import null_missing
from tenderlake.operators import pages, rollup
from tenderlake.schemas import CONTRACT_COLUMNS
from tenderlake.sources.tables import load, read_table, write_table
from tenderlake.session import work_dir

AWARD_SEARCH_PATH = "/search/award/all/?firm="
CONTRACT_PAGE_SIZE = 30
AWARD_PAGE_SIZE = 10


def parsed_contract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.parse_contract_pages(load(spark, base_dir, "contract_pages"))


def contract_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fetch as a record with ``valid`` and ``reason`` (status, malformed, no_award_id)."""
    return pages.contract_records(parsed_contract_pages(spark, base_dir))


def form_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-valued form fields of every contract page, read by element id."""
    return pages.form_fields(parsed_contract_pages(spark, base_dir))


def layout_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old layout (vendor details row visible) versus new layout, per fetch."""
    return pages.layout_flag(parsed_contract_pages(spark, base_dir))


def checked_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checked category boxes of new-layout pages, one comma-joined list per group."""
    return pages.checked_categories(parsed_contract_pages(spark, base_dir))


def socio_data_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Socio-economic categories from whichever layout the page uses."""
    return pages.socio_data(parsed_contract_pages(spark, base_dir))


def page_reject_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable versus rejected fetches with the reason for each reject. Usable records and rejects
    are written as separate outputs in a fresh run folder."""
    records, _ = write_records(contract_records(spark, base_dir), work_dir(spark, "page-split"))
    return records.select("fetch_id", "valid", "reason")


def valid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return contract_records(spark, base_dir).filter("valid")


def extracted_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid fetches as modification records: fetch_id plus the 28 record columns."""
    return valid_records(spark, base_dir).select("fetch_id", *CONTRACT_COLUMNS)


def write_records(records: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write parsed records in one pass: the contract table under ``valid=true``, the rejects with their reason
    under ``valid=false``. Returns the records as written, and how many pages were read and records extracted."""
    kept = records.select("fetch_id", "fetched_at", *CONTRACT_COLUMNS, "reason", "valid")
    counts = write_table(kept, path, counts={"pages_read": F.count(F.lit(1)), "records_extracted": F.count_if("valid")}, split="valid")
    return records.sparkSession.read.schema(kept.schema).parquet(path), counts


def contract_page_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fetched page parsed and stored once, split into the contract table and the rejects, with an export
    copy (csv) beside them in a fresh run folder; returns the valid records with their text as extracted."""
    root = work_dir(spark, "contract-table")
    records, _ = write_records(contract_records(spark, base_dir), f"{root}/records")
    valid = records.filter("valid")
    write_table(export_contracts(valid), f"{root}/export", "csv")
    return valid.select("fetch_id", *CONTRACT_COLUMNS)


def export_contracts(valid: DataFrame) -> DataFrame:
    """Records as exported: the 28 columns in record order, headers with '-' for '_', and the
    description without the characters spreadsheet sheets reject."""
    return valid.select(*[(pages.export_description(F.col(c)) if c == "description" else F.col(c))
                          .alias(c.replace("_", "-")) for c in CONTRACT_COLUMNS])


def contract_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contract table as the export writes it, one row per usable page fetch."""
    return export_contracts(valid_records(spark, base_dir))


def contract_export_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contract table written as CSV with a header row to a fresh run folder, and read back from there."""
    path = work_dir(spark, "contracts-csv")
    table = valid_records(spark, base_dir).select(*CONTRACT_COLUMNS).withColumnRenamed("dban", "DBAN")
    write_table(table, path, "csv")
    return read_table(spark, path, table.schema, "csv")


def latest_page_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest valid fetch per contract page url, with the number of all fetches of that url."""
    usable = F.when(F.col("valid"), F.struct("fetched_at", "fetch_id"))
    fetches = contract_records(spark, base_dir).filter("url is not null").groupBy("url").agg(F.max(usable).alias("latest"), F.count(F.lit(1)).alias("n_fetches"))
    return fetches.filter("latest is not null").select("url", "latest.fetch_id", "latest.fetched_at", "n_fetches")


def page_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rollup of the records extracted from pages, ordered by fetch_id, from raw page to contract."""
    records = null_missing(extracted_records(spark, base_dir))
    rolled = rollup.contract_rollup(records, order_col="fetch_id", carried=["legal_business_name"])
    return rolled.select("award_id", "ref_idv_id", "mod_count", "total_obligated_amount", "signed_date",
                         "description", "legal_business_name")


def union_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct vendors over the landed export and freshly extracted pages, with their sources."""
    trio = ["legal_business_name", "city", "state"]
    mods = null_missing(load(spark, base_dir, "contract_mods").select(*trio)).withColumn("src", F.lit("mods"))
    fresh = null_missing(extracted_records(spark, base_dir).select(*trio)).withColumn("src", F.lit("pages"))
    both = mods.unionByName(fresh).filter(F.col("legal_business_name").isNotNull())
    return both.groupBy(*trio).agg(F.max(F.col("src") == "mods").alias("in_mods"),
                                   F.max(F.col("src") == "pages").alias("in_pages"))


# ---------------------------------------------------------------- search pages and work lists

def parsed_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.parse_search_pages(load(spark, base_dir, "search_pages"))


def result_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(award id, referenced vehicle) of every result box of the contract search pages."""
    return pages.result_pairs(parsed_search_pages(spark, base_dir))


def contract_detail_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every detail-page link of the contract search pages, in page order."""
    return pages.detail_links(parsed_search_pages(spark, base_dir))


def contract_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct award ids with the sorted set of vehicles each was seen under."""
    return pages.search_index(result_pairs(spark, base_dir))


def contract_query_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-award search queries: one per referenced vehicle, or one bare query when there is none."""
    index = contract_search_index(spark, base_dir)
    rows = index.select("award_id", F.explode_outer("idvs").alias("idv"))
    award_part = F.concat(F.lit("PIID%3A%22"), F.col("award_id"), F.lit("%22"))
    idv_part = F.concat(F.lit("+REF_IDV_PIID%3A%22"), F.col("idv"), F.lit("%22"))
    query = F.when(F.col("idv").isNull(), award_part).otherwise(F.concat(award_part, idv_part))
    return rows.select("award_id", "idv", query.alias("query"))


def result_paging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result offsets to fetch per contract search page: 0, 30, ... up to floor(total/30)*30."""
    parsed = parsed_search_pages(spark, base_dir).filter(F.col("total").isNotNull() & (F.col("total") >= 0))
    last = F.floor(F.col("total") / CONTRACT_PAGE_SIZE).cast("int")
    return parsed.select("page_id", F.explode(F.sequence(F.lit(0), last)).alias("i")) \
        .select("page_id", (F.col("i") * CONTRACT_PAGE_SIZE).cast("int").alias("start"))


def heading_paging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract search page: the total in its second results heading, which a search for one award
    shows even on a short page, and how many result pages that search has."""
    parsed = parsed_search_pages(spark, base_dir)
    n_pages = F.floor(F.col("heading_total") / CONTRACT_PAGE_SIZE) + 1
    return parsed.select("page_id", "heading_total", n_pages.cast("bigint").alias("n_pages"))


def parsed_award_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.parse_award_search_pages(load(spark, base_dir, "award_search_pages"))


def result_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total result count shown on every contract and award search page."""
    contract = parsed_search_pages(spark, base_dir).select(F.lit("contract").alias("source"), "page_id", "total")
    award = parsed_award_search_pages(spark, base_dir).select(F.lit("award").alias("source"), "page_id", "total")
    return contract.unionByName(award)


def award_search_paging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award search pages to fetch per company from the first page's counter, ten results per page."""
    first = parsed_award_search_pages(spark, base_dir).filter((F.col("page_no") == 0) & F.col("total").isNotNull())
    n_pages = F.greatest(F.ceil(F.col("total") / AWARD_PAGE_SIZE), F.lit(1)).cast("int")
    rows = first.select("keyword", F.explode(F.sequence(F.lit(0), n_pages - 1)).alias("page")).distinct()
    base = F.concat(F.lit(AWARD_SEARCH_PATH), F.replace(F.col("keyword"), F.lit("&"), F.lit("%20%26%20")))
    url = F.when(F.col("page") > 0, F.concat(base, F.lit("&page="), F.col("page").cast("string"))).otherwise(base)
    return rows.select("keyword", F.col("page").cast("int").alias("page"), url.alias("url"))


def award_search_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award search results whose firm line names the searched company exactly, with their links."""
    return pages.award_search_links(parsed_award_search_pages(spark, base_dir))


def parsed_award_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.parse_award_pages(load(spark, base_dir, "award_pages"))


def award_label_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label/value pairs of each award detail page that has the award details."""
    return pages.award_label_values(parsed_award_pages(spark, base_dir))


def latest_award_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest fetch with award details per award page url, with the number of all its fetches."""
    parsed = parsed_award_pages(spark, base_dir)
    latest = pages.latest_fetch(parsed.filter("has_wrapper"), "url", "page_id", "fetched_at")
    counts = parsed.groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches"))
    return latest.join(counts, "url")


def extract_awards(links: DataFrame, parsed_awards: DataFrame) -> DataFrame:
    """Join kept search links to every fetch of their detail page and take the award facts."""
    linked = links.select("keyword", F.concat(F.lit(pages.AWARD_BASE_URL), F.col("href")).alias("url"))
    facts = parsed_awards.filter("has_wrapper").select(
        "page_id", "url", "agency", "award_year", "amount", "phase", "program", "contract_id", "duns")
    return linked.join(facts, "url").select(
        "keyword", "page_id", "url", "agency", "award_year", "amount", "phase", "program", "contract_id", "duns")


def award_page_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award facts of each award search result that names the searched company."""
    return extract_awards(award_search_links(spark, base_dir), parsed_award_pages(spark, base_dir))


# ---------------------------------------------------------------- streaming runs over the landed tables

def _stream_source(base_dir: str, name: str) -> str:
    # A one-character glob makes the landed file a file-stream source of its own.
    return f"{base_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def contract_page_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract pages extracted by the streaming job until all landed fetches are processed."""
    from tenderlake.streaming import pages as streams

    root = work_dir(spark, "contract-stream")
    query = streams.start_contract_page_stream(spark, _stream_source(base_dir, "contract_pages"), f"{root}/table",
                                               f"{root}/rejects", f"{root}/checkpoint")
    query.awaitTermination()
    return streams.read_stream_table(spark, f"{root}/table").select(
        "fetch_id", "award_id", "mod_number", "url", "legal_business_name", "total_obligated_amount")


def award_page_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Award pages extracted by the streaming job, each joined with the search links that name its company."""
    from tenderlake.streaming import pages as streams

    root = work_dir(spark, "award-stream")
    query = streams.start_award_page_stream(spark, _stream_source(base_dir, "award_pages"), _stream_source(base_dir, "award_search_pages"),
                                            f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table").select(
        "keyword", "page_id", "url", "agency", "award_year", "amount")
