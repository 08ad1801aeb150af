"""Page extraction operators: raw landed pages -> typed rows.

Each page type is parsed once by an Arrow UDF that sees only the html column and
returns a struct; every other column stays in the JVM, and all later shaping (defaults, layout
choice, reject reasons, exploding result lists) is native column work. Parsing is per-row and
embarrassingly parallel, so it scales with the number of input partitions.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tenderlake.functions import page_fields
from tenderlake.session import ship_package
from tenderlake.schemas import (AWARD_LABELS, CATEGORY_COLUMNS, CONTRACT_COLUMNS, INPUT_FIELDS, TOTAL_DEFAULT,
                                TOTAL_FIELD)

# Base addresses of the landed contract and award pages; result-page links are relative to them.
CONTRACT_BASE_URL = "https://records.example.test"
AWARD_BASE_URL = "https://awards.example.test"

# Pages of a batch that are parsed before their fields are packed.
AT_ONCE = 256
# Pages for a parsing task, which a Python worker may get in a single batch.
IN_TASK = 2048

_VALUE_COLS = [c for _, c in INPUT_FIELDS] + [TOTAL_FIELD[1]]
CONTRACT_PARSE = T.StructType(
    [T.StructField(c, T.StringType()) for c in _VALUE_COLS]
    + [T.StructField("no_value", T.StringType()),
       T.StructField("award_type", T.StringType()),
       T.StructField("description", T.StringType()),
       T.StructField("has_socio_data", T.BooleanType())]
    + [T.StructField(c, T.StringType()) for c in CATEGORY_COLUMNS]
    + [T.StructField("socio_new", T.StringType()),
       T.StructField("socio_old", T.StringType()),
       T.StructField("parse_error", T.StringType())]
)

SEARCH_PARSE = T.StructType([
    T.StructField("boxes", T.ArrayType(T.StructType([T.StructField("award_id", T.StringType()),
                                                     T.StructField("idv", T.StringType())]))),
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("total", T.LongType()),
    T.StructField("heading_total", T.LongType()),
    T.StructField("heading_text", T.StringType()),
])

AWARD_SEARCH_PARSE = T.StructType([
    T.StructField("total", T.LongType()),
    T.StructField("items", T.ArrayType(T.StructType([T.StructField("position", T.IntegerType()),
                                                     T.StructField("firm_line", T.StringType()),
                                                     T.StructField("href", T.StringType())]))),
])

AWARD_PARSE = T.StructType([T.StructField("has_wrapper", T.BooleanType())]
                           + [T.StructField(c, T.StringType()) for _, c in AWARD_LABELS])


def _safe_contract(html: str) -> dict:
    try:
        out = page_fields.parse_contract_page(html)
    except Exception as exc:
        return {"parse_error": f"{type(exc).__name__}: {exc}"}
    out["no_value"] = ",".join(out["no_value"])
    return out


def _parser(parse: Callable[[str], dict], schema: T.StructType) -> Callable:
    """``parse`` for each page of an Arrow batch. A batch can hold very many pages, so only ``AT_ONCE`` of them
    and their fields are Python objects at a time."""
    kind = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parsed(html: pa.Array) -> pa.Array:
        parts = [pa.array([parse(h) for h in html[i:i + AT_ONCE].to_pylist()], kind) for i in range(0, len(html), AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)
    return parsed


parse_contract_html = _parser(_safe_contract, CONTRACT_PARSE)
parse_search_html = _parser(page_fields.parse_search_page, SEARCH_PARSE)
parse_award_search_html = _parser(page_fields.parse_award_search_page, AWARD_SEARCH_PARSE)
parse_award_html = _parser(page_fields.parse_award_page, AWARD_PARSE)


# Parsing is costly, so each page must be parsed once. Marked non-deterministic, the parsers are
# neither inlined into filters on their output nor pushed below a repartition, where they would run
# a second time.
parse_contract_html = parse_contract_html.asNondeterministic()
parse_search_html = parse_search_html.asNondeterministic()
parse_award_search_html = parse_award_search_html.asNondeterministic()
parse_award_html = parse_award_html.asNondeterministic()


def spread_pages(pages: DataFrame) -> DataFrame:
    """``pages`` evenly over at least as many tasks as the session has cores, each with about ``IN_TASK`` pages at most.

    Parsing runs in Python per page. How many splits a landed file has says little about where its pages are: a
    row group is read by one task, however large, and the other splits that it spans are empty. So the raw pages
    are dealt out by their other columns, in one shuffle. A stream is left as it is.
    """
    if pages.isStreaming:
        return pages
    n = max(pages.sparkSession.sparkContext.defaultParallelism, -(-pages.count() // IN_TASK))
    return pages.repartition(n, *[c for c in pages.columns if c != "html"])


# ---------------------------------------------------------------- contract detail pages

def parse_contract_pages(pages: DataFrame) -> DataFrame:
    """Landed contract pages with their parsed fields as top-level columns (html dropped)."""
    ship_package(pages.sparkSession)
    pages = spread_pages(pages)
    keep = [c for c in pages.columns if c != "html"]
    parsed = pages.select(*keep, parse_contract_html("html").alias("_p"))
    fields = [F.col("_p")[f].alias("p_" + f) for f in CONTRACT_PARSE.fieldNames() if f != "no_value"]
    no_value = F.split(F.coalesce(F.col("_p.no_value"), F.lit("")), ",")
    return parsed.select(*keep, *fields, F.filter(no_value, lambda x: x != "").alias("p_no_value"))


def _value_or_blank(col: str) -> Column:
    return F.coalesce(F.col("p_" + col), F.lit(""))


def reject_reason(parsed: DataFrame) -> Column:
    """'status', 'malformed' (a form input without value attribute), 'no_award_id', or NULL."""
    ids = F.array(*[F.lit(i) for i, _ in INPUT_FIELDS])
    return (F.when(F.col("http_status") != 200, F.lit("status"))
            .when(F.col("p_parse_error").isNotNull(), F.lit("malformed"))
            .when(F.size(F.array_intersect(F.col("p_no_value"), ids)) > 0, F.lit("malformed"))
            .when(_value_or_blank("award_id") == "", F.lit("no_award_id")))


def contract_records(parsed: DataFrame) -> DataFrame:
    """One modification record per parsed page plus ``valid`` and ``reason``.

    Missing inputs give '', a missing total gives '$0.00', category groups are filled only on the
    new layout, socio data comes from whichever layout the page uses.
    """
    has_socio = F.col("p_has_socio_data")
    cols: dict[str, Column] = {c: _value_or_blank(c) for _, c in INPUT_FIELDS}
    cols[TOTAL_FIELD[1]] = F.coalesce(F.col("p_" + TOTAL_FIELD[1]), F.lit(TOTAL_DEFAULT))
    cols["award_type"] = _value_or_blank("award_type")
    cols["description"] = _value_or_blank("description")
    cols["has_socio_data"] = has_socio
    for c in CATEGORY_COLUMNS:
        cols[c] = F.when(~has_socio, F.col("p_" + c)).otherwise(F.lit(""))
    cols["socio_data"] = F.when(has_socio, F.col("p_socio_old")).otherwise(F.col("p_socio_new"))
    cols["url"] = F.col("url")
    reason = reject_reason(parsed)
    extra = [c for c in ("fetch_id", "fetched_at", "http_status") if c in parsed.columns]
    return parsed.select(*extra, *[cols[c].alias(c) for c in CONTRACT_COLUMNS],
                         reason.isNull().alias("valid"), reason.alias("reason"))


def form_fields(parsed: DataFrame) -> DataFrame:
    """Single-valued fields by element id; NULL where the input has no value attribute."""
    def field(element_id: str, col: str) -> Column:
        return (F.when(F.array_contains(F.col("p_no_value"), element_id), F.lit(None))
                .otherwise(_value_or_blank(col)))
    return parsed.select(
        "fetch_id",
        field("PIID", "award_id").alias("award_id"),
        field("idvPIID", "ref_idv_id").alias("ref_idv_id"),
        field("modNumber", "mod_number").alias("mod_number"),
        field("vendorName", "legal_business_name").alias("legal_business_name"),
        field("signedDate", "signed_date").alias("signed_date"),
        F.coalesce(F.col("p_total_obligated_amount"), F.lit(TOTAL_DEFAULT)).alias("total_obligated_amount"),
        _value_or_blank("award_type").alias("award_type"),
        _value_or_blank("description").alias("description"))


def layout_flag(parsed: DataFrame) -> DataFrame:
    return parsed.select("fetch_id", F.coalesce(F.col("p_has_socio_data"), F.lit(True)).alias("has_socio_data"))


def checked_categories(parsed: DataFrame) -> DataFrame:
    """Checked boxes per category group, for new-layout pages only."""
    return (parsed.filter(F.col("p_has_socio_data") == F.lit(False))
            .select("fetch_id", *[F.col("p_" + c).alias(c) for c in CATEGORY_COLUMNS]))


def socio_data(parsed: DataFrame) -> DataFrame:
    has_socio = F.coalesce(F.col("p_has_socio_data"), F.lit(True))
    value = F.when(has_socio, F.col("p_socio_old")).otherwise(F.col("p_socio_new"))
    return parsed.select("fetch_id", F.coalesce(value, F.lit("")).alias("socio_data"))


def export_description(c: Column) -> Column:
    """Description as exported: the characters \\ / * ? : [ ] removed."""
    return F.translate(c, "\\/*?:[]", "")


# ---------------------------------------------------------------- contract search pages

def parse_search_pages(pages: DataFrame) -> DataFrame:
    ship_package(pages.sparkSession)
    pages = spread_pages(pages)
    keep = [c for c in pages.columns if c != "html"]
    return pages.select(*keep, parse_search_html("html").alias("_p")).select(*keep, "_p.*")


def result_pairs(parsed: DataFrame) -> DataFrame:
    """One row per result box: page_id, 1-based position, award id and vehicle (NULL if blank)."""
    return (parsed.select("page_id", F.posexplode("boxes").alias("pos", "box"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("box.award_id").alias("award_id"), F.col("box.idv").alias("idv")))


def detail_links(parsed: DataFrame, base_url: str = CONTRACT_BASE_URL, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per View anchor: page_id, the columns to ``keep``, position, absolute link of the detail page."""
    return (parsed.select("page_id", *keep, F.posexplode("links").alias("pos", "path"))
            .select("page_id", *keep, (F.col("pos") + 1).cast("int").alias("position"),
                    F.concat(F.lit(base_url), F.col("path")).alias("link")))


def search_index(pairs: DataFrame) -> DataFrame:
    """Each distinct award id with the sorted set of non-empty vehicles it was seen under."""
    return (pairs.filter(F.col("award_id").isNotNull())
            .groupBy("award_id")
            .agg(F.array_sort(F.collect_set("idv")).alias("idvs")))


# ---------------------------------------------------------------- award search and detail pages

def parse_award_search_pages(pages: DataFrame) -> DataFrame:
    ship_package(pages.sparkSession)
    pages = spread_pages(pages)
    keep = [c for c in pages.columns if c != "html"]
    return pages.select(*keep, parse_award_search_html("html").alias("_p")).select(*keep, "_p.*")


def award_search_links(parsed: DataFrame) -> DataFrame:
    """Results whose firm line, from its sixth character on, equals the searched keyword exactly."""
    items = parsed.select("page_id", "keyword", F.explode("items").alias("it"))
    kept = items.filter(F.expr("substring(it.firm_line, 6)") == F.col("keyword"))
    return kept.select("page_id", F.col("it.position").alias("position"), "keyword", F.col("it.href").alias("href"))


def parse_award_pages(pages: DataFrame) -> DataFrame:
    ship_package(pages.sparkSession)
    pages = spread_pages(pages)
    keep = [c for c in pages.columns if c != "html"]
    return pages.select(*keep, parse_award_html("html").alias("_p")).select(*keep, "_p.*")


def award_label_values(parsed: DataFrame) -> DataFrame:
    return parsed.filter("has_wrapper").select("page_id", *[c for _, c in AWARD_LABELS])


def latest_fetch(df: DataFrame, key: str, id_col: str, time_col: str) -> DataFrame:
    """Per ``key``: ``id_col`` and ``time_col`` of the latest fetch (ties: larger id)."""
    return df.groupBy(key).agg(F.max_by(F.struct(id_col, time_col), F.struct(time_col, id_col)).alias("_l")) \
        .select(key, F.col("_l")[id_col].alias(id_col), F.col("_l")[time_col].alias(time_col))
