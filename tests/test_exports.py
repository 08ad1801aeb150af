"""The export shapes: dashed contract headers, description sanitising, award headers, CSV round trip."""

import re

from pyspark.sql import functions as F

from tenderlake.operators.pages import export_description
from tenderlake.plans import awards, pages
from tenderlake.schemas import AWARD_COLUMNS, CONTRACT_COLUMNS
from tenderlake.sources.tables import read_table, write_table


def test_contract_export_headers_and_description(spark, odd_dir):
    exported = pages.contract_export(spark, odd_dir)
    assert exported.columns == [c.replace("_", "-") for c in CONTRACT_COLUMNS]
    raw = pages.valid_records(spark, odd_dir).select("description").collect()
    got = exported.select("description").collect()
    want = [None if r[0] is None else re.sub(r"[\\/*?:\[\]]", "", r[0]) for r in raw]
    assert sorted(map(str, (r[0] for r in got))) == sorted(map(str, want))


def test_export_description_removes_only_the_sheet_characters(spark):
    # Made-up descriptions holding every removed character and some kept punctuation.
    texts = ["a\\b/c*d?e:f[g]h", "keep - dashes, commas; and (parens)", "", None, "été [draft]"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(export_description(F.col("d"))).collect()]
    assert got == [None if t is None else re.sub(r"[\\/*?:\[\]]", "", t) for t in texts]


def test_contract_export_csv_round_trip(spark, sf0001, tmp_path):
    exported = pages.contract_export(spark, sf0001)
    path = str(tmp_path / "contracts")
    write_table(exported, path, "csv")
    back = read_table(spark, path, exported.schema, "csv")
    assert back.columns == exported.columns
    assert sorted(map(tuple, back.fillna("").collect())) == sorted(map(tuple, exported.fillna("").collect()))


def test_award_export_headers(spark, sf0001):
    exported = awards.award_export(spark, sf0001)
    assert exported.columns == ["firm", "company", "year", "agency", "amount", "program",
                                "phase", "url", "contract ID", "DUNS"]
    assert exported.count() == awards.firm_award_table(spark, sf0001).select(*AWARD_COLUMNS).count()


def test_award_search_worklist_against_a_direct_count(spark, sf0001):

    from tenderlake.sources.tables import load

    got = {r["keyword"]: (r["url"], r["pages_landed"], r["fetched"])
           for r in awards.award_search_worklist(spark, sf0001).collect()}
    keywords = {r["keyword"] for r in awards.firm_keywords(spark, sf0001).collect() if r["keyword"]}
    counts = {}
    for r in load(spark, sf0001, "award_search_pages").select("keyword").collect():
        counts[r["keyword"]] = counts.get(r["keyword"], 0) + 1
    want = {k: ("/search/award/all/?firm=" + k.replace("&", "%20%26%20"), counts.get(k, 0), counts.get(k, 0) > 0)
            for k in keywords}
    assert got == want


def test_contract_table_comes_back_from_csv_unchanged(spark, odd_dir):
    want = pages.valid_records(spark, odd_dir).select(*CONTRACT_COLUMNS).withColumnRenamed("dban", "DBAN")
    got = pages.contract_export_csv(spark, odd_dir)
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_csv_keeps_hard_text(spark, tmp_path):
    # Made-up text with everything the format itself uses.
    texts = [" padded ", 'a "quoted", part', "back\\slash\\", "two\nlines", "two\r\nlines", "one\rreturn", "", "null", "N/A", "0001", '"', '\\"', "#x", "é<b>"]
    df = spark.createDataFrame([(k, t, "end") for k, t in enumerate(texts)], "k int, t string, last string")
    write_table(df, str(tmp_path / "hard"), "csv")
    got = read_table(spark, str(tmp_path / "hard"), df.schema, "csv").orderBy("k").collect()
    assert [(r.t, r.last) for r in got] == [(t, "end") for t in texts]
