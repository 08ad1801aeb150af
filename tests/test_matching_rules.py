"""Acceptance, overrides and keywords of made-up vendors, with expected values written by hand."""

from datetime import datetime

import pytest

from tenderlake.functions.similarity import preprocess, token_sort_ratio
from tenderlake.plans import awards, matching, upsert
from tenderlake.sources.tables import table_path


@pytest.mark.parametrize(("score", "city", "branch"), [
    (96, None, "score"), (95, None, "rejected"), (95, "Reno", "location"), (71, "RENO", "location"), (70, "Reno", "rejected"), (71, "Elko", "rejected")])
def test_acceptance(spark, score, city, branch):
    row = spark.createDataFrame([("v", city, "NV", "Company", "Reno", "NV", score)],
                                "legal_business_name string, city string, state string, best_company string, best_city string, best_state string, score int")
    got = matching.accept(row).first()
    assert (got["branch"], got["search_keyword"]) == (branch, "" if branch == "rejected" else "Company")


def test_keywords_of_vendors_without_city_or_state(spark, tmp_path):
    """The latest landed row of a vendor decides, whatever it lacks."""
    mods = [(1, "Alder Works", "Reno", "NV"), (2, "Alder Works", None, None), (3, "Birch Mill", None, "NV"), (4, "Cedar Yard", None, None)]
    spark.createDataFrame(mods, "row_ord long, legal_business_name string, city string, state string").write.parquet(table_path(str(tmp_path), "contract_mods"))
    dump = [(1, "Alder Works", "Reno", "NV"), (2, "Birch Mill", None, None), (3, "Unlike", None, None)]
    spark.createDataFrame(dump, "row_ord long, company string, city string, state string").write.parquet(table_path(str(tmp_path), "award_dump"))
    spark.createDataFrame([(1, "Cedar Yard", "Unlike", datetime(2025, 1, 1))], "entry_id long, firm string, company string, edited_at timestamp_ntz").write.parquet(
        table_path(str(tmp_path), "name_overrides"))
    got = {r["firm"]: r["keyword"] for r in awards.firm_keywords(spark, str(tmp_path)).collect()}
    assert got == {"Alder Works": "Alder Works", "Birch Mill": "Birch Mill", "Cedar Yard": "Unlike"}


def test_names_are_prepared_once(spark, tmp_path):
    """Lower-casing the first letter makes one that a second preparation would delete."""
    a, b = "Ÿ abc", "Ÿ abd"
    spark.createDataFrame([(1, a, b, datetime(2025, 1, 1))], "entry_id long, firm string, company string, edited_at timestamp_ntz").write.parquet(table_path(str(tmp_path), "name_overrides"))
    assert matching.similarity_token_sort(spark, str(tmp_path)).first()["score"] == token_sort_ratio(preprocess(a), preprocess(b)) == 80


def test_an_older_fetch_never_replaces_a_newer_one(spark, tmp_path):
    schema = "url string, award_id string, mod_number string, total_obligated_amount string, legal_business_name string, fetched_at timestamp_ntz, fetch_id long"
    newer, older = (spark.createDataFrame([("u", f"A{day}", "0", "$1.00", "v", datetime(2025, 1, day), day)], schema) for day in (9, 2))
    mods = spark.createDataFrame([(1, "u", "A0", "0", "$1.00", "v")], "row_ord long, url string, award_id string, mod_number string, total_obligated_amount string, legal_business_name string")
    table = str(tmp_path / "table")
    upsert.create_contract_table(mods, table, parts=2)
    for fresh in (newer, older):
        upsert.merge_pages(spark, table, fresh)
        assert upsert.read_contract_table(spark, table).first()["award_id"] == "A9"
