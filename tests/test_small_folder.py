"""The jobs over one small folder of made-up tables, with results written by hand."""

from datetime import datetime

import pytest

from tenderlake.plans import awards, matching, pages
from tenderlake.schemas import TABLES
from tenderlake.sources.tables import table_path

DAY = datetime(2025, 1, 1)
FORM = """<form><input id="PIID" value="{award}"><input id="vendorName" value="{vendor}"><input id="vendorCity" value="Reno">{more}
<table><tr id="vendorDetails" style="{style}"><td></td></tr><tr id="busTypestr"><td><input type="checkbox" checked="true"></td><td>Small Business</td></tr></table></form>"""
SEARCH = """<div class="search-result-counter">Displaying 1 - 1 of 1</div><ul><li class="search-result"><a href="/award/1">x</a>
<div class="search-result-sub-title"><span>Firm:Alder Works Inc</span></div></li></ul>"""
AWARD = """<div class="award-info-wrapper"><span class="open-label">Award Year:</span><span class="open-description">2011</span>
<span class="open-label">Agency:</span><span class="open-description">Navy</span></div>"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))

    def land(table, rows):
        schema = TABLES[table]
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).coalesce(1).write.parquet(table_path(root, table))

    vendors = [("Alder Works, Inc.", "Reno", "NV"), ("Birch Mill", "Elko", "NV"), ("Cedar Yard", None, None), ("Dune Optics", None, "CA"), ("Zyx Qvw", None, None)]
    land("contract_mods", [{"row_ord": k, "url": f"u{k}", "award_id": f"A{k}", "mod_number": "0", "legal_business_name": n, "city": c, "state": s}
                           for k, (n, c, s) in enumerate([*vendors, ("N/A", "Reno", "NV")])])
    companies = [("Alder Works Inc", "Reno", "NV", 2011), ("Birch Mills", "ELKO", "NV", 2012), ("Cedar Yard", None, None, 2013),
                 ("Dune Optics", None, None, 2014), ("Dune Optics", None, None, None), (None, None, None, 2015)]
    land("award_dump", [{"row_ord": k, "company": n, "city": c, "state": s, "award_year": y, "agency": "NASA", "phase": "Phase I", "program": "RDA", "award_amount": 5.5}
                        for k, (n, c, s, y) in enumerate(companies)])
    land("name_overrides", [{"entry_id": 1, "firm": "Cedar Yard", "company": "Cedar Yard", "edited_at": DAY}, {"entry_id": 2, "firm": "Cedar Yard", "company": None, "edited_at": DAY}])
    land("award_search_pages", [{"page_id": 1, "keyword": "Alder Works Inc", "page_no": 0, "fetched_at": DAY, "html": SEARCH}])
    land("award_pages", [{"page_id": 1, "url": "https://awards.example.test/award/1", "fetched_at": DAY, "html": AWARD}])
    old, new = "display:block", "display:none"
    html = [FORM.format(award="A1", vendor="Alder Works, Inc.", style=old, more=""), FORM.format(award="A2", vendor="Elm", style=new, more='<input id="totalObligatedAmount" value="$7.00">'),
            FORM.format(award="A3", vendor="x", style=new, more='<input id="modNumber">'), FORM.format(award="", vendor="x", style=new, more=""),
            FORM.format(award="A5", vendor="x", style=new, more='<input id="totalObligatedAmount">'), "busy"]
    land("contract_pages", [{"fetch_id": k, "url": f"u{k}", "fetched_at": DAY, "http_status": 503 if h == "busy" else 200, "html": h} for k, h in enumerate(html)])
    return root


def rows(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_fetches_are_kept_or_rejected_with_a_reason(spark, folder):
    assert rows(pages.page_reject_split(spark, folder)) == {
        0: (True, None), 1: (True, None), 2: (False, "malformed"), 3: (False, "no_award_id"), 4: (True, None), 5: (False, "status")}


def test_totals_have_a_default_and_old_pages_no_categories(spark, folder):
    got = pages.contract_page_extraction(spark, folder).select("fetch_id", "total_obligated_amount", "business_type")
    assert rows(got) == {0: ("$0.00", ""), 1: ("$7.00", "Small Business"), 4: ("$0.00", "Small Business")}


def test_vendors_of_both_sources(spark, folder):
    got = {tuple(r) for r in pages.union_firms(spark, folder).collect() if r.city == "Reno"}
    assert got == {("Alder Works, Inc.", "Reno", "NV", True, False), ("Alder Works, Inc.", "Reno", None, False, True),
                   ("Elm", "Reno", None, False, True), ("x", "Reno", None, False, True)}


def test_matches_acceptance_and_a_null_override(spark, folder):
    got = {r.legal_business_name: (r.best_company, r.score, r.search_keyword) for r in matching.firm_match_table(spark, folder).collect()}
    assert got.pop("Zyx Qvw")[2] == ""
    assert got == {"Alder Works, Inc.": ("Alder Works Inc", 100, "Alder Works Inc"), "Birch Mill": ("Birch Mills", 95, "Birch Mills"),
                   "Cedar Yard": ("Cedar Yard", 100, None), "Dune Optics": ("Dune Optics", 100, "Dune Optics")}
    final = {r.legal_business_name: (r.final_keyword, r.overridden) for r in matching.manual_override(spark, folder).collect()}
    assert final["Cedar Yard"] == (None, True) and final["Dune Optics"] == ("Dune Optics", False)


def test_all_awards_of_the_best_company(spark, folder):
    got = sorted((r.legal_business_name, r.company, r.award_year or 0) for r in matching.legacy_award_filter(spark, folder).collect() if r.legal_business_name != "Zyx Qvw")
    assert got == [("Alder Works, Inc.", "Alder Works Inc", 2011), ("Birch Mill", "Birch Mills", 2012), ("Cedar Yard", "Cedar Yard", 2013),
                   ("Dune Optics", "Dune Optics", 0), ("Dune Optics", "Dune Optics", 2014)]


def test_firms_without_awards(spark, folder):
    assert rows(awards.missing_firms(spark, folder)) == {"Birch Mill": ("Birch Mills",), "Dune Optics": ("Dune Optics",)}
    assert set(rows(awards.void_firms(spark, folder))) == {"Cedar Yard", "Zyx Qvw"}
    wide = rows(awards.void_candidate_table(spark, folder))
    assert set(wide) == {"Cedar Yard", "Zyx Qvw"} and wide["Cedar Yard"][0] == "Cedar Yard"
    # The folder has four companies, so the fifth column stays empty.
    assert all(sorted(filter(None, top)) == ["Alder Works Inc", "Birch Mills", "Cedar Yard", "Dune Optics"] and top[4] is None for top in wide.values())
