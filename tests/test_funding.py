"""Values read from text and the funding history, on made-up rows."""

from datetime import date

import pytest
from tenderlake.plans import awards, funding


def test_history_of_each_vendor(spark):
    rolled = spark.createDataFrame([("A", "$1,000.00", "05/01/2019"), ("A", "-$200.50", "03/01/2018"), ("A", "unknown", "n/a"), ("B", "1e3", None), (None, "$5", "01/01/2001")],
                                   "legal_business_name string, total_obligated_amount string, signed_date string")
    table = spark.createDataFrame([("A", "Alpha", "2012", "$100.00", "Phase I", "u1"), ("A", "Alpha", "2012", "$100.00", "Phase I", "u1"), ("A", "Alpha", "2020", "1e2", "Phase II", "u2"),
                                   ("A", "Alpha", "soon", "much", "Phase II", "u3"), ("A", None, "1990", "7", "Phase I", "u4"), ("B", "", "1990", "7", "Phase I", "u5"), ("C", "Gamma", "2000", "7", "Phase I", "u6")],
                                  "firm string, company string, year string, amount string, phase string, url string")
    got = {r[0]: tuple(r[1:]) for r in funding.funding_history(rolled, table).collect()}
    assert got == {"A": (3, pytest.approx(799.5), date(2018, 3, 1), 3, 2, pytest.approx(200.0), 2012, 6), "B": (1, 1000.0, None, 0, 0, 0.0, None, None)}


def test_totals_do_not_repeat_the_dump_for_each_firm(spark):
    # Made-up firms: A and B are filled by one company, A also keeps awards, one of them equal to a dump row; C has no dump row, D no company.
    columns = "firm string, company string, year string, agency string, amount string, program string, phase string, url string, contract_id string, duns string"
    special = [(firm, company, None, None, None, None, None, "u", None, None) for firm, company in (("A", "Alpha"), ("A", "Alpha"), ("B", "Alpha"), ("C", "Gamma"), ("D", None))]
    kept = [("A", "Alpha", "2010", "NASA", "100.0", "SBIR", "Phase I", "", "c1", None), ("A", "Alpha", "2009", "NASA", "$7", "SBIR", "Phase II", "u2", "c1", None)]
    joined = spark.createDataFrame(special + kept + kept[1:], columns)
    dump = spark.createDataFrame([("Alpha", 2010, "NASA", 100.0, "SBIR", "Phase I", "c1", None)] * 2 + [("Alpha", 2012, "Navy", 5.0, "STTR", "Phase II", None, "9"), (None, 1999, "Navy", 5.0, "STTR", "Phase II", None, "9")],
                                 "company string, award_year int, agency string, award_amount double, program string, phase string, contract string, duns string")
    got = funding.backfilled_totals(joined, dump)
    assert sorted(map(tuple, got.collect())) == [("A", 3, 2, 112.0, 2009), ("B", 2, 1, 105.0, 2010)]
    table, _ = awards.backfill(joined, dump)
    assert sorted(got.collect()) == sorted(funding.award_totals(table.filter("company is not null").distinct(), "firm").collect())


def test_companies_that_went_on(spark):
    dump = spark.createDataFrame(
        [("Alpha, Inc.", "NASA", "Phase I", 2010), ("ALPHA INC", "NASA", "Phase I", 2012), ("Alpha Inc", "NASA", "Phase II", 2010), ("Alpha Inc", "Navy", "Phase II", 2011),
         ("Beta", "NASA", "Phase I", 2010), ("Beta", "NASA", "Phase II", 2009), ("Beta", "NASA", "Phase I", 2010), ("Gamma", "NASA", "Phase I", 2010), ("Delta", "NASA", "Phase I", None),
         ("Gamma", "Navy", "Phase I", 2020), ("N/A", "NASA", "Phase I", 2010), (None, "NASA", "Phase I", 2010), ("...", "NASA", "Phase I", 2010)],
        "company string, agency string, phase string, award_year int")
    contracts = spark.createDataFrame([("alpha inc", "01/01/2013"), ("Alpha Inc", "01/01/2009"), ("Alpha Inc", "01/01/2015"), ("Gamma", "05/05/2010"), ("Beta", "soon"), ("", "01/01/2013"), (None, "01/01/2013")],
                                      "keyword string, signed_date string")
    got = {tuple(r[:2]): tuple(r[2:]) for r in funding.transitions(dump, contracts).collect()}
    assert got == {("NASA", 2010): (3, 1, 2, 1.5), ("Navy", 2020): (1, 0, 0, None)}
