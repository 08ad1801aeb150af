"""Matches labelled by shared identifiers and their learned probability, on made-up vendors."""

from tenderlake.plans.match_model import label_matches, with_probability

MATCH = "legal_business_name string, city string, state string, best_company string, best_city string, best_state string, score int, accepted boolean"


def test_labels_need_identifiers_on_both_sides(spark):
    names = [("Alder", "ALDER"), ("Birch", "Birch, Inc."), ("Cedar", "Cedar"), ("Dune", "Dune")]
    matches = spark.createDataFrame([(a, city, None, b, None, None, 90, False) for a, b in names for city in ("Reno", None)], MATCH)
    vendors = spark.createDataFrame([("Alder", "1"), ("Alder", "2"), ("Birch", "3"), ("Cedar", "4")], "name string, id string")
    companies = spark.createDataFrame([("alder", "2"), ("alder", "9"), ("birch inc", "1"), ("dune", "4")], "name string, id string")
    got = sorted((r.legal_business_name, r.same_entity) for r in label_matches(matches, vendors, companies).collect())
    assert got == [("Alder", True)] * 2 + [("Birch", False)] * 2 + [("Cedar", None)] * 2 + [("Dune", None)] * 2


def test_probability_follows_the_signs(spark):
    rows = [(f"Firm {k}", "Reno", "NV", f"Firm {k}" if k % 2 else "Other Works", "Reno" if k % 2 else "Elko", "NV", 100 if k % 2 else 60, k % 2 == 1) for k in range(200)]
    rows[0] = ("...", None, None, *rows[0][3:])  # a name without a word
    matches = spark.createDataFrame(rows, MATCH)
    known = matches.selectExpr("*", "if(accepted, true, false) as same_entity")
    got = with_probability(known).collect()
    assert len(got) == 200 and 20 <= sum(r.held_out for r in got) <= 65
    assert all((r.probability > 0.5) == r.same_entity for r in got)
    for label in ("true", "false", "cast(null as boolean)"):
        assert all(0 < r.probability < 1 for r in with_probability(matches.selectExpr("*", f"{label} as same_entity")).collect())
    assert with_probability(known.limit(0)).isEmpty()


def test_probability_is_a_plain_expression(spark):
    # A fitted model inside the plan has to be serialised with it, which long sessions could not always do.
    rows = [(f"Firm {k}", "Reno", "NV", "Firm", "Reno", "NV", 100 if k % 2 else 60, k % 2 == 1) for k in range(40)]
    matches = spark.createDataFrame(rows, MATCH).selectExpr("*", "accepted as same_entity")
    assert "UDF" not in with_probability(matches)._jdf.queryExecution().toString()
