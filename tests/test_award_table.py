"""The award table assembly equals a direct build from the same keywords, extracted awards and dump."""

from collections import Counter

from pyspark.sql import functions as F

from tenderlake.plans import awards, pages
from tenderlake.schemas import AWARD_COLUMNS
from tenderlake.sources.tables import load


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def test_firm_awards_and_backfill_equal_a_direct_build(spark, sf0001):
    keywords = {r["firm"]: r["keyword"] for r in awards.firm_keywords(spark, sf0001).collect()}
    extracted = pages.award_page_extraction(spark, sf0001).collect()
    by_kw = {}
    for r in extracted:
        by_kw.setdefault(r["keyword"], []).append(r)
    joined = []
    for firm, kw in keywords.items():
        if kw is None or kw == "":
            joined.append((firm,) + (None,) * 9)
        elif kw not in by_kw:
            joined.append((firm, kw) + (None,) * 8)
        else:
            for a in by_kw[kw]:
                joined.append((firm, kw, a["award_year"], a["agency"], a["amount"], a["program"], a["phase"],
                               a["url"], a["contract_id"], a["duns"]))
    got = awards.firm_awards_join(spark, sf0001).select(*AWARD_COLUMNS).collect()
    assert _bag(got) == _bag(joined)

    dump = load(spark, sf0001, "award_dump").filter(F.col("company").isNotNull()).collect()
    def is_special(r):
        return r[1] not in (None, "") and r[2] in (None, "")

    special = [r for r in joined if is_special(r)]
    table = [r for r in joined if not is_special(r)]
    filled = [(s[0], s[1], None if d["award_year"] is None else str(d["award_year"]), d["agency"],
               None if d["award_amount"] is None else str(d["award_amount"]), d["program"], d["phase"], "",
               d["contract"], d["duns"]) for s in special for d in dump if d["company"] == s[1]]
    got = awards.backfilled_table(spark, sf0001).select(*AWARD_COLUMNS).collect()
    assert _bag(got) == _bag(table + filled)


def test_amount_text_is_plain_for_large_amounts(spark):
    # Made-up amounts around the point where Spark would switch to scientific notation.
    values = [52618.22, 1868614.06, 9999999.99, 15000000.0, 12345678.9, 250000000.5, None]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r[0] for r in df.select(awards.amount_text(F.col("a"))).collect()]
    assert got == [None if v is None else repr(v) for v in values]


def test_summary_equals_the_backfilled_table(spark):
    # Made-up firms: filled from the dump (once, twice, or not at all), with awards of their own, and void ones.
    none = (None,) * 7
    joined = spark.createDataFrame([
        ("a", "X", *none, None), ("a", "X", "", *none[1:], "k1"), ("a", "X", "2001", *none[1:-1], "c1", None), ("a", "X", "2002", *none[1:-1], "own", None),
        ("b", "X", *none, None), ("c", None, *none, None), ("d", "gone", *none, None), ("e", "Y", "2003", *none[1:-1], "c1", None)], ", ".join(f"{c} string" for c in AWARD_COLUMNS))
    dump = spark.createDataFrame([("X", 1999, "c1"), ("X", None, "c2"), ("X", 1999, "c1"), ("Y", 1990, ""), (None, 1990, "c9")], "company string, award_year int, contract string")
    full = dump.selectExpr("*", "'NSF' as agency", "1.0D as award_amount", "'SBIR' as program", "'I' as phase", "'1' as duns")
    table, _ = awards.backfill(joined, full)
    expected = table.groupBy("firm").agg(F.count("*"), F.expr("count_if(year != '')"), F.countDistinct(F.when(F.col("contract_id") != "", F.col("contract_id"))))
    got = awards.award_summary(joined, full)
    assert _bag(got.collect()) == _bag(expected.collect()) and got.count() == 4
