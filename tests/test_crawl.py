"""Search coverage and link lineage, on made-up pages and addresses."""

from datetime import datetime

from pyspark.sql import functions as F

from tenderlake.plans import crawl


def day(n):
    return datetime(2025, 1, n)


def test_offsets_due_and_landed(spark):
    def page(page_id, query, start, fetched, heading, n):
        return page_id, query, start, day(fetched), heading, [("A", None)] * n

    parsed = spark.createDataFrame([
        page(1, "exact multiple", 0, 1, " 60 ", 30), page(2, "exact multiple", 60, 1, None, 0),
        page(3, "refetched", 0, 1, "95", 30), page(4, "refetched", 0, 2, "31", 29), page(5, "refetched", 90, 3, None, 5), page(6, "refetched", 7, 3, "x", 5),
        page(7, "tied", 0, 1, "10", 1), page(8, "tied", 0, 1, "12", 2),
        page(9, "no heading", 0, 1, None, 3), page(10, "no heading", 30, 1, "1_0", 3), page(11, "nothing found", 0, 1, "0", 0),
    ], "page_id long, query string, start int, fetched_at timestamp_ntz, heading_text string, boxes array<struct<award_id:string,idv:string>>")
    got = {r[0]: tuple(r[1:]) for r in crawl.coverage(parsed).collect()}
    assert got == {"exact multiple": (60, 3, [30], 30), "refetched": (31, 2, [30], 29), "tied": (12, 1, [], 2), "nothing found": (0, 1, [], 0)}


def test_links_meet_fetches_by_their_parameters(spark):
    links = [(5, "late", "https://x/view?PIID=A&modNumber=0&idvPIID="), (2, "early", "https://x/view?PIID=A&modNumber=0&idvPIID="),
             (3, "order", "https://x/view?idvPIID=&modNumber=0&PIID=A#top"), (4, "failed", "https://x/view?PIID=B&modNumber=1"),
             (6, "no id", "https://x/view?PIID=&modNumber=1"), (7, "new", "https://x/view?PIID=C"), (8, "broken", None)]
    fetches = [(1, day(1), True, "https://x/view?agency=Z&PIID=A&modNumber=0"), (2, day(2), True, "https://x/view?modNumber=0&PIID=A"),
               (3, day(2), True, "https://x/view?modNumber=0&PIID=A"), (4, day(9), False, "https://x/view?PIID=A&modNumber=0"),
               (5, day(1), False, "https://x/view?PIID=B&modNumber=1"), (6, day(1), True, "https://x/view?PIID=A&modNumber=0&idvPIID=V")]
    links = spark.createDataFrame(links, "page_id long, search string, link string").withColumn("key", crawl.record_key(F.col("link")))
    fetches = spark.createDataFrame(fetches, "id long, fetched_at timestamp_ntz, usable boolean, url string").withColumn("key", crawl.record_key(F.col("url")))
    got = {(r.search, r.page_id): (r.n_links, r.n_fetches, r.fetch_id, r.state) for r in crawl.trace(links, fetches).collect()}
    assert got == {("early", 2): (2, 4, 3, "usable"), ("order", 3): (1, 4, 3, "usable"), ("failed", 4): (1, 1, None, "unusable"),
                   ("no id", 6): (1, 0, None, "never_fetched"), ("new", 7): (1, 0, None, "never_fetched")}


def test_work_list_holds_the_links_without_a_usable_fetch(spark, sf0001, tmp_path):
    lineage = crawl.write_lineage(spark, sf0001, str(tmp_path / "lineage"), str(tmp_path / "worklist"))
    waiting = {tuple(r) for r in spark.read.parquet(str(tmp_path / "worklist")).collect()}
    assert waiting == {(r.source, r.link, r.search) for r in lineage.collect() if r.fetch_id is None} != set()
    assert {r.source for r in lineage.select("source").distinct().collect()} == {"contract", "award"}
