"""Streaming extraction: fetches landing in several files, a stop and a restart, same result as batch."""

import os
import tempfile

from pyspark.sql import functions as F

from tenderlake.operators import pages
from tenderlake.plans import pages as page_jobs
from tenderlake.schemas import CONTRACT_PAGES
from tenderlake.sources.tables import load
from tenderlake.streaming import pages as streams


def _land(df, folder, parts):
    ids = [r["fetch_id"] for r in df.select("fetch_id").orderBy("fetch_id").collect()]
    step = max(1, len(ids) // parts + 1)
    for i in range(0, len(ids), step):
        chunk = df.filter(F.col("fetch_id").between(ids[i], ids[min(i + step, len(ids)) - 1]))
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:06d}"))


def test_contract_stream_restart_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="tenderlake-stream-")
    landing, table, rejects, ckpt = (os.path.join(work, n) for n in ("landing", "table", "rejects", "ckpt"))
    source = load(spark, sf0001, "contract_pages")
    first = source.filter(F.col("fetch_id") % 2 == 0)
    second = source.filter(F.col("fetch_id") % 2 == 1)
    _land(first, os.path.join(landing, "a"), 3)
    glob = os.path.join(landing, "*", "*", "*.parquet")
    streams.start_contract_page_stream(spark, glob, table, rejects, ckpt, max_files_per_trigger=1).awaitTermination()
    # The job stops; more fetches land; it restarts from its checkpoint.
    _land(second, os.path.join(landing, "b"), 2)
    streams.start_contract_page_stream(spark, glob, table, rejects, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    streams.start_contract_page_stream(spark, glob, table, rejects, ckpt).awaitTermination()

    got = streams.read_stream_table(spark, table)
    batch = page_jobs.contract_page_extraction(spark, sf0001)
    assert got.count() == got.select("fetch_id").distinct().count()
    assert sorted(got.collect()) == sorted(batch.select(*got.columns).collect())
    got_rejects = streams.read_stream_table(spark, rejects)
    batch_rejects = page_jobs.contract_records(spark, sf0001).filter(~F.col("valid")).select("fetch_id", "reason")
    assert sorted(got_rejects.collect()) == sorted(batch_rejects.collect())


def test_award_stream_equals_batch_whichever_lands_first(spark, sf0001):
    work = tempfile.mkdtemp(prefix="tenderlake-award-stream-")
    landing, searches, table, ckpt = (os.path.join(work, n) for n in ("landing", "searches", "table", "ckpt"))
    award_pages, search_pages = (load(spark, sf0001, t) for t in ("award_pages", "award_search_pages"))

    def land(df, folder, name, rest):
        df.filter(F.col("page_id") % 2 == rest).write.parquet(os.path.join(folder, name))

    def run():
        streams.start_award_page_stream(spark, os.path.join(landing, "*", "*.parquet"), os.path.join(searches, "*", "*.parquet"), table, ckpt).awaitTermination()
        return spark.read.parquet(table)

    # Half of each side lands; then only pages whose links may not be known yet; then the other links.
    land(award_pages, landing, "a", 0)
    land(search_pages, searches, "a", 0)
    first = run().count()
    land(award_pages, landing, "b", 1)
    second = run().count()
    land(search_pages, searches, "b", 1)
    got = run()
    batch = page_jobs.award_page_extraction(spark, sf0001)
    assert 0 < first < second < got.count()
    assert sorted(got.collect()) == sorted(batch.select(*got.columns).collect())
    assert run().count() == got.count()


def test_contract_schema_is_declared():
    assert CONTRACT_PAGES.fieldNames() == ["fetch_id", "url", "fetched_at", "http_status", "html"]
    assert pages.CONTRACT_BASE_URL.startswith("https://")
