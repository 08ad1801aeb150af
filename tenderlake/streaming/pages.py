"""Continuous extraction of landed page fetches with Structured Streaming.

Contract pages: each micro-batch is parsed with the same operators as the batch job and split
into valid records and rejects; ``foreachBatch`` writes both into a folder per batch id with
overwrite, so a batch replayed after a failure or restart replaces its own output instead of
adding to it. The source offsets live in the checkpoint, so a restart resumes after the last
committed batch: no fetch is lost or written twice.

Award pages: detail pages and search pages are both streams, joined on the address. Each page is parsed
once; the join's state keeps links for pages still to come and extracted pages whose link has not landed
yet, so either may arrive first. Rows are appended through the file sink, whose commit log gives the same
exactly-once result. The state grows with links and extracted awards; on large tables keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tenderlake.operators import pages
from tenderlake.schemas import AWARD_PAGES, AWARD_SEARCH_PAGES, CONTRACT_COLUMNS, CONTRACT_PAGES
from tenderlake.session import ship_package

BATCH_COL = "batch_id"


def _writer(table_dir: str, rejects_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        records = pages.contract_records(pages.parse_contract_pages(batch)).persist()
        (records.filter("valid").select("fetch_id", *CONTRACT_COLUMNS)
         .write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COL}={batch_id}"))
        (records.filter(~F.col("valid")).select("fetch_id", "reason")
         .write.mode("overwrite").parquet(f"{rejects_dir}/{BATCH_COL}={batch_id}"))
        records.unpersist()
    return write


def start_contract_page_stream(spark: SparkSession, source: str, table_dir: str, rejects_dir: str,
                               checkpoint_dir: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Start extracting contract pages landing under ``source`` (a folder or glob of parquet files)."""
    ship_package(spark)
    reader = spark.readStream.schema(CONTRACT_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(_writer(table_dir, rejects_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows a stream has committed to ``table_dir`` (batch folders merged)."""
    return spark.read.parquet(table_dir).drop(BATCH_COL)


def start_award_page_stream(spark: SparkSession, source: str, searches: str, table_dir: str,
                            checkpoint_dir: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start extracting award pages landing under ``source`` for the kept links of search pages landing under ``searches``."""
    ship_package(spark)

    def landing(schema: StructType, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(path)

    links = pages.award_search_links(pages.parse_award_search_pages(landing(AWARD_SEARCH_PAGES, searches)))
    linked = links.select("keyword", F.concat(F.lit(pages.AWARD_BASE_URL), F.col("href")).alias("url"))
    parsed = pages.parse_award_pages(landing(AWARD_PAGES, source)).filter("has_wrapper")
    out = linked.join(parsed, "url").select(
        "keyword", "page_id", "url", "agency", "award_year", "amount", "phase", "program", "contract_id", "duns")
    writer = (out.writeStream.format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
