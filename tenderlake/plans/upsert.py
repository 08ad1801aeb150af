"""The contract table keyed by page address, kept up to date as pages are fetched again.

The table is dealt to parts by a hash of the address. A merge reads and writes only the parts that fresh
records fall into, each as a new folder, and then commits a list that names the current folder of every
part. Readers follow the newest committed list. A merge that dies leaves folders that no list names, so the
table stays as it was; older lists stay readable for those still on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.plans.pages import contract_records
from tenderlake.session import cut_lineage, work_dir
from tenderlake.sources.tables import load, write_table

COLUMNS = ["url", "award_id", "mod_number", "total_obligated_amount", "legal_business_name"]
TABLE = ", ".join(f"{c} string" for c in [*COLUMNS, "source"]) + ", fetched_at timestamp_ntz, fetch_id long"
PARTS = 64


def part_of(parts: int) -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(parts)).cast("int")


def landed_records(mods: DataFrame) -> DataFrame:
    """Per url the landed row with the largest row_ord, source 'mods'."""
    last = mods.groupBy("url").agg(F.max_by(F.struct(*COLUMNS[1:]), F.col("row_ord")).alias("_w"))
    return last.select("url", *[F.col("_w")[c].alias(c) for c in COLUMNS[1:]], F.lit("mods").alias("source"),
                       F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(None).cast("long").alias("fetch_id"))


def page_records(fresh: DataFrame) -> DataFrame:
    return fresh.select(*COLUMNS, F.lit("page").alias("source"), F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                        F.col("fetch_id").cast("long").alias("fetch_id"))


def newest(records: DataFrame) -> DataFrame:
    """One row per url: the newest page record (latest fetched_at, then largest fetch_id), else the landed row.
    The order of merges does not matter, and merging the same records again changes nothing."""
    rest = [*COLUMNS[1:], "source", "fetched_at", "fetch_id"]
    win = records.groupBy("url").agg(F.max_by(F.struct(*rest), F.struct(F.col("source") == "page", "fetched_at", "fetch_id")).alias("_w"))
    return win.select("url", *[F.col("_w")[c].alias(c) for c in rest])


def versions(spark: SparkSession, table_dir: str) -> dict[int, bool]:
    """The numbers of all lists under ``table_dir``, and whether each was committed (Spark's ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/lists")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(path) if fs.exists(path) else []
    return {int(f.getPath().getName()): fs.exists(jvm.org.apache.hadoop.fs.Path(f.getPath(), "_SUCCESS")) for f in found}


def current_parts(spark: SparkSession, table_dir: str) -> tuple[int, dict[int, str]]:
    """Number of parts, and the current folder of each part that has rows."""
    committed = [v for v, done in versions(spark, table_dir).items() if done]
    if not committed:
        raise ValueError(f"no contract table at {table_dir}")
    rows = spark.read.parquet(f"{table_dir}/lists/{max(committed)}").collect()
    return rows[0]["parts"], {r["part"]: r["folder"] for r in rows if r["folder"] is not None}


def read_parts(spark: SparkSession, table_dir: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], TABLE)
    return spark.read.schema(TABLE).parquet(*[f"{table_dir}/{f}" for f in folders])


def read_contract_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_parts(spark, table_dir, list(current_parts(spark, table_dir)[1].values()))


def _commit(spark: SparkSession, table_dir: str, records: DataFrame, parts: int, kept: dict[int, str]) -> None:
    """Write ``records`` as new folders of their parts and list them with the folders ``kept``."""
    number = max(versions(spark, table_dir), default=-1) + 1
    folder = f"data/{number}-{uuid.uuid4().hex[:12]}"
    write_table(records.withColumn("part", part_of(parts)).repartition("part"), f"{table_dir}/{folder}", split="part")
    written = spark.read.schema(f"{TABLE}, part int").parquet(f"{table_dir}/{folder}").select("part").distinct().collect()
    listed = {**kept, **{r["part"]: f"{folder}/part={r['part']}" for r in written}}
    rows = [(parts, p, f) for p, f in sorted(listed.items())] or [(parts, None, None)]
    # Two merges at once would write the same list, and the second one fails here instead of undoing the first.
    write_table(spark.createDataFrame(rows, "parts int, part int, folder string").coalesce(1), f"{table_dir}/lists/{number}")


def create_contract_table(mods: DataFrame, table_dir: str, parts: int = PARTS) -> None:
    """The url-keyed contract table from the landed modification rows. Choose ``parts`` so that one is quickly rewritten."""
    _commit(mods.sparkSession, table_dir, landed_records(mods), parts, {})


def merge_pages(spark: SparkSession, table_dir: str, fresh: DataFrame) -> list[int]:
    """Merge ``fresh`` page records into the table at ``table_dir``; returns the parts that were rewritten.

    A page record replaces the landed row of its url and older page records; rerunning changes nothing.
    """
    parts, folders = current_parts(spark, table_dir)
    fresh = cut_lineage(page_records(fresh))
    touched = sorted(r["part"] for r in fresh.select(part_of(parts).alias("part")).distinct().collect())
    if touched:
        held = read_parts(spark, table_dir, [folders[p] for p in touched if p in folders])
        _commit(spark, table_dir, newest(held.unionByName(fresh)), parts, {p: f for p, f in folders.items() if p not in touched})
    return touched


def contract_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contract table after merging freshly extracted pages into the landed export by url.

    The table is created from contract_mods in a fresh run folder, then updated in place with the
    valid page records.
    """
    table_dir = work_dir(spark, "contract-upsert")
    create_contract_table(load(spark, base_dir, "contract_mods"), table_dir)
    merge_pages(spark, table_dir, contract_records(spark, base_dir).filter("valid"))
    return read_contract_table(spark, table_dir).select(*COLUMNS, "source")
