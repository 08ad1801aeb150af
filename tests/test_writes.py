"""Jobs that write tables: the url-keyed upsert, the split of good and bad rows, and counts taken while writing."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tenderlake.plans import contracts, pages, upsert
from tenderlake.sources.tables import load


UPSERTED = ("row_ord long, url string, award_id string, mod_number string, total_obligated_amount string, "
            "legal_business_name string")
FETCHED = UPSERTED.replace("row_ord long, url string", "fetch_id long, url string, fetched_at timestamp_ntz")


def _rows(df):
    return sorted(map(tuple, df.select("url", "award_id", "mod_number", "total_obligated_amount",
                                       "legal_business_name", "source").collect()), key=str)


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    table_dir = str(tmp_path / "contracts")
    mods = load(spark, odd_dir, "contract_mods")
    upsert.create_contract_table(mods, table_dir, parts=4)
    fresh = pages.contract_records(spark, odd_dir).filter("valid").cache()
    upsert.merge_pages(spark, table_dir, fresh)
    once = _rows(upsert.read_contract_table(spark, table_dir))
    upsert.merge_pages(spark, table_dir, fresh)
    assert once == _rows(upsert.read_contract_table(spark, table_dir))
    urls = {r[0] for r in once}
    assert len(urls) == len(once)
    assert urls == {r[0] for df in (mods, fresh) for r in df.select("url").collect()}


def _folders(root):
    return {str(f.relative_to(root)) for f in (root / "data").glob("*/part=*")}


def test_a_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    # Made-up rows.
    mods = spark.createDataFrame([(k, f"u{k}", "A", "0", "$1", f"Firm {k}") for k in range(200)], UPSERTED)
    upsert.create_contract_table(mods, str(tmp_path), parts=16)
    before = _folders(tmp_path)
    fresh = spark.createDataFrame([(1, "u7", datetime(2025, 1, 1), "A", "P1", "$2", "Renamed")], FETCHED)
    touched = upsert.merge_pages(spark, str(tmp_path), fresh)
    assert len(before) == 16 and len(touched) == 1 and len(_folders(tmp_path) - before) == 1
    rows = {r[0]: r[4] for r in _rows(upsert.read_contract_table(spark, str(tmp_path)))}
    assert rows == {f"u{k}": "Renamed" if k == 7 else f"Firm {k}" for k in range(200)}
    assert upsert.merge_pages(spark, str(tmp_path), fresh.limit(0)) == []


def test_a_merge_that_dies_leaves_the_table_readable(spark, tmp_path, monkeypatch):
    mods = spark.createDataFrame([(k, f"u{k}", "A", "0", "$1", "Old") for k in range(20)], UPSERTED)
    fresh = spark.createDataFrame([(1, "u7", datetime(2025, 1, 1), "A", "P1", "$2", "New")], FETCHED)
    upsert.create_contract_table(mods, str(tmp_path), parts=4)
    before = _rows(upsert.read_contract_table(spark, str(tmp_path)))
    write = upsert.write_table

    def dies_before_the_list(df, path, *args, **kwargs):
        if "/lists/" in path:
            raise OSError("stopped")
        return write(df, path, *args, **kwargs)

    monkeypatch.setattr(upsert, "write_table", dies_before_the_list)
    with pytest.raises(OSError):
        upsert.merge_pages(spark, str(tmp_path), fresh)
    monkeypatch.undo()
    # A list that was begun but not committed.
    (tmp_path / "lists" / "1").mkdir()
    assert _rows(upsert.read_contract_table(spark, str(tmp_path))) == before
    upsert.merge_pages(spark, str(tmp_path), fresh)
    assert len(set(_rows(upsert.read_contract_table(spark, str(tmp_path)))) - set(before)) == 1


def test_upsert_takes_the_newest_fetch(spark, tmp_path):
    table_dir = str(tmp_path / "t")
    # Made-up rows: one landed url refetched twice, one url only landed, one only fetched.
    mods = spark.createDataFrame(
        [(1, "u1", "A", "0", "$1", "Old"), (2, "u1", "A", "P1", "$2", "Older"), (3, "u2", "B", "0", "$3", "Keep")],
        UPSERTED)
    fresh = spark.createDataFrame(
        [(10, "u1", datetime(2025, 1, 1), "A", "P2", "$5", "New"), (11, "u1", datetime(2024, 1, 1), "A", "P9", "$9", "Stale"),
         (12, "u3", datetime(2025, 1, 1), "C", "0", "$7", "Fresh")],
        FETCHED)
    upsert.create_contract_table(mods, table_dir, parts=4)
    upsert.merge_pages(spark, table_dir, fresh)
    got = {r[0]: r[1:] for r in _rows(upsert.read_contract_table(spark, table_dir))}
    assert got == {"u1": ("A", "P2", "$5", "New", "page"), "u2": ("B", "0", "$3", "Keep", "mods"),
                   "u3": ("C", "0", "$7", "Fresh", "page")}


def test_ingest_writes_clean_and_quarantine(spark, odd_dir, tmp_path):
    checked = contracts.ingest_mods(load(spark, odd_dir, "contract_mods"))
    path = str(tmp_path / "mods")
    written = contracts.write_ingest(checked, path)
    assert sorted(written.collect(), key=lambda r: r.row_ord) == sorted(checked.collect(), key=lambda r: r.row_ord)
    c, q = spark.read.parquet(f"{path}/valid=true"), spark.read.parquet(f"{path}/valid=false")
    assert c.count() + q.count() == checked.count() and q.count()
    assert q.filter(F.col("reason").isNull()).count() == 0
    assert c.filter(F.col("award_id").isNull() | F.col("mod_number").isNull()).count() == 0


def test_contract_table_and_rejects_cover_every_fetch(spark, odd_dir, tmp_path):
    records = pages.contract_records(spark, odd_dir)
    path = str(tmp_path / "records")
    written, counts = pages.write_records(records, path)
    table, rejects = spark.read.parquet(f"{path}/valid=true"), spark.read.parquet(f"{path}/valid=false")
    assert counts == {"pages_read": load(spark, odd_dir, "contract_pages").count(), "records_extracted": table.count()}
    assert table.count() + rejects.count() == counts["pages_read"]
    assert rejects.filter(F.col("reason").isNull()).count() == 0
    columns = ["fetch_id", *pages.CONTRACT_COLUMNS, "reason", "valid"]
    assert sorted(written.select(*columns).collect(), key=str) == sorted(records.select(*columns).collect(), key=str)
