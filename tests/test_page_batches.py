"""Parsing of large batches of pages."""

import pyarrow as pa
from pyspark.sql import functions as F

from tenderlake.operators import pages


def test_fields_are_packed_a_few_pages_at_a_time(monkeypatch):
    sizes, packed = [], pa.array
    monkeypatch.setattr(pages.pa, "array", lambda rows, *kind: sizes.append(len(rows)) or packed(rows, *kind))
    got = pages.parse_award_html.func(packed(["<div class='award-info-wrapper'></div>"] * 1000))
    assert len(got) == 1000 and max(sizes) <= pages.AT_ONCE


def test_pages_of_one_split_are_parsed_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(pages, "IN_TASK", 100)
    held_by_one = spark.range(2000).selectExpr("id as fetch_id", "'<p>' as html").repartition(16, F.lit(1))
    sizes = pages.spread_pages(held_by_one).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 2000 and len(sizes) == 20 and max(r["count"] for r in sizes) <= 200
