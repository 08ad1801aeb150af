"""Results do not depend on input order or partitioning: order lives in columns, not in files."""

import pytest
from pyspark.sql import functions as F
from tenderlake.plans import matching


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_best_match_ignores_input_order_and_partitions(spark, sf0001, partitions):
    firms, candidates = matching.match_inputs(spark, sf0001)
    partitions(2)
    plain = _sorted(matching.best_companies(firms, candidates))
    partitions(13)
    shuffled = candidates.repartition(5).orderBy(F.rand(seed=3))
    assert _sorted(matching.best_companies(firms.orderBy(F.rand(seed=8)), shuffled)) == plain
