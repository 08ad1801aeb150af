"""Connected components of a link table, over any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b): the smallest node reachable.

    Labels spread over the edges and then jump along themselves, so a chain of n links takes about
    log n rounds. Every step is a partial aggregation or an equi-join; each round is checkpointed.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    label = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component")))
    while True:
        near = (both.join(label, both.b == label.node).groupBy("a").agg(F.min("component").alias("near")))
        spread = label.join(near, label.node == near.a).select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        root = label.select(F.col("node").alias("component"), F.col("component").alias("root"))
        new = cut_lineage(spread.join(root, "component").select("node", F.least("component", "root").alias("component"), "old"))
        if not new.filter("component != old").limit(1).count():
            return new.select("node", "component")
        label = new.select("node", "component")
