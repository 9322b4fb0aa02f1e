"""Connected components of an undirected graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is named by its smallest node.

    Each pass gives a node the smallest label among its neighbours, then follows
    that label one step further, so label paths shorten by half and the passes
    grow with the logarithm of the longest path. Labels and edges stay in
    tables; only the number of changed labels reaches the driver. An empty
    graph gives an empty table.
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct())
    labels = staged(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        hooked = staged(labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("hook")))
        parents = hooked.select(F.col("node").alias("hook"), F.col("hook").alias("parent"))
        after = staged(hooked.join(parents, "hook").select(
            "node", F.least("hook", "parent").alias("component"), (F.col("parent") != F.col("old")).alias("changed")))
        labels = after.select("node", "component")
        if after.filter("changed").isEmpty():
            return labels
