"""Connected components of a link table, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``); the component is its smallest node.

    In each round every node takes the smallest label among its neighbours, then
    the label that this label has itself, so paths shrink to half their length or
    less. Labels are stored between rounds, and minima are taken before rows move.
    An empty table has no components; loops and repeated links change nothing.
    """
    both = materialize(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        new = materialize(lower.join(jump, "via").select("node", "old", F.least("via", "far").alias("component")))
        if new.where("component < old").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
