"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrante.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node reachable from it.

    Each round gives a node the smallest label among itself and its neighbours, passes the smallest label that a group has met on to the node
    that the group is named after, and then gives every node the label of its label. So whole groups join at once, and the number of
    rounds grows with the logarithm of the longest chain. Rounds are stored in the checkpoint folder; only one flag per round reaches the driver."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component"))
    labels = materialize(labels)
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        moved = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        met = moved.groupBy(F.col("before").alias("named")).agg(F.min("component").alias("met"))
        moved = materialize(moved.join(met, F.col("node") == F.col("named"), "left").select("node", "before", F.least("component", "met").alias("component")))
        ahead = moved.select(F.col("node").alias("via"), F.col("component").alias("further"))
        new = materialize(moved.join(ahead, F.col("component") == F.col("via"), "left").select("node", "before", F.least("component", "further").alias("component")))
        labels = new.select("node", "component")
        if new.where("component <> before").isEmpty():
            return labels
