"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all ends of the links ``(a, b)``; a component is its smallest node.

    Every node points to a smaller one that it is linked to, and links are drawn
    again between what their ends point to, until none is left.  Each step writes
    its tables to the shared folder; their number grows with the logarithm of the
    longest chain.
    """
    left = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    nodes = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("component", F.col("node"))
    points = materialize(nodes)
    while not left.isEmpty():
        down = left.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("to"))
        # Follow the pointers to their ends, so that every node points to a root.
        while True:
            ahead = down.select(F.col("node").alias("to"), F.col("to").alias("next"))
            further = materialize(down.join(ahead, "to", "left").select("node", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")))
            down = further.select("node", "to")
            if further.where("moved").isEmpty():
                break
        points = materialize(points.join(down.withColumnRenamed("node", "component"), "component", "left").select("node", F.coalesce("to", "component").alias("component")))
        for end in ("a", "b"):
            left = left.join(down.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        left = materialize(left.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    return points
