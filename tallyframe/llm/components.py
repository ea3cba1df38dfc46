"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node of its component: (node, component).

    Every round a node takes the least label among its neighbours', then the label of
    that label, so the number of rounds grows with the logarithm of the longest path.
    Aggregation starts before the shuffle, so a node may have any number of links."""
    checkpoint_root(links.sparkSession)
    forth = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = forth.union(links.select(F.col(b), F.col(a))).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("other").alias("least"))
    labels = labels.select("node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
            F.min("component").alias("near")
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        roots = labels.select(F.col("node").alias("lower"), F.col("component").alias("root"))
        moved = lower.join(roots, "lower").select("node", "component", F.least("lower", "root").alias("lower")).checkpoint()
        labels = moved.select("node", F.col("lower").alias("component"))
        if not moved.where("lower <> component").limit(1).count():
            return labels
