"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``(node, component)``.

    ``links`` holds pairs ``(a, b)``. Each round gives every node the smallest
    label among its neighbours, then that label's own label, so a chain of n
    links takes about log n rounds. A hub's links are aggregated before the
    shuffle. Rounds are cut off from each other by ``checkpoint()``. An empty
    table gives no rows.
    """
    both = (links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where("a != b").distinct().checkpoint())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = labels.select("node", F.least("node", "component").alias("component")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("node"))
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        step = (labels.join(near, "node")
                .select("node", "component", F.least("component", "near").alias("label")))
        ahead = labels.select(F.col("node").alias("label"), F.col("component").alias("ahead"))
        step = (step.join(ahead, "label")
                .select("node", F.least("label", "ahead").alias("next"), "component").checkpoint())
        labels = step.select("node", F.col("next").alias("component"))
        if step.where("next != component").isEmpty():
            return labels
