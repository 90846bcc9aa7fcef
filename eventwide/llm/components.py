"""Connected components of a graph given as links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.llm.staging import written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Every round points each node at the smallest label among its own and its neighbours', then
    at that label's own label, so a chain shortens by half each time. It ends when no label changes.
    """
    both = written(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links"
    )
    lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    labels = written(lowest.select("node", F.least("node", "low").alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lowered = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        of_label = labels.select(F.col("node").alias("label"), F.col("component").alias("beyond"))
        step = written(
            lowered.join(of_label, "label", "left").select(
                "node", F.least("label", "beyond").alias("component"), "old"
            ),
            "labels",
        )
        labels = step.select("node", "component")
        if step.where("component <> old").isEmpty():
            return labels
