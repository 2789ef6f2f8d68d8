"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node it reaches.

    Each round gives every node the smallest label among itself and its
    neighbours, lets whole components follow their smallest member's news, and is
    written to the checkpoint folder. Labels travel over joins and aggregates
    only, so no component is ever gathered in one task.
    """
    links = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        near = (
            links.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        seen = labels.join(near, "node")
        # What one member learns reaches the others through their shared label.
        news = seen.groupBy("component").agg(F.min(F.least("component", "near")).alias("news"))
        moved = seen.join(news, "component").select(
            "node", F.least("component", "near", "news").alias("component"), F.col("component").alias("before")
        ).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
