"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (a, b).

    Each round, a node takes the smallest label among its neighbours, then the label of that
    label, which halves the distances left. It ends when no label changes.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a")).distinct()
    both = written(both, "component-links")
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    labels = written(labels, "component-labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").select("node", "component").union(labels)
        near = near.groupBy("node").agg(F.min("component").alias("component"))
        far = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = written(near.join(far, "component").select("node", F.least("component", "next").alias("component")), "component-labels")
        if new.join(labels.withColumnRenamed("component", "old"), "node").filter("component <> old").isEmpty():
            return new
        labels = new
