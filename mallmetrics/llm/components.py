"""Connected components of a large graph by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallmetrics.llm.tables import kept_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of `links` (columns a, b: long).

    Each pass gives a node the smallest label among its neighbours and then the
    label of that label, so long chains shorten by half or better.  All state
    stays in tables; the driver sees one count for each pass.  Minima are taken
    before rows are exchanged, so a node with very many links is no burden.
    Returns (node, component), nothing for an empty graph."""
    both = kept_table(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = kept_table(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("nearest")))
        closer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "nearest").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("beyond"))
        step = kept_table(closer.join(jump, "to").select("node", "old", F.least("to", "beyond").alias("component")), "labels")
        labels = step.select("node", "component")
        if step.where("old <> component").isEmpty():
            return labels
