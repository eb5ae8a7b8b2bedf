"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.sources.sinks import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (its smallest id) of every node of the links (a, b).

    Each round takes the smallest label among a node and its neighbours, then the
    label of that label, so paths shrink by half. Every round is written, which cuts
    the lineage; it stops when no label changes.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                         .select("id", F.least("id", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
                .join(labels, F.col("a") == F.col("id")).select("id", F.least("component", "near").alias("near"), "component"))
        above = labels.select(F.col("id").alias("near"), F.col("component").alias("above"))
        moved = materialize(near.join(above, "near").select("id", F.least("near", "above").alias("component"),
                                                            F.col("component").alias("before")), "labels")
        labels = moved.select("id", "component")
        if moved.filter("component <> before").isEmpty():
            return labels
