"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (``a, b``): the smallest id it is connected with.

    Each round takes the smallest label among the neighbours and then that
    label's own label, so labels travel twice as far every time. Only a count
    per round comes to the driver.
    """
    both = stage(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, F.col("id") == F.col("a")).select("id", F.least("component", "near").alias("next"), "component")
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = closer.join(jump, "next", "left").select("id", F.coalesce("further", "next").alias("new"), "component")
        moved = stage(moved.withColumn("new", F.least("new", "component")), "labels")
        labels = moved.select("id", F.col("new").alias("component"))
        if moved.where("new <> component").isEmpty():
            return labels
