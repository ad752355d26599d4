"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.store import keep


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id.

    links has the columns a and b. Each pass takes the smallest label among an
    id's neighbours and then follows labels to their own labels, so chains
    shorten by half; it ends when no label changes. Labels are written to the
    shared folder after each pass.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = keep(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("component")))
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = keep(labels.join(near, "id").select("id", F.least("component", "near").alias("next"), (F.col("near") < F.col("component")).alias("changed")))
        if lower.where("changed").isEmpty():
            return labels
        root = lower.select(F.col("id").alias("next"), F.col("next").alias("root"))
        labels = keep(lower.join(root, "next", "left").select("id", F.coalesce("root", "next").alias("component")))
