"""Connected components of the bought-together graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.products import pair_counts
from orderlake.session import work_dir


def connected_components(edges: DataFrame, max_iterations: int = 100) -> DataFrame:
    """(vertex, component) where component is the smallest vertex id
    reachable from the vertex; ``edges`` has columns src and dst.

    Min-label propagation with pointer jumping: each round every vertex takes
    the smallest label among itself and its neighbours, then the label of its
    label. Labels are checkpointed to the shared checkpoint folder every
    round, so the lineage stays one round deep.
    """
    spark = edges.sparkSession
    work_dir(spark, "components")
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct().checkpoint()
    labels = both.select(F.col("src").alias("vertex")).distinct().withColumn("component", F.col("vertex")).checkpoint()
    for _ in range(max_iterations):
        offered = both.join(labels.withColumnRenamed("vertex", "src"), "src").groupBy(
            F.col("dst").alias("vertex")
        ).agg(F.min("component").alias("offered"))
        propagated = labels.join(offered, "vertex", "left").select(
            "vertex", F.least(F.col("component"), F.coalesce("offered", "component")).alias("component"),
            (F.col("offered") < F.col("component")).alias("_changed"),
        )
        # Pointer jumping: a vertex also takes its label's label, which is in
        # the same component and no larger, so labels travel long paths in
        # about log(diameter) rounds.
        hop = propagated.select(F.col("vertex").alias("component"), F.col("component").alias("_hop"))
        updated = propagated.join(hop, "component", "left").select(
            "vertex",
            F.least(F.col("component"), F.coalesce("_hop", "component")).alias("component"),
            (F.coalesce(F.col("_changed"), F.lit(False)) | F.coalesce(F.col("_hop") < F.col("component"), F.lit(False))).alias("_changed"),
        ).checkpoint()
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_iterations} rounds")


def co_purchase_components(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Products linked by at least ``min_orders`` shared orders, grouped into
    connected components labelled by their smallest product id."""
    links = pair_counts(items, min_orders).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("product_id"), "component", "component_size"
    )
