"""Global ordering without a single-partition window.

A window with no (or a low-cardinality) partition key sends every row to one
task. ``ordered_positions`` instead range-partitions the rows on the full sort
key into buckets, ranks and sums within each bucket with an ordinary window,
and adds per-bucket offsets computed from a tiny bucket summary. The result is
exact whatever the bucket boundaries are, because buckets are contiguous runs
of the total order, and the bucketed rows are checkpointed, so that both uses see
the same boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpointed


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def ordered_positions(
    df: DataFrame,
    order_cols: list[Column],
    partition_cols: list[str] | tuple = (),
    measure: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``_pos`` (1-based position in the total order within each
    partition), ``_n`` (partition size) and, given a measure, ``_cum`` (running
    sum of the measure up to this row, nulls adding nothing) and ``_total``.

    ``order_cols`` must make the order total (end with a unique key) so the
    result does not depend on arrival order.
    """
    partition_cols = list(partition_cols)
    n_buckets = _buckets(df, buckets)
    ranged = df.repartitionByRange(
        n_buckets, *[F.col(c).asc_nulls_first() for c in partition_cols], *order_cols
    ).withColumn("_bucket", F.spark_partition_id())
    ranged = checkpointed(ranged)

    local = Window.partitionBy("_bucket", *partition_cols).orderBy(*order_cols)
    ranked = ranged.withColumn("_local_pos", F.row_number().over(local))
    stats_aggs = [F.count(F.lit(1)).alias("_bucket_n")]
    if measure is not None:
        running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = ranked.withColumn("_local_cum", F.sum(measure).over(running))
        stats_aggs.append(F.sum(measure).alias("_bucket_sum"))

    stats = ranged.groupBy("_bucket", *partition_cols).agg(*stats_aggs)
    before = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*partition_cols)
    offsets = stats.select(
        "_bucket",
        *partition_cols,
        F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)).alias("_n_before"),
        F.sum("_bucket_n").over(whole).alias("_n"),
        *(
            [
                F.sum("_bucket_sum").over(before).alias("_sum_before"),
                F.sum("_bucket_sum").over(whole).alias("_total"),
            ]
            if measure is not None
            else []
        ),
    )
    o = offsets.alias("_o")
    r = ranked.alias("_r")
    joined = r.join(o, _null_safe_on(r, o, ["_bucket", *partition_cols]))
    out = joined.select(
        "_r.*",
        (F.col("_o._n_before") + F.col("_r._local_pos")).alias("_pos"),
        F.col("_o._n").alias("_n"),
        *(
            [
                # Nulls add nothing: a null on either side counts as absent.
                F.when(
                    F.col("_o._sum_before").isNull() & F.col("_r._local_cum").isNull(),
                    F.lit(None),
                ).otherwise(
                    F.coalesce(F.col("_o._sum_before"), F.lit(0)) + F.coalesce(F.col("_r._local_cum"), F.lit(0))
                ).alias("_cum"),
                F.col("_o._total").alias("_total"),
            ]
            if measure is not None
            else []
        ),
    )
    return out.drop("_bucket", "_local_pos", "_local_cum")


def dense_rank_within(
    df: DataFrame,
    partition_cols: list[str],
    value_col: str,
    descending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``_dense_rank``: dense rank of ``value_col`` within each partition,
    highest first when ``descending``, nulls ranked last and tied.

    The distinct (partition, value) pairs are numbered with
    ``ordered_positions`` and joined back, so no task holds a whole partition.
    """
    value = F.col(value_col)
    order = value.desc_nulls_last() if descending else value.asc_nulls_last()
    distinct_values = df.select(*partition_cols, value_col).distinct()
    numbered = ordered_positions(distinct_values, [order], partition_cols, buckets=buckets).select(
        *partition_cols, value_col, F.col("_pos").alias("_dense_rank")
    )
    left = df.alias("_l")
    right = numbered.alias("_rk")
    joined = left.join(right, _null_safe_on(left, right, [*partition_cols, value_col]))
    return joined.select("_l.*", F.col("_rk._dense_rank").cast("bigint").alias("_dense_rank"))


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    n: int,
    salt_cols: list[str],
    salt_buckets: int = 64,
) -> DataFrame:
    """Keep the first ``n`` rows of each group in the given total order, with
    ``_rank`` 1..n.

    A hot group is first cut into ``salt_buckets`` sub-groups by a hash of
    ``salt_cols``; each sub-group keeps its own top ``n`` and only those
    candidates meet in the final per-group window.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n)
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        candidates.withColumn("_rank", F.row_number().over(final))
        .where(F.col("_rank") <= n)
        .drop("_salt", "_r")
    )


def ntile_of_position(pos: Column, n: Column, tiles: int) -> Column:
    """The tile (1..tiles) of 1-based position ``pos`` among ``n`` rows when
    they are cut into ``tiles`` runs whose sizes differ by at most one, larger
    runs first."""
    q = F.floor(n / tiles)
    m = n % tiles
    big = m * (q + 1)
    return F.when(pos <= big, F.ceil(pos / (q + 1))).otherwise(
        m + F.ceil((pos - big) / q)
    ).cast("int")
