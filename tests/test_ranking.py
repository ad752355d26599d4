"""The range-bucketed ordering equals a plain global window."""

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.ranking import dense_rank_within, ntile_of_position, ordered_positions, top_n_per_group


def _frame(spark, n=500, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = None if rnd.random() < 0.05 else Decimal(rnd.choice([-20, 0, 5, 5, 10, 40, 80, 80, 123]) + rnd.randint(0, 3))
        rows.append((f"K{i:05d}", rnd.choice(["a", "b", None]), v))
    return spark.createDataFrame(rows, "key string, grp string, value decimal(20,2)")


def test_positions_and_running_sum_match_window(spark):
    df = _frame(spark)
    order = [F.col("value").desc_nulls_last(), F.col("key").asc()]
    got = ordered_positions(df, order, measure="value", buckets=7).select("key", "_pos", "_n", "_cum", "_total")
    w = Window.orderBy(*order)
    want = df.select(
        "key",
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
        F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("value").over(Window.partitionBy()).alias("_total"),
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_positions_within_partitions(spark):
    df = _frame(spark)
    order = [F.col("value").asc_nulls_last(), F.col("key").desc()]
    got = ordered_positions(df, order, ["grp"], buckets=5).select("key", "_pos")
    want = df.select("key", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).alias("_pos"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_dense_rank_matches_window(spark):
    df = _frame(spark)
    got = dense_rank_within(df, ["grp"], "value", buckets=6).select("key", "_dense_rank")
    want = df.select(
        "key",
        F.dense_rank().over(Window.partitionBy("grp").orderBy(F.col("value").desc_nulls_last())).alias("_dense_rank"),
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_ntile_matches_window(spark):
    for n in (1, 2, 3, 4, 5, 6, 7, 13, 100):
        df = spark.range(n).withColumn("v", (F.col("id") * 7) % 5)
        order = [F.col("v").desc(), F.col("id")]
        got = ordered_positions(df, order, buckets=3).select(
            "id", ntile_of_position(F.col("_pos"), F.col("_n"), 4).alias("t")
        )
        want = df.select("id", F.ntile(4).over(Window.orderBy(*order)).cast("int").alias("t"))
        assert sorted(got.collect()) == sorted(want.collect()), n


def test_top_n_per_group_matches_window(spark):
    df = _frame(spark)
    order = [F.col("value").desc_nulls_last(), F.col("key")]
    got = top_n_per_group(df, ["grp"], order, 3, ["key"], salt_buckets=5).select("grp", "key", "_rank")
    w = Window.partitionBy("grp").orderBy(*order)
    want = df.select("grp", "key", F.row_number().over(w).alias("_rank")).where("_rank <= 3")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_positions_stay_exact_without_exchange_reuse(spark):
    """Rows enough for sampled range boundaries, and a column that only one of
    both uses of the bucketed rows needs."""
    n = 300_000
    df = spark.range(0, n, 1, 8).select("id", F.xxhash64("id").alias("value"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = ordered_positions(df, [F.col("value"), F.col("id")])
        row = got.agg(F.count_distinct("_pos"), F.min("_pos"), F.max("_pos")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(row) == (n, 1, n)
