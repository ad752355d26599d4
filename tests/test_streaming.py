"""Streams split into several micro-batches, with a restart midway, end at
the batch results."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from orderlake.plans import streams
from orderlake.plans.tables import shop_tables
from orderlake.streaming import live
from orderlake.testing import compare_rows


def _split_copy(spark, folder, target, table, parts, upto):
    """Copy a raw table as ``parts`` files in landing order; keep the first
    ``upto`` files."""
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at")))
    for p in range(1, upto + 1):
        out = os.path.join(target, table)
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(out)


def _cached_while(monkeypatch, spark, module, step):
    """A list that gets the number of cached tables whenever ``step`` runs."""
    seen, real = [], getattr(module, step)

    def watched(*args, **kwargs):
        seen.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        return real(*args, **kwargs)

    monkeypatch.setattr(module, step, watched)
    return seen


def test_daily_revenue_holds_no_batch_in_memory(spark, data_root, scratch, monkeypatch):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    seen = _cached_while(monkeypatch, spark, streams.reports, "daily_revenue")
    streams.stream_daily_revenue(spark, os.path.join(data_root, "sf0.001"), scratch)
    assert seen == [before]


def test_quality_counters_hold_no_batch_in_memory(spark, data_root, scratch, monkeypatch):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    seen = _cached_while(monkeypatch, spark, live, "land_batch")
    streams.stream_quality_counters(spark, os.path.join(data_root, "sf0.001"), scratch)
    assert seen == [before] * 3


def test_category_revenue_holds_no_batch_in_memory(spark, data_root, scratch, monkeypatch):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    seen = _cached_while(monkeypatch, spark, streams.revenue, "revenue_by_category")
    streams.stream_revenue_by_category(spark, os.path.join(data_root, "sf0.001"), scratch)
    assert seen == [before]


def test_region_revenue_holds_no_batch_in_memory(spark, data_root, scratch, monkeypatch):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    seen = _cached_while(monkeypatch, spark, streams.revenue, "running_revenue_by_region")
    streams.stream_running_revenue_by_region(spark, os.path.join(data_root, "sf0.001"), scratch)
    assert seen == [before]


def test_ingest_keeps_each_version_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    source = os.path.join(scratch, "source")
    _split_copy(spark, folder, source, "shop_orders", 3, 3)
    got = streams.stream_ingest_orders(spark, source, os.path.join(scratch, "ingest"), max_files_per_trigger=1)
    t = shop_tables(spark, folder)
    assert not compare_rows(got.collect(), t.clean_orders.distinct().collect())


def test_quality_counters_over_batches(spark, data_root, scratch):
    from orderlake.operators import cleaning

    folder = os.path.join(data_root, "odd")
    source = os.path.join(scratch, "source")
    for table in ("shop_orders", "order_items"):
        _split_copy(spark, folder, source, table, 3, 3)
    got = {r.metric: r.value for r in streams.stream_quality_counters(
        spark, source, os.path.join(scratch, "counters"), max_files_per_trigger=1).collect()}
    t = shop_tables(spark, folder)
    want = {r.metric: r.value for r in cleaning.quality_report(t.raw).collect()}
    assert got == {m: want[m] for m in streams.live.COUNTER_ORDER}


def test_item_ingest_quarantines_orphans(spark, data_root, scratch):
    from orderlake.operators import cleaning
    from orderlake.testing import compare_rows as same

    folder = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "items")
    got = streams.stream_ingest_order_items(spark, folder, out)
    t = shop_tables(spark, folder)
    assert not same(got.collect(), t.clean_items.distinct().collect())
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).select("item_id", "received_at").collect()
    orphans = cleaning.orphan_order_items(t.raw.order_items, t.raw.shop_orders).select("item_id", "received_at").distinct().collect()
    assert not same(quarantined, orphans)


def test_upsert_touches_only_arriving_orders(spark, data_root, scratch):
    """The second run lands one changed order, not the history, and a late copy of
    an older version changes nothing."""
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "upsert")
    _split_copy(spark, os.path.join(data_root, "odd"), source, "shop_orders", 3, 3)
    path = os.path.join(source, "shop_orders")
    first = streams.stream_orders_upsert(spark, source, out, max_files_per_trigger=1).collect()
    rows = spark.read.parquet(path)
    want = shop_tables(spark, os.path.join(data_root, "odd")).orders
    assert not compare_rows(first, want.collect())
    one = rows.orderBy("received_at", "order_id").limit(1)
    newer = one.withColumns({"status": F.lit("SENT"), "received_at": F.lit("2030-01-01").cast("timestamp_ntz")})
    one.union(newer).coalesce(1).write.mode("append").parquet(path)
    again = streams.stream_orders_upsert(spark, source, out, max_files_per_trigger=1)
    assert again.where("status = 'SENT'").count() == 1 and again.count() == len(first)
    landed = spark.read.parquet(os.path.join(out, "target"))
    assert landed.where(landed._batch == landed.agg(F.max("_batch")).first()[0]).count() == 1
