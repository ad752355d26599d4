"""Hand-built rows covering the dirty values the cleaners must repair."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.operators import cleaning, current
from orderlake.schema import RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PRODUCTS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def orders_frame(spark, rows):
    return spark.createDataFrame([(*r, T0) if len(r) == 5 else r for r in rows], RAW_ORDERS)


def test_customer_id_imputed_and_stripped(spark):
    rows = [("O1", None, None, "PLACED", "EAST"), ("O2", "", None, "PLACED", "EAST"),
            ("O3", " \t　 ", None, "PLACED", "EAST"), ("O4", " C1  ", None, "PLACED", "EAST")]
    out = cleaning.clean_orders(orders_frame(spark, rows)).orderBy("order_id").collect()
    assert [r.customer_id for r in out] == ["UNKNOWN_CUSTOMER"] * 3 + ["C1"]
    counts = cleaning.order_quality_counts(orders_frame(spark, rows)).first()
    assert counts.missing_customer_id == 3


def test_order_date_layouts(spark):
    texts = ["2026-03-05 10:00:00", "05-03-2026 10:00:00", "31-02-2026 10:00:00", None,
             "2026-03-05", "05-03-2026", "2024-02-29 23:59:60", "2026-13-01", "N/A", "",
             "2026-03-05 10:00:00 "]
    rows = [(f"O{i}", "C1", t, "PLACED", "EAST") for i, t in enumerate(texts)]
    out = {r.order_id: r.order_date for r in cleaning.clean_orders(orders_frame(spark, rows)).collect()}
    assert out["O0"] == dt.datetime(2026, 3, 5, 10, 0, 0)
    assert out["O1"] == dt.datetime(2026, 3, 5, 10, 0, 0)
    assert out["O4"] == dt.datetime(2026, 3, 5)
    assert out["O5"] == dt.datetime(2026, 3, 5)
    for bad in ("O2", "O3", "O6", "O7", "O8", "O9", "O10"):
        assert out[bad] is None, bad


def test_order_dates_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("O1", "C1", "2024-03-10 02:30:00", "PLACED", "EAST")]
        got = cleaning.clean_orders(orders_frame(spark, rows)).first().order_date
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2024, 3, 10, 2, 30, 0)


def test_product_names_title_cased(spark):
    rows = [("P1", "  red lamp 7  ", "A", "a", "1.00"), ("P2", "o'neil x-ray 3d", "A", "a", ""),
            ("P3", None, "A", "a", None), ("P4", "ÉCOLE\tmüller", "A", "a", "x")]
    df = spark.createDataFrame(rows, RAW_PRODUCTS)
    out = {r.product_id: r for r in cleaning.clean_products(df).collect()}
    assert out["P1"].product_name == "Red Lamp 7"
    assert out["P2"].product_name == "O'Neil X-Ray 3D"
    assert out["P3"].product_name == ""
    assert out["P4"].product_name == "École\tMüller"
    assert out["P1"].cost_price == Decimal("1.00")
    assert out["P2"].cost_price is None and out["P4"].cost_price is None
    again = cleaning.clean_products(cleaning.clean_products(df).select(
        "product_id", "product_name", "category", "subcategory", F.col("cost_price").cast("string")))
    assert sorted(r.product_name for r in again.collect()) == sorted(r.product_name for r in out.values())


def test_invalid_emails(spark):
    emails = ["a@b.c", "ab.c", "a@", "a@b", "a b@c.d", "a@@b.c", None, " a@b.c", "a@b.c\n", "A@B.CO"]
    rows = [(f"C{i}", "n", e, "2024-01-01", "VIP") for i, e in enumerate(emails)]
    df = spark.createDataFrame(rows, RAW_CUSTOMERS)
    bad = {r.customer_id for r in cleaning.invalid_emails(df).collect()}
    assert bad == {f"C{i}" for i in range(1, 9)}


def test_sentinel_customer_added_once(spark):
    rows = [("C1", "  Ann  ", "a@b.c", "2024-01-31", "VIP"), ("C2", None, None, "31-01-2024", "VIP")]
    df = spark.createDataFrame(rows, RAW_CUSTOMERS)
    once = cleaning.clean_customers(df)
    assert once.where(F.col("customer_id") == "UNKNOWN_CUSTOMER").count() == 1
    as_raw = once.select(*[F.col(c).cast("string") for c in once.columns])
    twice = cleaning.clean_customers(as_raw)
    assert twice.where(F.col("customer_id") == "UNKNOWN_CUSTOMER").count() == 1
    got = {r.customer_id: r for r in once.collect()}
    assert got["C1"].customer_name == "Ann"
    assert got["C1"].registration_date == dt.date(2024, 1, 31)
    assert got["C2"].registration_date is None


def test_item_numbers_and_anomalies(spark):
    qty = ["3", "3.7", "-1.5", "1e2", " 3 ", "x", "two", "", None, "0", "-0.5"]
    disc = ["-5", "100", "120", None, "", "30", "100.01", "0", "abc", "50", "10"]
    rows = [(f"I{i}", "O1", "P1", q, "10.00", d, T0) for i, (q, d) in enumerate(zip(qty, disc))]
    df = spark.createDataFrame(rows, RAW_ORDER_ITEMS)
    out = {r.item_id: r for r in cleaning.clean_order_items(df).collect()}
    assert [out[f"I{i}"].quantity for i in range(len(qty))] == [3, 3, -1, 100, 3, None, None, None, None, 0, 0]
    assert [out[f"I{i}"].discount_percent for i in range(3)] == [Decimal("0.00"), Decimal("100.00"), Decimal("100.00")]
    assert out["I3"].discount_percent is None and out["I8"].discount_percent is None
    counts = cleaning.item_anomaly_counts(df).first()
    assert (counts.negative_qty, counts.zero_qty, counts.over_discount) == (2, 1, 2)


def test_line_revenue(spark):
    rows = [("I1", "O1", "P1", 2, Decimal("100.00"), Decimal("10.00"), T0),
            ("I2", "O1", "P1", -1, Decimal("100.00"), Decimal("0.00"), T0),
            ("I3", "O1", "P1", 2, Decimal("100.00"), None, T0),
            ("I4", "O1", "P1", 0, Decimal("1000.00"), Decimal("10.00"), T0),
            ("I5", "O1", "P1", None, Decimal("1.00"), None, T0),
            ("I6", "O1", "P1", 3, None, Decimal("5.00"), T0)]
    from orderlake.schema import CLEAN_ORDER_ITEMS
    df = spark.createDataFrame(rows, CLEAN_ORDER_ITEMS)
    got = {r.item_id: r.rev for r in current.line_revenue(df).collect()}
    assert got == {"I1": Decimal("180"), "I2": Decimal("-100"), "I3": Decimal("200"),
                   "I4": Decimal("0"), "I5": None, "I6": Decimal("0")}


def test_orphans_keep_null_keys(spark):
    orders = orders_frame(spark, [("O1", "C1", "2024-01-01", "PLACED", "EAST")])
    items = spark.createDataFrame(
        [("I1", "O1", "P1", "1", "1.00", "0", T0), ("I2", "BAD_ORDER", "P1", "1", "1.00", "10", T0),
         ("I3", None, "P1", "1", "1.00", "0", T0), ("I3", None, "P1", "1", "1.00", "0", T0)],
        RAW_ORDER_ITEMS,
    )
    got = sorted(r.item_id for r in cleaning.orphan_order_items(items, orders).collect())
    assert got == ["I2", "I3", "I3"]


def test_current_versions(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("O1", "C1", "2024-01-01", "PLACED", "EAST", t1), ("O1", "C1", "2024-01-01", "SHIPPED", "EAST", t2),
            ("O1", "C1", "2024-01-01", "SHIPPED", "EAST", t2), ("O2", "C2", None, "A", None, t1),
            ("O2", "C2", None, "B", None, t1)]
    clean = cleaning.clean_orders(spark.createDataFrame(rows, RAW_ORDERS))
    got = {r.order_id: r.status for r in current.current_orders(clean).collect()}
    assert got == {"O1": "SHIPPED", "O2": "B"}


def test_title_case_keeps_length_and_is_stable(spark):
    names = ["ßtraße", "İSTANBUL", "ŉabc", "ﬁne lamp"]
    once = cleaning.clean_products(spark.createDataFrame([(str(i), n, "A", "a", None) for i, n in enumerate(names)], RAW_PRODUCTS))
    got = [r.product_name for r in once.orderBy("product_id").collect()]
    again = cleaning.clean_products(once.withColumn("cost_price", F.lit("")))
    assert got[0] == "ßtraße" and [len(g) for g in got] == [len(n) for n in names]
    assert [r.product_name for r in again.orderBy("product_id").collect()] == got
