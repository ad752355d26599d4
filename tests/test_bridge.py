"""Revenue changes, margins and raw layouts on hand-built rows with known answers."""

import datetime as dt
from decimal import Decimal

from orderlake.operators import bridge, profile
from orderlake.schema import CLEAN_ORDER_ITEMS, CLEAN_ORDERS, CLEAN_PRODUCTS, RAW_SCHEMAS
from orderlake.sources.raw import RawTables

LANDED = dt.datetime(2025, 1, 1)


def shop(spark, orders, lines):
    o = [(oid, customer, day and dt.datetime.fromisoformat(day), status, "EAST", LANDED) for oid, customer, day, status in orders]
    i = [(f"I{n}", oid, product, quantity, Decimal("1.00"), Decimal("0"), LANDED) for n, (oid, product, quantity) in enumerate(lines)]
    return spark.createDataFrame(o, CLEAN_ORDERS), spark.createDataFrame(i, CLEAN_ORDER_ITEMS)


def test_bridge_splits_each_change(spark):
    orders, items = shop(
        spark,
        [
            ("O1", "A", "2024-01-31", "PLACED"), ("O2", "A", "2024-02-01", "PLACED"), ("O3", "B", "2024-01-05", "PLACED"),
            ("O4", "C", "2024-02-09", "CANCELLED"), ("O5", "C", "2024-02-10", "PLACED"), ("O6", "B", "2024-05-01", "PLACED"),
            ("O7", "D", None, "PLACED"), ("O8", "A", "2024-05-02", "PLACED"),
        ],
        [("O1", "P", 10), ("O2", "P", 4), ("O3", "P", 7), ("O4", "P", 5), ("O6", "P", 9), ("O7", "P", 99), ("O9", "P", 99)],
    )
    got = {r.month: tuple(int(x) for x in r[1:]) for r in bridge.revenue_bridge(orders, items).collect()}
    # revenue, previous, new, returned, increase, decrease, lost
    assert got == {
        "2024-01": (17, 0, 17, 0, 0, 0, 0),
        "2024-02": (9, 17, 5, 0, 0, -6, -7),
        "2024-03": (0, 9, 0, 0, 0, 0, -9),
        "2024-04": (0, 0, 0, 0, 0, 0, 0),
        "2024-05": (9, 0, 0, 9, 0, 0, 0),
    }
    assert bridge.revenue_bridge(orders.limit(0), items).collect() == []


def test_margin_leaves_unknown_costs_apart(spark):
    orders, items = shop(
        spark,
        [("O1", "A", "2024-01-31", "PLACED"), ("O2", "A", "2024-01-01", "CANCELLED"), ("O3", "A", None, None)],
        [("O1", "P1", 10), ("O1", "P1", -2), ("O1", "P2", 5), ("O1", "P1", None), ("O2", "P1", 50), ("O3", "P2", 3), ("O1", "P9", 1)],
    )
    products = spark.createDataFrame([("P1", "Lamp", "Home", "Light", Decimal("0.25")), ("P2", "Mat", "Home", "Floor", None)], CLEAN_PRODUCTS)
    got = [tuple(r) for r in bridge.product_margin_by_category(orders, items, products).collect()]
    assert got == [("Home", None, 3, 3, 0, 0, None), ("Home", "2024-01", 13, 5, 2, 6, 75.0)]


def test_layouts_of_odd_texts(spark):
    names = [" Compact Charger 17", "ÄÖ ßé", "", None, None, "東京 ٣", "ABc", "ab", "xyz", "ab"]
    rows = {"customers": [("C1", name, None, None, None) for name in names]}
    raw = RawTables(*[spark.createDataFrame(rows.get(table, []), RAW_SCHEMAS[table]) for table in RAW_SCHEMAS])
    found = profile.profile_raw_tables(raw).where("column_name = 'customer_name'").collect()
    assert {r.layout: (r.row_count, r.distinct_values, r.example) for r in found} == {
        " Aa Aa 99": (1, 1, names[0]), "A a": (1, 1, "ÄÖ ßé"), "": (1, 1, ""), None: (2, 0, None),
        "a 9": (1, 1, "東京 ٣"), "Aa": (1, 1, "ABc"), "a": (3, 2, "ab"),
    }
