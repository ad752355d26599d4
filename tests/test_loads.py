"""Loads that end in published tables: daily CSV drops, and keyed tables from dirty rows."""

import datetime as dt
import os

import pytest
from orderlake.plans import drops, keyed
from orderlake.schema import RAW_SCHEMAS
from orderlake.sources.raw import RawTables

DAY = dt.datetime(2024, 3, 1, 9, 30)


@pytest.fixture()
def raw(spark):
    """A small shop, made up for the tests, with broken references and odd text."""
    later = DAY + dt.timedelta(days=1)
    rows = {
        "customers": [("C1", "Ann", "a@b.de", "2023-01-01", "VIP"), ("C1", "Ann", "A@b.de", "2023-01-01", "VIP")],
        "products": [("P1", "lamp", "Home", "Light", "3.00"), ("P1", "LAMP", "Home", "Light", "3.00"), ("P2", "\\N", "Home", "", None)],
        "shop_orders": [
            ("O1", " C1 ", "2024-03-01", "PLACED", "EAST", DAY), ("O1", "C1", "2024-03-01", "SHIPPED", "EAST", later),
            ("O2", "", "2024-03-01", "PLACED", None, DAY), ("O3", "C9", "2024-03-01", 'a,"b"\nc', "\\N", DAY),
        ],
        "order_items": [
            ("I1", "O1", "P1", "2", "10.00", "50", DAY), ("I1", "O1", "P1", "3", "10.00", "50", later), ("I2", "O3", "P1", "1", "5.00", None, DAY),
            ("I3", "O7", "P8", "1", "5.00", None, DAY), ("I4", None, None, "1", "5.00", "", DAY), ("I5", "O2", "P2", "x", "5.00", None, later),
        ],
    }
    return RawTables(*[spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()])


def values(spark, version):
    found = drops.order_values(spark.read.parquet(f"{version}/shop_orders"), spark.read.parquet(f"{version}/order_items")).collect()
    return {r.order_id: (r.customer_id, r.status, r.drop_day.day, r.line_count, r.order_value and float(r.order_value)) for r in found}


WANT = {"O1": ("C1", "SHIPPED", 2, 1, 15.0), "O2": ("UNKNOWN_CUSTOMER", "PLACED", 1, 1, None), "O3": ("C9", 'a,"b"\nc', 1, 1, 5.0)}


def test_drops_keep_text_and_can_be_replayed(spark, raw, scratch):
    drops.write_drops(raw, f"{scratch}/drops")
    back = drops.read_drops(spark, f"{scratch}/drops")
    for name in ("customers", "products"):
        assert back.table(name).exceptAll(raw.table(name)).isEmpty() and raw.table(name).exceptAll(back.table(name)).isEmpty()
    orders = raw.shop_orders.selectExpr("* except (received_at)", "date_trunc('day', received_at)::timestamp_ntz as received_at")
    assert back.shop_orders.exceptAll(orders).isEmpty() and back.shop_orders.count() == 4
    first = drops.load_drops(spark, f"{scratch}/drops", f"{scratch}/tables")
    assert values(spark, first) == WANT
    drops.write_drops(raw, f"{scratch}/drops")
    assert values(spark, drops.load_drops(spark, f"{scratch}/drops", f"{scratch}/tables")) == WANT


def test_each_drop_may_order_its_columns(spark, raw, scratch):
    drops.write_drops(raw, f"{scratch}/drops")
    extra = os.path.join(scratch, "drops", "shop_orders", "day=2024-03-05")
    os.mkdir(extra)
    with open(os.path.join(extra, "late.csv"), "w") as f:
        f.write('status,"order_id",region_code,order_date,customer_id\r\nDELIVERED,O1,EAST,2024-03-01,C1\r\nPLACED,O8,,2024-03-02,C1\r\n')
    got = values(spark, drops.load_drops(spark, f"{scratch}/drops", f"{scratch}/tables"))
    assert got == {**WANT, "O1": ("C1", "DELIVERED", 5, 1, 15.0), "O8": ("C1", "PLACED", 5, 0, None)}
