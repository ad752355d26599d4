"""Order versions over two times, on hand-built rows with known answers."""

import datetime as dt
from decimal import Decimal

from orderlake.operators import current, history
from orderlake.schema import CLEAN_ORDER_ITEMS, CLEAN_ORDERS


def at(text):
    return dt.datetime.fromisoformat(text)


def order(oid, day, status, landed, customer="C1"):
    return (oid, customer, at(day) if day else None, status, "EAST", at(landed))


def line(iid, oid, quantity, landed):
    return (iid, oid, "P1", quantity, Decimal("10.00"), Decimal("0"), at(landed))


def test_equal_neighbours_are_one_period(spark):
    rows = [
        order("O1", "2024-01-01", "PLACED", "2024-01-01"),
        order("O1", "2024-01-01", "PLACED", "2024-01-01"),  # a copy
        order("O1", "2024-01-01", "PLACED", "2024-01-02"),  # re-sent unchanged
        order("O1", "2024-01-01", "SHIPPED", "2024-01-03"),
        order("O1", "2024-01-01", "PLACED", "2024-01-04"),  # back to earlier values
        order("O2", None, None, "2024-01-05"),
        order("O2", None, None, "2024-01-06"),
    ]
    clean = spark.createDataFrame(rows, CLEAN_ORDERS)
    got = [(r.order_id, r.version, r.status, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in history.order_history(clean).orderBy("order_id", "version").collect()]
    assert got == [("O1", 1, "PLACED", 1, 3, False), ("O1", 2, "SHIPPED", 3, 4, False), ("O1", 3, "PLACED", 4, None, True), ("O2", 1, None, 5, None, True)]


def test_current_periods_equal_current_orders(spark, sf001):
    from orderlake.plans.tables import shop_tables

    t = shop_tables(spark, sf001)
    columns = ["order_id", "customer_id", "order_date", "status", "region_code"]
    now = history.order_history(t.clean_orders).where("is_current").select(columns)
    want = current.current_orders(t.clean_orders).select(columns)
    assert now.exceptAll(want).isEmpty() and want.exceptAll(now).isEmpty()


def test_late_and_revised_orders_restate_a_month(spark):
    orders = spark.createDataFrame([
        order("O1", "2024-01-10", "PLACED", "2024-01-10"),
        order("O2", "2024-01-20", "PLACED", "2024-02-03"),  # landed after January closed
        order("O3", "2024-01-05", "PLACED", "2024-01-05"),
        order("O3", "2024-01-05", "CANCELLED", "2024-02-10"),  # cancelled later
        order("O4", "2024-01-31", "PLACED", "2024-01-31"),
        order("O4", "2024-02-01", "PLACED", "2024-02-01"),  # moved to February at the close
        order("O5", None, "PLACED", "2024-01-01"),
    ], CLEAN_ORDERS)
    items = spark.createDataFrame([
        line("I1", "O1", 1, "2024-01-10"),
        line("I1", "O1", 2, "2024-02-02"),  # corrected quantity
        line("I2", "O2", 4, "2024-02-03"),
        line("I3", "O3", 8, "2024-01-05"),
        line("I4", "O4", 16, "2024-01-31"),
        line("I5", "O5", 32, "2024-01-01"),
        line("I6", "O1", 64, "2024-02-20"),  # a line that landed late, of a known order
    ], CLEAN_ORDER_ITEMS)
    got = {r.month: tuple(int(x) for x in r[1:]) for r in history.month_close_restatement(orders, items).collect()}
    # January closed with O1 (1), O3 (8) and O4 (16).
    assert got == {"2024-01": (250, 40, 410, 700), "2024-02": (160, 0, 0, 160)}
