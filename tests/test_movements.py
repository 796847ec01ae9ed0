"""Goods movements and published answers on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from stockroom.operators import movements
from stockroom.plans.answers import catalog_query_answers
from stockroom.sources.schemas import SCHEMAS


def day(month: int, n: int) -> dt.date:
    return dt.date(2026, month, n)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def po(po_id, material, ordered, received=None, status="Pending"):
    return (po_id, material, "S", day(1, 1), day(1, 9), None, ordered, received, status)


def test_fulfilment_adds_deliveries_exactly_and_ignores_later_returns(spark):
    orders = [po("P1", "M", 0.3, 0.3), po("P2", "M", 5.0), po("P3", "M", None)]
    receipts = [
        (1, "P1", day(1, 3), 0.1),
        (2, "P1", day(1, 5), 0.2),
        (3, "P1", day(1, 8), -0.1),
        (4, "P3", day(1, 4), None),
        (5, "unknown", day(1, 4), 9.0),
    ]
    got = movements.po_fulfilment(table(spark, "purchase_orders", orders), table(spark, "goods_receipts", receipts))
    assert {r.po_id: tuple(r)[1:] for r in got.collect()} == {
        "P1": (2, day(1, 3), day(1, 5), 4, 0.2, -0.1),
        "P2": (0, None, None, None, 0.0, 0.0),
        "P3": (0, None, None, None, 0.0, 0.0),
    }


def test_reconciliation_assigns_movements_to_the_period_that_ends_on_their_day(spark):
    counts = [("M", day(1, 31), 6.0), ("M", day(1, 31), 4.0), ("M", day(2, 28), 12.0), ("M", day(3, 31), None)]
    receipts = [(1, "P1", day(1, 31), 99.0), (2, "P1", day(2, 28), 5.0), (3, "P1", day(3, 1), 7.0)]
    used = [(day(2, 1), "M", "d", 0.1), (day(2, 2), "M", "d", 0.2), (day(2, 3), "N", "d", 50.0)]
    got = movements.stock_reconciliation(
        table(spark, "stock_history", counts),
        table(spark, "goods_receipts", receipts),
        table(spark, "purchase_orders", [po("P1", "M", 9.0), po("P1", "M", 9.0)]),
        table(spark, "consumption_log", used),
    )
    assert [tuple(r) for r in got.collect()] == [("M", day(1, 31), day(2, 28), 10.0, 5.0, 0.3, 12.0, -2.7)]


def test_surplus_is_offered_by_other_warehouses_only(spark):
    def material(key, name, stock_qty, warehouse):
        return (key, name, "c", "kg", stock_qty, 10.0, 100.0, 1.0, "S", warehouse)

    materials = [
        material("LOW", "Steel  Rod", 4.0, "North"),
        material("SAME", "steel rod", 50.0, " north "),
        material("B", " STEEL ROD ", 13.0, "West"),
        material("A", "steel rod", 13.0, "East"),
        material("OTHER", "steel bar", 90.0, "East"),
    ]
    got = movements.surplus_before_reorder(
        table(spark, "raw_materials", materials), table(spark, "purchase_orders", [po("P", "LOW", 1.0)])
    )
    assert [tuple(r) for r in got.collect()] == [("LOW", 5.0, 2, 6.0, "east", True)]


def test_periods_without_stock_and_their_causes(spark):
    """Made-up material that runs out four times; the last period lasts until the final count date."""
    order = lambda po, on, due, came, status: (po, "M", "S", on, due, came, 1.0, None, status)
    orders = [
        order("first", day(3, 4), day(3, 8), day(3, 6), "Delivered"),
        order("late", day(3, 7), day(3, 9), day(3, 12), "Delivered"),
        order("overdue", day(3, 10), day(3, 15), day(3, 17), "Delivered"),
        order("cancelled", day(3, 13), day(3, 14), None, "Cancelled"),
        order("same day", day(3, 20), day(3, 20), None, "Pending"),
    ]
    counts = [(day(3, 1), 0.1), (day(3, 1), 0.2), (day(3, 15), 5.0), (day(3, 15), None), (day(3, 25), None)]
    use = [(3, 0.3), (4, 0.5), (8, 2.0), (10, 2.2), (15, 9.0), (16, 5.0), (18, -1.0), (20, 1.0), (27, 1.0)]
    found = movements.stockout_causes(
        table(spark, "stock_history", [("M", on, qty) for on, qty in counts]),
        table(spark, "goods_receipts", [(1, "first", day(3, 6), 2.5), (2, "late", day(3, 12), 9.0)]),
        table(spark, "purchase_orders", orders),
        table(spark, "consumption_log", [(day(3, n), "M", "d", qty) for n, qty in use]),
    )
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (day(3, 3), day(3, 5), 3, "not ordered"),
        (day(3, 8), day(3, 11), 4, "on the way"),
        (day(3, 16), day(3, 17), 2, "late"),
        (day(3, 20), day(3, 25), 6, "not ordered"),
    ]
