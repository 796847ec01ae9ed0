"""Prices of a day, by hand-made rows with ties, withdrawn offers and late entries."""

from __future__ import annotations

import datetime as dt

from stockroom.operators.prices import consumption_cost_at_day_price, fifo_stock_valuation, po_price_check
from stockroom.sources.schemas import SCHEMAS


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


# Made-up offers: S1 corrects its price of day 5 and withdraws on day 20; S2 is as cheap from day 10.
PRICES = [
    (1, "M", "S1", day(1), 10.0),
    (2, "M", "S1", day(5), 90.0),
    (4, "M", "S1", day(5), 8.0),
    (3, "M", "S2", day(10), 8.0),
    (5, "M", "S1", day(20), None),
    (6, "M", "S0", day(10), 8.0),
    (7, "N", "S1", day(1), 1.005),
]


def test_order_prices(spark):
    order = lambda po, material, supplier, on, qty: (po, material, supplier, on, None, None, qty, None, "Pending")
    orders = [
        order("early", "M", "S1", day(4), 2.0),
        order("corrected", "M", "S1", day(5), 2.0),
        order("tie, own", "M", "S2", day(12), 1.0),
        order("dearer", "M", "S1", day(3), 1.0),
        order("withdrawn", "M", "S1", day(25), 1.0),
        order("before any", "M", "S2", day(9), 1.0),
        order("no supplier", "M", None, day(12), 1.0),
        order("unknown", "M", "S9", day(12), 1.0),
        order("no quantity", "M", "S1", day(12), None),
        order("half a cent", "N", "S1", day(9), 1.0),
    ]
    found = po_price_check(table(spark, "purchase_orders", orders), table(spark, "price_history", PRICES))
    assert {r.po_id: tuple(r)[1:] for r in found.collect()} == {
        "early": (10.0, 20.0, "S1", 10.0, 0.0),
        "corrected": (8.0, 16.0, "S1", 8.0, 0.0),
        "tie, own": (8.0, 8.0, "S2", 8.0, 0.0),
        "dearer": (10.0, 10.0, "S1", 10.0, 0.0),
        "half a cent": (1.005, 1.01, "S1", 1.005, 0.0),
    }


def test_use_at_many_prices(spark):
    material = lambda id_, supplier, cost: (id_, "x", "c", "kg", 1.0, 1.0, 1.0, cost, supplier, "w")
    materials = table(spark, "raw_materials", [material("M", "S1", 2.0), material("K", None, None), material("B", "S", 1.0)])
    prices = PRICES + [(100 + n, "B", "S", dt.date(2024, 1, 1) + dt.timedelta(n), float(n)) for n in range(700)]
    log = [(day(4), "M", "d", 1.0), (day(4), "M", "d", 1.0), (day(6), "M", "d", -0.5), (day(21), "M", "d", 4.0)]
    log += [(day(6), "M", "d", None), (day(6), "K", "d", 3.0), (day(6), "?", "d", 3.0)]
    log += [(dt.date(2024, 2, 1) + dt.timedelta(n), "B", "d", 2.0) for n in range(29)]
    found = consumption_cost_at_day_price(
        table(spark, "consumption_log", log), materials, table(spark, "price_history", prices)
    )
    assert {r.material_id: tuple(r)[1:] for r in found.collect()} == {
        "M": (day(1), 5.5, 1.5, 16.0, 3.0),
        "K": (day(1), 3.0, 0.0, None, None),
        "B": (dt.date(2024, 2, 1), 58.0, 58.0, 2.0 * sum(range(31, 60)), 58.0),
    }


def test_stock_at_the_cost_of_its_latest_deliveries(spark):
    """Made-up materials: M's stock spans four deliveries, N's outlasts its only one."""
    material = lambda id_, stock, cost: (id_, "x", "c", "kg", stock, 1.0, 1.0, cost, "S1", "w")
    materials = [material("M", 10.0, 3.0), material("N", 5.0, None), material("K", 2.0, 1.005), material("E", 0.0, 1.0)]
    materials += [material("F", 0.3, None)]
    order = lambda po, of, supplier, on: (po, of, supplier, on, None, None, 1.0, None, "Delivered")
    orders = [order("a", "M", "S1", day(1)), order("b", "M", "S1", day(6)), order("c", "M", "S9", day(6))]
    orders += [order("n", "N", "S1", day(2)), order("f", "F", "S1", day(2))]
    receipts = [
        (1, "a", day(3), 50.0),
        (2, "a", day(4), 3.0),
        (3, "b", day(8), 4.0),
        (4, "c", day(8), 2.0),
        (5, "b", day(9), 3.0),
        (6, "b", day(10), -3.0),
        (7, "n", day(9), 4.0),
        (8, "unknown", day(9), 4.0),
        (9, "f", day(8), 0.1),
        (10, "f", day(9), 0.2),
    ]
    offers = PRICES + [(8, "F", "S1", day(1), 10.0)]
    found = fifo_stock_valuation(
        table(spark, "raw_materials", materials),
        table(spark, "purchase_orders", orders),
        table(spark, "goods_receipts", receipts),
        table(spark, "price_history", offers),
    )
    assert {r.material_id: tuple(r)[1:] for r in found.collect()} == {
        "M": (0.0, day(4), 7 * 8.0 + 2 * 3.0 + 1 * 10.0, 30.0),
        "N": (1.0, day(9), None, None),
        "K": (2.0, None, 2.01, 2.01),
        "F": (0.0, day(8), 3.0, None),
    }
