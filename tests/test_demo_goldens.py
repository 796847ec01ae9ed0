"""Results worked out by hand on the demonstration data set, as of 2026-02-10."""

from __future__ import annotations

import datetime as dt

import pytest

from stockroom.operators import consumption, procurement, stock
from stockroom.sources.loading import demo_tables

AS_OF = dt.date(2026, 2, 10)


@pytest.fixture(scope="module")
def demo(spark):
    tables = demo_tables(spark)
    return tables["raw_materials"], tables["suppliers"], tables["purchase_orders"], tables["consumption_log"]


def test_open_quantity_and_availability(demo):
    materials, _, orders, _ = demo
    rows = stock.open_po_quantity(orders).collect()
    assert {r.material_id: r.open_po_qty for r in rows} == {"OAK": 90.0, "GLUE": 40.0, "OIL": -2.0, "ASH": 15.0}
    rows = stock.material_availability(materials, orders).collect()
    assert {r.material_id: r.total_available_qty for r in rows} == {
        "OAK": 170.0,
        "ASH": 95.0,
        "GLUE": 60.0,
        "SCREW": 500.0,
        "FELT": None,
        "OIL": 3.0,
    }


def test_low_stock_worst_first(demo):
    materials, suppliers, orders, _ = demo
    rows = stock.low_stock_materials(materials, suppliers, orders).collect()
    assert [(r.material_id, r.supplier_name, r.avg_lead_days) for r in rows] == [
        ("OIL", "Lacquer and Glue Works", 14),
        ("ASH", "Valley Sawmill", 9),
    ]


def test_inventory_summary(demo):
    materials, _, orders, _ = demo
    (row,) = stock.inventory_summary(materials, orders).collect()
    assert row.total_materials == 6
    assert row.total_inventory_value_inr == 1000 + 800 + 84 + 1500 + 90
    assert row.total_current_stock_qty == 685.0
    assert row.total_open_po_qty == 143.0
    assert (row.critical_low_count, row.danger_count) == (2, 1)
    assert (row.warehouse_count, row.category_count) == (2, 5)


@pytest.mark.parametrize("category", ["timber", "TIMBER"])
def test_category_in_any_case(demo, category):
    materials, suppliers, orders, _ = demo
    rows = stock.materials_by_category(materials, suppliers, orders, category).collect()
    assert [(r.material_id, r.stock_value_inr) for r in rows] == [("OAK", 1000.0), ("ASH", 800.0)]
    assert stock.materials_by_category(materials, suppliers, orders, "timb").count() == 0


def test_pending_orders_earliest_first(demo):
    materials, suppliers, orders, _ = demo
    rows = procurement.pending_purchase_orders(orders, materials, suppliers, AS_OF).collect()
    assert [(r.po_id, r.days_until_delivery) for r in rows] == [("P3", -10), ("P1", -7), ("P5", 0), ("P2", 5)]


def test_supplier_locations(demo):
    rows = procurement.supplier_locations(demo[1]).collect()
    assert [r.supplier_id for r in rows] == ["LAC", "FIX", "SAW", "NEW"]


def test_top_consumed_breaks_ties_by_name(demo):
    materials, suppliers, _, log = demo
    rows = consumption.top_consumed_materials(log, materials, suppliers, AS_OF, 3).collect()
    assert [(r.name, r.total_consumed, r.consumption_value_inr) for r in rows] == [
        ("Ash boards", 40.0, 400.0),
        ("Oak boards", 40.0, 500.0),
        ("Wood glue", 5.0, 21.0),
    ]
    later = consumption.top_consumed_materials(log, materials, suppliers, dt.date(2026, 3, 6), 9).collect()
    assert [(r.name, r.total_consumed) for r in later] == [("Hard wax oil", 3.0), ("Wood glue", -1.5), ("Screws 4x40", None)]


def test_warehouse_breakdown(demo):
    rows = stock.warehouse_stock_breakdown(demo[0]).collect()
    assert [(r.warehouse, r.material_count, r.total_value_inr, r.low_stock_count) for r in rows] == [
        ("North", 3, 1890.0, 3),
        ("South", 3, 1584.0, 1),
    ]


def test_delayed_orders(demo):
    materials, suppliers, orders, _ = demo
    rows = procurement.delayed_po_alerts(orders, materials, suppliers, AS_OF).collect()
    assert {(r.po_id, r.days_overdue, r.outstanding_qty) for r in rows} == {("P3", 10, -2.0), ("P5", 0, 15.0)}
    rows = procurement.expedite_actions(orders, materials, suppliers, AS_OF).collect()
    assert [r.po_id for r in rows] == ["P5"]
