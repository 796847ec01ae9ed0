"""Edge cases on small hand-built tables: boundaries, NULLs, dirty text, ties.

All materials, suppliers, orders and log rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from stockroom.operators import consumption, procurement, stock
from stockroom.sources.tables import inline_rows

AS_OF = dt.date(2026, 6, 30)
D = dt.date


def material(mid, stock_qty=100.0, level=100.0, max_stock=500.0, cost=10.0, supplier="S1",
             warehouse="W1", category="Metals", name=None, unit="kg"):
    return (mid, name or f"name {mid}", category, unit, stock_qty, level, max_stock, cost, supplier, warehouse)


def po(pid, mid, status="Pending", ordered=10.0, received=None, supplier="S1",
       order=D(2026, 6, 1), expected=D(2026, 7, 1), delivered=None):
    return (pid, mid, supplier, order, expected, delivered, ordered, received, status)


SUPPLIERS = [
    ("S1", "Supplier One", "Pune", 4.0, 7, True),
    ("S2", "Supplier Two", " Pune", None, None, False),
    ("S3", "Supplier Three", "PUNE ", 3.0, 5, None),
]


@pytest.fixture()
def tables(spark):
    def build(materials=(), pos=(), log=(), suppliers=SUPPLIERS):
        return (
            inline_rows(spark, "raw_materials", materials),
            inline_rows(spark, "suppliers", suppliers),
            inline_rows(spark, "purchase_orders", pos),
            inline_rows(spark, "consumption_log", log),
        )

    return build


def test_availability_equal_to_level_is_low(tables):
    m, s, p, _ = tables([material("M1", stock_qty=60.0, level=100.0)], [po("P1", "M1", ordered=40.0)])
    assert [r.material_id for r in stock.low_stock_materials(m, s, p).collect()] == ["M1"]


def test_low_on_hand_covered_by_open_po(tables):
    m, s, p, _ = tables([material("M1", stock_qty=10.0, level=100.0)], [po("P1", "M1", ordered=500.0)])
    assert stock.warehouse_stock_breakdown(m).collect()[0].low_stock_count == 1
    assert stock.low_stock_materials(m, s, p).count() == 0


def test_dirty_statuses_are_not_open(tables):
    pos = [po(f"P{i}", "M1", status=st) for i, st in enumerate(["Open", "pending", None, "DELAYED", "Cancelled"])]
    m, s, p, _ = tables([material("M1")], pos)
    assert stock.open_po_quantity(p).count() == 0
    counts = {r.status: r.is_open for r in procurement.po_status_counts(p).collect()}
    assert counts == {"Open": False, "pending": False, None: False, "DELAYED": False, "Cancelled": False}


def test_half_received_delayed_po_is_alerted_and_expedited(tables):
    pos = [po("P1", "M1", status="Delayed", ordered=100.0, received=40.0, expected=D(2026, 6, 20))]
    m, s, p, _ = tables([material("M1", cost=2.5)], pos)
    (alert,) = procurement.delayed_po_alerts(p, m, s, AS_OF).collect()
    assert (alert.days_overdue, alert.outstanding_qty) == (10, 60.0)
    (action,) = procurement.expedite_actions(p, m, s, AS_OF).collect()
    assert action.outstanding_value_inr == 150.0


def test_window_boundaries_of_top_consumed(tables):
    log = [
        (D(2026, 5, 30), "M1", "Line", 1.0),  # 31 days before: out
        (D(2026, 5, 31), "M1", "Line", 2.0),  # 30 days before: in
        (D(2026, 7, 1), "M1", "Line", 4.0),  # after as_of: in
    ]
    m, s, p, c = tables([material("M1")], log=log)
    (row,) = consumption.top_consumed_materials(c, m, s, AS_OF, 5).collect()
    assert row.total_consumed == 6.0


def test_materials_equal_on_seven_keys_merge(tables):
    mats = [material("M1", name="Same"), material("M2", name="Same")]
    log = [(AS_OF, "M1", "Line", 1.0), (AS_OF, "M2", "Line", 2.0)]
    m, s, p, c = tables(mats, log=log)
    rows = consumption.top_consumed_materials(c, m, s, AS_OF, 5).collect()
    assert [(r.name, r.total_consumed) for r in rows] == [("Same", 3.0)]


def test_unknown_supplier_kept_in_totals_only(tables):
    mats = [material("M1", stock_qty=1.0, supplier="s1"), material("M2", stock_qty=1.0, supplier=None)]
    log = [(AS_OF, "M1", "Line", 1.0)]
    m, s, p, c = tables(mats, log=log)
    assert stock.inventory_summary(m, p).collect()[0].total_materials == 2
    assert sum(r.material_count for r in stock.warehouse_stock_breakdown(m).collect()) == 2
    assert stock.low_stock_materials(m, s, p).count() == 0
    assert stock.materials_by_category(m, s, p, "metals").count() == 0
    assert consumption.top_consumed_materials(c, m, s, AS_OF, 5).count() == 0
    problems = {r.material_id: r.problem for r in stock.materials_without_supplier(m, s).collect()}
    assert problems == {"M1": "unknown", "M2": "missing"}


def test_low_material_with_inactive_supplier_is_listed(tables):
    m, s, p, _ = tables([material("M1", stock_qty=1.0, supplier="S2")])
    (row,) = stock.low_stock_materials(m, s, p).collect()
    assert row.supplier_name == "Supplier Two"
    (exposed,) = stock.inactive_supplier_exposure(m, s, p).collect()
    assert exposed.is_low is True


def test_pending_orders_name_the_po_supplier(tables):
    m, s, p, _ = tables([material("M1", supplier="S1")], [po("P1", "M1", supplier="S3")])
    (row,) = procurement.pending_purchase_orders(p, m, s, AS_OF).collect()
    assert row.supplier_name == "Supplier Three"


def test_category_with_quote_is_plain_text(tables):
    m, s, p, _ = tables([material("M1", category="O'Ring"), material("M2", category="x' OR '1'='1")])
    assert [r.material_id for r in stock.materials_by_category(m, s, p, "o'ring").collect()] == ["M1"]


def test_limit_validation(tables):
    m, s, p, c = tables([material("M1")], log=[(AS_OF, "M1", "Line", 1.0)])
    assert consumption.top_consumed_materials(c, m, s, AS_OF, 0).count() == 0
    for bad in (-1, "5", 2.0, True):
        with pytest.raises(ValueError):
            consumption.top_consumed_materials(c, m, s, AS_OF, bad)


def test_zero_reorder_level_sorts_last_without_error(tables):
    mats = [material("M1", stock_qty=0.0, level=0.0), material("M2", stock_qty=1.0, level=10.0)]
    m, s, p, _ = tables(mats)
    assert [r.material_id for r in stock.low_stock_materials(m, s, p).collect()] == ["M2", "M1"]


def test_several_open_pos_count_stock_once(tables):
    pos = [po("P1", "M1", ordered=10.0), po("P2", "M1", ordered=20.0, received=5.0), po("P3", "M1", ordered=None)]
    m, s, p, _ = tables([material("M1", stock_qty=100.0)], pos)
    (row,) = stock.material_availability(m, p).collect()
    assert (row.open_po_qty, row.total_available_qty) == (25.0, 125.0)


def test_over_receipt_goes_negative(tables):
    m, s, p, _ = tables([material("M1")], [po("P1", "M1", ordered=10.0, received=15.0)])
    assert stock.open_po_quantity(p).collect()[0].open_po_qty == -5.0


def test_money_rounds_half_away_from_zero(tables):
    m, s, p, _ = tables([material("M1", stock_qty=1.0, cost=1.005, category="C")])
    (row,) = stock.materials_by_category(m, s, p, "c").collect()
    assert row.stock_value_inr == 1.01


def test_null_warehouse_is_its_own_group_not_counted(tables):
    m, s, p, _ = tables([material("M1", warehouse=None), material("M2", warehouse="W1")])
    groups = {r.warehouse: r.material_count for r in stock.warehouse_stock_breakdown(m).collect()}
    assert groups == {None: 1, "W1": 1}
    assert stock.inventory_summary(m, p).collect()[0].warehouse_count == 1


def test_empty_tables(tables):
    m, s, p, c = tables()
    (row,) = stock.inventory_summary(m, p).collect()
    assert row.total_materials == 0 and row.critical_low_count == 0
    assert row.total_inventory_value_inr is None and row.total_available_qty is None
    assert stock.low_stock_materials(m, s, p).count() == 0
    assert procurement.pending_purchase_orders(p, m, s, AS_OF).count() == 0
    assert consumption.top_consumed_materials(c, m, s, AS_OF, 5).count() == 0
    assert stock.warehouse_stock_breakdown(m).count() == 0


def test_negative_money_display(spark):
    from pyspark.sql import functions as F

    from stockroom.functions.rules import rupees

    df = spark.createDataFrame([(-5.5,), (1234567.125,), (None,)], "v double")
    shown = [r.d for r in df.select(rupees(F.col("v")).alias("d")).collect()]
    assert shown == ["₹-5.50", "₹1,234,567.13", None]


def test_city_spellings_unify(tables):
    _, s, _, _ = tables()
    from stockroom.operators.suppliers import supplier_directory_by_city

    (row,) = supplier_directory_by_city(s).collect()
    assert (row.city_key, row.supplier_count, row.active_count, row.avg_rating) == ("pune", 3, 1, 3.5)
