"""Results worked out by hand where rounding, empty input or very large values matter."""

from __future__ import annotations

import datetime as dt

import pytest

from stockroom.operators import consumption, planning, status_feed, stock, suppliers
from stockroom.plans.consumption import consumption_ingest_validation, read_clean_consumption
from stockroom.sources.tables import inline_rows

DAY = dt.date(2026, 6, 30)


def log_of(spark, *rows):
    """Log rows from (days before DAY, material, quantity)."""
    return inline_rows(spark, "consumption_log", [(DAY - dt.timedelta(d), m, "Line", q) for d, m, q in rows])


def materials_of(spark, *rows):
    """Materials from (id, stock, unit cost)."""
    full = [(m, m, "Metals", "kg", s, 1.0, 100.0, c, "S1", "Warehouse A") for m, s, c in rows]
    return inline_rows(spark, "raw_materials", full)


def test_use_that_a_return_cancels_is_no_use(spark):
    log = log_of(spark, (1, "M1", 0.1), (2, "M1", 0.2), (3, "M1", -0.3), (1, "M2", 3.0))
    materials = materials_of(spark, ("M1", 10.0, 1.0), ("M2", 10.0, 1.0))
    orders = inline_rows(spark, "purchase_orders", [])
    cover = {r.material_id: r.days_of_cover for r in planning.days_of_cover(materials, orders, log, DAY).collect()}
    assert cover == {"M1": None, "M2": pytest.approx(100.0)}
    rows = planning.projected_stockout_date(materials, orders, log, DAY).collect()
    assert [(r.material_id, r.days_to_stockout) for r in rows] == [("M2", 101)]


def test_equal_days_posted_in_parts_are_no_anomaly(spark):
    rows = [(d, "M1", 0.6) for d in range(15)] + [(15, "M1", 0.1), (15, "M1", 0.2), (15, "M1", 0.3)]
    assert consumption.consumption_anomaly_days(log_of(spark, *rows)).count() == 0


def test_equal_totals_are_ranked_by_id(spark):
    log = log_of(spark, (1, "M1", 0.6), (1, "M2", 0.1), (2, "M2", 0.2), (3, "M2", 0.3))
    materials = materials_of(spark, ("M1", 1.0, 1.0), ("M2", 1.0, 1.0))
    rows = consumption.top_consumed_per_warehouse(log, materials, DAY, 1).collect()
    assert [r.material_id for r in rows] == ["M1"]


def test_classes_of_very_large_values(spark):
    log = log_of(spark, (1, "M1", 6e6), (1, "M2", 6e6), (1, "M3", 1.0))
    materials = materials_of(spark, ("M1", 1.0, 1e6), ("M2", 1.0, 1e6), ("M3", 1.0, 1.0))
    rows = {r.material_id: r for r in planning.abc_classification(materials, log, DAY).collect()}
    assert {m: r.abc_class for m, r in rows.items()} == {"M1": "A", "M2": "A", "M3": "C"}
    assert rows["M1"].consumption_value_inr == 6e12
    assert rows["M2"].cumulative_share == pytest.approx(1.0)


def test_products_are_rounded_once(spark):
    row = stock.inventory_value_by_category(
        materials_of(spark, ("M1", 0.3937, 0.0127)), inline_rows(spark, "purchase_orders", [])
    ).first()
    assert row.stock_value_inr == 0.0


def test_grand_totals_of_empty_tables(spark):
    (row,) = consumption.consumption_cube(log_of(spark), materials_of(spark)).collect()
    assert (row.grouping_id, row.total_qty, row.entry_count) == (7, None, 0)
    (row,) = stock.warehouse_category_rollup(materials_of(spark)).collect()
    assert (row.grouping_level, row.material_count) == (2, 0)


def test_shares_of_many_suppliers_add_up(spark):
    rows = [(f"M{i}", f"M{i}", "Metals", "kg", 1.0, 1.0, 9.0, 1.0, f"S{i}", "Warehouse A") for i in range(3000)]
    materials = inline_rows(spark, "raw_materials", rows)
    shares = suppliers.supplier_concentration(inline_rows(spark, "suppliers", []), materials).collect()
    assert sum(r.value_share for r in shares) == pytest.approx(1.0, abs=1e-12)


def test_quarantine_holds_an_event_once(spark):
    event = (1, "PO-unknown", "Delayed", None, None, dt.datetime(2026, 6, 1))
    feed = inline_rows(spark, "po_status_updates", [event, event])
    _, quarantined = status_feed.merge_po_status(inline_rows(spark, "purchase_orders", []), feed)
    assert quarantined.count() == 1


@pytest.mark.parametrize("quantity, clean, bad", [(1.0, 1, 0), (None, 0, 1)])
def test_validation_when_one_outcome_is_missing(spark, work_dir, quantity, clean, bad):
    log_of(spark, (1, "M1", quantity)).write.parquet(f"{work_dir}/consumption_log.parquet")
    materials_of(spark, ("M1", 1.0, 1.0)).write.parquet(f"{work_dir}/raw_materials.parquet")
    quarantined = consumption_ingest_validation(spark, work_dir, DAY, f"{work_dir}/out")
    assert quarantined.count() == bad
    assert read_clean_consumption(spark, f"{work_dir}/out").count() == clean
