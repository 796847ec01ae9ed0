"""Relations that must hold between queries, and independence from layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockroom.operators import consumption, procurement, stock
from tests.compare import mismatches, rows_of

AS_OF = dt.date(2026, 6, 30)
NAMES = ("raw_materials", "suppliers", "purchase_orders", "consumption_log")


def _tables(spark, location):
    return [spark.read.parquet(f"{location}/{name}.parquet") for name in NAMES]


def test_warehouse_counts_add_up_to_the_summary(spark, small_dir):
    materials, _, pos, _ = _tables(spark, small_dir)
    per_warehouse = stock.warehouse_stock_breakdown(materials).agg(F.sum("material_count")).collect()[0][0]
    (summary,) = stock.inventory_summary(materials, pos).collect()
    assert per_warehouse == summary.total_materials


def test_low_stock_rows_equal_critical_count_when_suppliers_exist(spark, small_dir):
    materials, suppliers, pos, _ = _tables(spark, small_dir)
    known = materials.join(suppliers.select("supplier_id"), "supplier_id", "left_semi")
    (summary,) = stock.inventory_summary(known, pos).collect()
    assert stock.low_stock_materials(known, suppliers, pos).count() == summary.critical_low_count


def test_open_quantity_sums_match(spark, small_dir):
    materials, suppliers, pos, _ = _tables(spark, small_dir)
    per_material = stock.open_po_quantity(pos).agg(F.sum("open_po_qty")).collect()[0][0]
    per_supplier = procurement.supplier_open_order_exposure(pos, materials, suppliers).agg(
        F.sum("outstanding_qty")
    ).collect()[0][0]
    assert abs(per_material - per_supplier) < 1e-6


def test_repartitioned_input_gives_the_same_results(spark, small_dir):
    materials, suppliers, pos, log = _tables(spark, small_dir)
    shuffled = [df.repartition(7, F.rand(seed=3)) for df in (materials, suppliers, pos, log)]
    for build in (
        lambda m, s, p, c: stock.low_stock_materials(m, s, p),
        lambda m, s, p, c: stock.inventory_summary(m, p),
        lambda m, s, p, c: consumption.top_consumed_materials(c, m, s, AS_OF, 5),
        lambda m, s, p, c: consumption.rolling_30day_consumption(c),
    ):
        first = build(materials, suppliers, pos, log).toPandas()
        second = build(*shuffled).toPandas()
        assert not mismatches(rows_of(first), rows_of(second), ordered=False)
