"""Stock jobs: each reads the tables under ``location`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import stock
from stockroom.plans.common import CATEGORY, NAME_TERM, Inventory


def open_po_quantity(spark: SparkSession, location: str) -> DataFrame:
    """Quantity still to arrive per material over open POs."""
    return stock.open_po_quantity(Inventory(spark, location).pos)


def material_availability(spark: SparkSession, location: str) -> DataFrame:
    """Stock on hand plus open PO quantity for every material."""
    inv = Inventory(spark, location)
    return stock.material_availability(inv.materials, inv.pos)


def low_stock_materials(spark: SparkSession, location: str) -> DataFrame:
    """Materials at or below reorder level counting open POs, worst first."""
    inv = Inventory(spark, location)
    return stock.low_stock_materials(inv.materials, inv.suppliers, inv.pos)


def inventory_summary(spark: SparkSession, location: str) -> DataFrame:
    """One row of whole-inventory totals."""
    inv = Inventory(spark, location)
    return stock.inventory_summary(inv.materials, inv.pos)


def materials_by_category(spark: SparkSession, location: str, category: str = CATEGORY) -> DataFrame:
    """Availability and stock value of one category, matched ignoring case."""
    inv = Inventory(spark, location)
    return stock.materials_by_category(inv.materials, inv.suppliers, inv.pos, category)


def warehouse_stock_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Material count, stock value and low count per warehouse."""
    return stock.warehouse_stock_breakdown(Inventory(spark, location).materials)


def inventory_value_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Stock value, counts and low count per case-folded category."""
    inv = Inventory(spark, location)
    return stock.inventory_value_by_category(inv.materials, inv.pos)


def warehouse_category_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Stock value by warehouse and category with subtotals and a grand total."""
    return stock.warehouse_category_rollup(Inventory(spark, location).materials)


def excess_stock_materials(spark: SparkSession, location: str) -> DataFrame:
    """Materials stocked above storage capacity."""
    return stock.excess_stock_materials(Inventory(spark, location).materials)


def stock_health_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Every material with all stock-level flags."""
    inv = Inventory(spark, location)
    return stock.stock_health_snapshot(inv.materials, inv.pos)


def material_name_search(spark: SparkSession, location: str, term: str = NAME_TERM) -> DataFrame:
    """Materials whose name contains ``term``, ignoring case."""
    return stock.material_name_search(Inventory(spark, location).materials, term)


def materials_without_supplier(spark: SparkSession, location: str) -> DataFrame:
    """Materials whose supplier is missing or unknown."""
    inv = Inventory(spark, location)
    return stock.materials_without_supplier(inv.materials, inv.suppliers)


def inactive_supplier_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Materials supplied by inactive suppliers."""
    inv = Inventory(spark, location)
    return stock.inactive_supplier_exposure(inv.materials, inv.suppliers, inv.pos)
