"""Stock-level operators over the materials master and open purchase orders.

Every operator takes DataFrames with the declared schemas of
``stockroom.sources.schemas`` and returns a lazy DataFrame.

Joins to the supplier directory and to per-material aggregates are left to
the optimizer: adaptive execution broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
sort-merge join otherwise. Per-material aggregates are computed before they are
joined, so a material with many POs never multiplies stock rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.rules import (
    EXACT,
    check_text,
    exact,
    is_open,
    money,
    outstanding_qty,
    to_double,
    value_of,
)

MATERIAL_COLUMNS = (
    "material_id",
    "name",
    "category",
    "unit",
    "current_stock",
    "reorder_level",
    "max_stock",
    "unit_cost",
    "supplier_id",
    "warehouse",
)

BASES = ("on_hand", "available")


def open_po_quantity(pos: DataFrame) -> DataFrame:
    """Quantity still to arrive per material over open POs.

    One row per material id with at least one open PO, known material or not.
    ``open_po_qty`` sums ordered minus received (NULL received as 0); a PO with
    NULL ordered adds nothing; over-receipts are negative and not clamped.
    """
    return (
        pos.where(is_open())
        .groupBy("material_id")
        .agg(to_double(F.sum(outstanding_qty())).alias("open_po_qty"))
    )


def _open_qty_exact(pos: DataFrame) -> DataFrame:
    return (
        pos.where(is_open())
        .groupBy("material_id")
        .agg(F.sum(outstanding_qty()).alias("_open_exact"))
    )


def material_availability(materials: DataFrame, pos: DataFrame) -> DataFrame:
    """Every material with ``open_po_qty`` and ``total_available_qty``.

    No material is dropped. A missing or NULL open quantity is 0; availability
    is stock on hand plus open quantity, NULL when stock is NULL. POs naming
    unknown materials are ignored.
    """
    zero = F.lit(0).cast(EXACT)
    open_exact = F.coalesce(F.col("_open_exact"), zero)
    return (
        materials.select(*MATERIAL_COLUMNS)
        .join(_open_qty_exact(pos), "material_id", "left")
        .select(
            *MATERIAL_COLUMNS,
            to_double(open_exact).alias("open_po_qty"),
            to_double(exact("current_stock") + open_exact).alias("total_available_qty"),
        )
    )


def _supplier_names(suppliers: DataFrame, *extra: str) -> DataFrame:
    return suppliers.select("supplier_id", F.col("name").alias("supplier_name"), *extra)


def low_stock_materials(materials: DataFrame, suppliers: DataFrame, pos: DataFrame) -> DataFrame:
    """Materials at or below their reorder level counting open POs, worst first.

    Only materials whose supplier id exists in the directory appear (inactive
    suppliers count). Sorted by availability / reorder level ascending, with
    undefined ratios (reorder level 0) last, then material id.
    """
    avail = material_availability(materials, pos).where(
        F.col("total_available_qty") <= F.col("reorder_level")
    )
    ratio = F.try_divide(F.col("total_available_qty"), F.col("reorder_level"))
    return (
        avail.join(_supplier_names(suppliers, "avg_lead_days"), "supplier_id", "inner")
        .orderBy(ratio.asc_nulls_last(), F.col("material_id").asc())
        .select(
            "material_id",
            "name",
            "category",
            "current_stock",
            "open_po_qty",
            "total_available_qty",
            "reorder_level",
            "unit",
            "unit_cost",
            "warehouse",
            "supplier_name",
            "avg_lead_days",
        )
    )


def inventory_summary(materials: DataFrame, pos: DataFrame) -> DataFrame:
    """One row of whole-inventory totals.

    Sums are exact and rounded to 2 decimals after summing; quantities of
    different units are added together. Low counts use availability; warehouse
    and category counts are distinct non-NULL exact texts. Empty input gives
    counts 0 and NULL sums.
    """
    d2 = material_availability(materials, pos)
    avail = F.col("total_available_qty")
    level = F.col("reorder_level")
    return d2.agg(
        F.count(F.lit(1)).alias("total_materials"),
        money(F.sum(value_of("current_stock", "unit_cost"))).alias("total_inventory_value_inr"),
        money(F.sum(exact("current_stock"))).alias("total_current_stock_qty"),
        money(F.sum(exact("open_po_qty"))).alias("total_open_po_qty"),
        money(F.sum(exact("total_available_qty"))).alias("total_available_qty"),
        F.count_if(avail <= level).alias("critical_low_count"),
        F.count_if(avail <= level * 0.5).alias("danger_count"),
        F.count_distinct("warehouse").alias("warehouse_count"),
        F.count_distinct("category").alias("category_count"),
    )


def materials_by_category(
    materials: DataFrame, suppliers: DataFrame, pos: DataFrame, category: str
) -> DataFrame:
    """Availability and stock value of one category, matched ignoring case.

    Whole-string match after lower-casing both sides, no trimming. Only
    materials with a known supplier appear. Largest availability first (NULL
    last), then material id.
    """
    check_text("category", category)
    in_category = materials.where(F.lower(F.col("category")) == F.lower(F.lit(category)))
    return (
        material_availability(in_category, pos)
        .join(_supplier_names(suppliers), "supplier_id", "inner")
        .orderBy(F.col("total_available_qty").desc_nulls_last(), F.col("material_id").asc())
        .select(
            "material_id",
            "name",
            "current_stock",
            "open_po_qty",
            "total_available_qty",
            "reorder_level",
            "unit",
            "unit_cost",
            money(value_of("current_stock", "unit_cost")).alias("stock_value_inr"),
            "warehouse",
            "supplier_name",
        )
    )


def warehouse_stock_breakdown(materials: DataFrame) -> DataFrame:
    """Material count, stock value and on-hand low count per warehouse.

    Warehouses compare as exact text, NULL its own row. Highest value first
    (NULL last), then warehouse.
    """
    return (
        materials.groupBy("warehouse")
        .agg(
            F.count(F.lit(1)).alias("material_count"),
            money(F.sum(value_of("current_stock", "unit_cost"))).alias("total_value_inr"),
            F.count_if(F.col("current_stock") <= F.col("reorder_level")).alias("low_stock_count"),
        )
        .orderBy(F.col("total_value_inr").desc_nulls_last(), F.col("warehouse").asc())
    )


def inventory_value_by_category(materials: DataFrame, pos: DataFrame) -> DataFrame:
    """Stock value, material count and low-availability count per category.

    Categories group after Unicode lower-casing without trimming; NULL is its
    own group.
    """
    return (
        material_availability(materials, pos)
        .groupBy(F.lower(F.col("category")).alias("category_key"))
        .agg(
            F.count(F.lit(1)).alias("material_count"),
            money(F.sum(value_of("current_stock", "unit_cost"))).alias("stock_value_inr"),
            F.count_if(F.col("total_available_qty") <= F.col("reorder_level")).alias("low_count"),
        )
    )


def warehouse_category_rollup(materials: DataFrame) -> DataFrame:
    """Stock value and counts per (warehouse, category), per warehouse, and overall.

    ``grouping_level`` is 0 for pairs, 1 for warehouse subtotals and 2 for the
    grand total; NULL data values stay distinct from rolled-up columns.
    """
    level = (
        F.when(F.grouping_id() == 0, 0).when(F.grouping_id() == 1, 1).otherwise(2).cast("int")
    )
    count = F.count(F.lit(1)).alias("material_count")
    value = money(F.sum(value_of("current_stock", "unit_cost"))).alias("stock_value_inr")
    groups = materials.rollup("warehouse", "category").agg(level.alias("grouping_level"), count, value)
    # A rollup of no rows has no grand total; an aggregate without groups always has.
    total = materials.agg(F.lit(2).alias("grouping_level"), count, value)
    return (
        groups.where(F.col("grouping_level") < 2)
        .unionByName(total, allowMissingColumns=True)
        .select("warehouse", "category", "grouping_level", "material_count", "stock_value_inr")
    )


def excess_stock_materials(materials: DataFrame) -> DataFrame:
    """Materials holding more stock than their storage capacity."""
    excess = exact("current_stock") - exact("max_stock")
    return materials.where(F.col("current_stock") > F.col("max_stock")).select(
        "material_id",
        "name",
        "warehouse",
        "current_stock",
        "max_stock",
        to_double(excess).alias("excess_qty"),
        money(excess * exact("unit_cost")).alias("excess_value_inr"),
    )


def stock_health_snapshot(materials: DataFrame, pos: DataFrame) -> DataFrame:
    """Every material with the five stock-level flags side by side.

    The four notions of "low" are kept apart on purpose; a flag whose inputs
    are NULL is false.
    """

    def flag(c):
        return F.coalesce(c, F.lit(False))

    avail, level = F.col("total_available_qty"), F.col("reorder_level")
    stock = F.col("current_stock")
    return material_availability(materials, pos).select(
        "material_id",
        "warehouse",
        "total_available_qty",
        flag(avail <= level).alias("low_available"),
        flag(avail <= level * 0.5).alias("danger"),
        flag(stock <= level).alias("low_on_hand"),
        flag(stock * 2 < level).alias("critical"),
        flag(stock > F.col("max_stock")).alias("excess"),
    )


def material_name_search(materials: DataFrame, term: str) -> DataFrame:
    """Materials whose lower-cased name contains the lower-cased term.

    Nothing is trimmed; the empty term matches every row.
    """
    check_text("term", term)
    return materials.where(F.lower(F.col("name")).contains(F.lower(F.lit(term)))).select(
        "material_id", "name", "category", "current_stock", "unit", "warehouse"
    )


def _known_suppliers(suppliers: DataFrame) -> DataFrame:
    return suppliers.select("supplier_id", F.lit(True).alias("_known_supplier"))


def materials_without_supplier(materials: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Materials whose supplier id is NULL ('missing') or not in the directory ('unknown').

    These are the rows the supplier-joined queries drop. Ids compare exactly,
    so a lower-case copy of a real id is unknown.
    """
    problem = (
        F.when(F.col("supplier_id").isNull(), "missing")
        .when(F.col("_known_supplier").isNull(), "unknown")
    )
    return (
        materials.join(_known_suppliers(suppliers), "supplier_id", "left")
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            "material_id",
            "name",
            "supplier_id",
            "problem",
            money(value_of("current_stock", "unit_cost")).alias("stock_value_inr"),
        )
    )


def inactive_supplier_exposure(
    materials: DataFrame, suppliers: DataFrame, pos: DataFrame
) -> DataFrame:
    """Materials whose supplier is inactive, with stock, open orders and a low flag.

    ``is_active`` NULL is not inactive. ``is_low`` is NULL when a side is NULL.
    """
    inactive = suppliers.where(F.col("is_active") == F.lit(False)).select(
        "supplier_id", F.col("name").alias("supplier_name")
    )
    return (
        material_availability(materials, pos)
        .join(inactive, "supplier_id", "inner")
        .select(
            "material_id",
            "name",
            "supplier_id",
            "supplier_name",
            "current_stock",
            "open_po_qty",
            "total_available_qty",
            (F.col("total_available_qty") <= F.col("reorder_level")).alias("is_low"),
        )
    )


def check_basis(basis: str) -> str:
    if basis not in BASES:
        raise ValueError(f"basis must be one of {BASES}, got {basis!r}")
    return basis


def critical_materials(materials: DataFrame, pos: DataFrame, basis: str = "on_hand") -> DataFrame:
    """Availability rows (all columns) whose tested stock is strictly below half
    the reorder level. ``basis`` picks stock on hand or availability."""
    check_basis(basis)
    tested = F.col("current_stock" if basis == "on_hand" else "total_available_qty")
    return material_availability(materials, pos).where(tested * 2 < F.col("reorder_level"))
