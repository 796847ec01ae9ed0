"""Purchase-order operators: open orders, delays, receipts and reference checks.

A PO is open when its status is exactly Pending, In Transit or Delayed
(``stockroom.functions.rules.OPEN_STATUSES``); openness ignores quantities and
dates, so a Delayed PO received in full is open with nothing outstanding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.rules import (
    date_lit,
    days_between,
    exact,
    is_open,
    money,
    open_flag,
    outstanding_qty,
    to_double,
)


def _material_names(materials: DataFrame, *extra: str) -> DataFrame:
    return materials.select("material_id", F.col("name").alias("material_name"), *extra)


def _supplier_names(suppliers: DataFrame) -> DataFrame:
    return suppliers.select("supplier_id", F.col("name").alias("supplier_name"))


def pending_purchase_orders(
    pos: DataFrame, materials: DataFrame, suppliers: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Open POs with material and supplier names and signed days until delivery.

    The supplier is the PO's own, which may differ from the material's. POs
    naming an unknown material or supplier are left out. ``as_of`` stands for
    today and filters nothing. Earliest expected date first (NULL first), then
    PO id.
    """
    return (
        pos.where(is_open())
        .join(_material_names(materials, "unit"), "material_id", "inner")
        .join(_supplier_names(suppliers), "supplier_id", "inner")
        .orderBy(F.col("expected_date").asc_nulls_first(), F.col("po_id").asc())
        .select(
            "po_id",
            "material_name",
            "supplier_name",
            "qty_ordered",
            "unit",
            "order_date",
            "expected_date",
            "status",
            days_between("expected_date", date_lit(as_of)).alias("days_until_delivery"),
        )
    )


def supplier_locations(suppliers: DataFrame) -> DataFrame:
    """Supplier directory by city then name, values unchanged (inactive included)."""
    return suppliers.orderBy(
        F.col("city").asc_nulls_first(), F.col("name").asc_nulls_first(), F.col("supplier_id").asc()
    ).select(
        "supplier_id",
        F.col("name").alias("supplier_name"),
        "city",
        "rating",
        "avg_lead_days",
        "is_active",
    )


def delayed_pos(
    pos: DataFrame, materials: DataFrame, suppliers: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Delayed POs with known material and supplier, with the material's unit cost."""
    return (
        pos.where(F.col("status") == "Delayed")
        .join(_material_names(materials, "unit_cost"), "material_id", "inner")
        .join(_supplier_names(suppliers), "supplier_id", "inner")
        .select(
            "po_id",
            "material_name",
            "supplier_name",
            "expected_date",
            days_between(date_lit(as_of), "expected_date").alias("days_overdue"),
            to_double(outstanding_qty()).alias("outstanding_qty"),
            "unit_cost",
        )
    )


def delayed_po_alerts(
    pos: DataFrame, materials: DataFrame, suppliers: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """POs with status exactly 'Delayed', days overdue (signed) and outstanding quantity."""
    return delayed_pos(pos, materials, suppliers, as_of).drop("unit_cost")


def expedite_actions(
    pos: DataFrame, materials: DataFrame, suppliers: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """One expedite suggestion per delayed PO with goods still due, with their value."""
    return (
        delayed_pos(pos, materials, suppliers, as_of)
        .where(F.col("outstanding_qty") > 0)
        .select(
            "po_id",
            "supplier_name",
            "material_name",
            "outstanding_qty",
            money(exact("outstanding_qty") * exact("unit_cost")).alias("outstanding_value_inr"),
            "days_overdue",
        )
    )


def overdue_open_pos(pos: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Open POs whose expected date is before ``as_of``, whatever the status says."""
    day = date_lit(as_of)
    return pos.where(is_open() & (F.col("expected_date") < day)).select(
        "po_id",
        "material_id",
        "supplier_id",
        "status",
        "expected_date",
        days_between(day, "expected_date").alias("days_overdue"),
        to_double(outstanding_qty()).alias("outstanding_qty"),
    )


def open_po_aging(pos: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Open POs bucketed by days since ordering: future, 0-30, 31-60, 61-90, >90."""
    age = days_between(date_lit(as_of), "order_date")
    bucket = (
        F.when(age < 0, "future")
        .when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise(">90")
    )
    return (
        pos.where(is_open())
        .groupBy(bucket.alias("age_bucket"))
        .agg(
            F.count(F.lit(1)).alias("po_count"),
            to_double(F.sum(outstanding_qty())).alias("outstanding_qty"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )


def inbound_schedule_weekly(pos: DataFrame) -> DataFrame:
    """Open quantity expected per material and week (weeks start on Monday)."""
    return (
        pos.where(is_open() & F.col("expected_date").isNotNull())
        .groupBy("material_id", F.trunc("expected_date", "week").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("po_count"),
            to_double(F.sum(outstanding_qty())).alias("outstanding_qty"),
        )
    )


def delivered_late_pos(pos: DataFrame) -> DataFrame:
    """POs delivered after their promised date, whatever their status text."""
    return pos.where(F.col("actual_delivery") > F.col("expected_date")).select(
        "po_id",
        "material_id",
        "supplier_id",
        "status",
        "expected_date",
        "actual_delivery",
        days_between("actual_delivery", "expected_date").alias("delay_days"),
    )


def receipt_discrepancies(pos: DataFrame) -> DataFrame:
    """Delivered POs whose received quantity is missing, short or over."""
    ordered, received = F.col("qty_ordered"), F.col("qty_received")
    kind = (
        F.when(ordered.isNull() | received.isNull(), "missing")
        .when(received < ordered, "short")
        .when(received > ordered, "over")
    )
    return (
        pos.where(F.col("status") == "Delivered")
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(
            "po_id",
            "material_id",
            "supplier_id",
            "qty_ordered",
            "qty_received",
            to_double(exact("qty_received") - exact("qty_ordered")).alias("difference"),
            "kind",
        )
    )


def po_status_counts(pos: DataFrame) -> DataFrame:
    """POs per exact status value (NULL its own row) with quantities and openness."""
    return (
        pos.groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("po_count"),
            to_double(F.sum(exact("qty_ordered"))).alias("total_qty_ordered"),
            to_double(F.sum(exact("qty_received"))).alias("total_qty_received"),
        )
        .withColumn("is_open", open_flag("status"))
    )


def po_supplier_mismatch(pos: DataFrame, materials: DataFrame) -> DataFrame:
    """POs placed with another supplier than their material's assigned one."""
    assigned = materials.select("material_id", F.col("supplier_id").alias("material_supplier_id"))
    return (
        pos.join(assigned, "material_id", "inner")
        .where(F.col("supplier_id") != F.col("material_supplier_id"))
        .select(
            "po_id",
            "material_id",
            F.col("supplier_id").alias("po_supplier_id"),
            "material_supplier_id",
            "status",
        )
    )


def po_reference_problems(pos: DataFrame, materials: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per PO and reference problem: unknown material, missing or unknown supplier."""
    known_material = materials.select("material_id", F.lit(True).alias("_known_material"))
    known_supplier = suppliers.select("supplier_id", F.lit(True).alias("_known_supplier"))
    problems = F.filter(
        F.array(
            F.when(F.col("_known_material").isNull(), F.lit("unknown_material")),
            F.when(F.col("supplier_id").isNull(), F.lit("missing_supplier")),
            F.when(
                F.col("supplier_id").isNotNull() & F.col("_known_supplier").isNull(),
                F.lit("unknown_supplier"),
            ),
        ),
        lambda p: p.isNotNull(),
    )
    return (
        pos.join(known_material, "material_id", "left")
        .join(known_supplier, "supplier_id", "left")
        .select("po_id", F.explode(problems).alias("problem"), "material_id", "supplier_id", "status")
    )


def supplier_open_order_exposure(
    pos: DataFrame, materials: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Open POs per PO supplier (NULL its own row): count, quantity and value due.

    Aggregated per supplier before the directory is joined, so the join sees
    one row per supplier.
    """
    costs = materials.select("material_id", "unit_cost")
    due = outstanding_qty()
    per_supplier = (
        pos.where(is_open())
        .join(costs, "material_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("open_po_count"),
            to_double(F.sum(due)).alias("outstanding_qty"),
            money(F.sum(due * exact("unit_cost"))).alias("outstanding_value_inr"),
        )
    )
    directory = suppliers.select("supplier_id", F.col("name").alias("supplier_name"), "is_active")
    return per_supplier.join(directory, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "is_active",
        "open_po_count",
        "outstanding_qty",
        "outstanding_value_inr",
    )


def inbound_value_by_warehouse(pos: DataFrame, materials: DataFrame) -> DataFrame:
    """Open POs per receiving warehouse (the material's, exact text, NULL its
    own row): count, quantity and value still to arrive.

    Only POs of known materials count; value terms with a NULL unit cost or
    ordered quantity are skipped. Tells each store how much is on its way.
    """
    due = outstanding_qty()
    return (
        pos.where(is_open())
        .join(materials.select("material_id", "warehouse", "unit_cost"), "material_id", "inner")
        .groupBy("warehouse")
        .agg(
            F.count(F.lit(1)).alias("open_po_count"),
            to_double(F.sum(due)).alias("outstanding_qty"),
            money(F.sum(due * exact("unit_cost"))).alias("outstanding_value_inr"),
        )
    )
