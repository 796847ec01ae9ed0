"""Supplier operators: directory by city, punctuality, lead times, scorecard.

Purchase orders are aggregated per PO supplier id before the directory is
joined, so each join sees one row per supplier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.rules import is_open, money, value_of
from stockroom.session import scratch_root


def supplier_directory_by_city(suppliers: DataFrame) -> DataFrame:
    """Supplier counts, active counts and mean rating per unified city spelling.

    The city key drops surrounding white space (Unicode) and lower-cases;
    NULL city is its own row.
    """
    city_key = F.lower(F.regexp_replace(F.col("city"), r"(?U)^\s+|\s+$", ""))
    return suppliers.groupBy(city_key.alias("city_key")).agg(
        F.count(F.lit(1)).alias("supplier_count"),
        F.count_if(F.col("is_active")).alias("active_count"),
        F.avg("rating").alias("avg_rating"),
    )


def _delivery_delay() -> F.Column:
    return F.datediff(F.col("actual_delivery"), F.col("expected_date"))


def supplier_on_time_performance(pos: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per PO supplier: received POs, on-time count and rate, mean signed delay."""
    counted = pos.where(
        F.col("supplier_id").isNotNull()
        & F.col("expected_date").isNotNull()
        & F.col("actual_delivery").isNotNull()
    )
    per_supplier = counted.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("delivered_count"),
        F.count_if(F.col("actual_delivery") <= F.col("expected_date")).alias("on_time_count"),
        F.avg(_delivery_delay()).alias("avg_delay_days"),
    )
    names = suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    return per_supplier.join(names, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "delivered_count",
        "on_time_count",
        (F.col("on_time_count") / F.col("delivered_count")).alias("on_time_rate"),
        "avg_delay_days",
    )


def supplier_actual_lead_time(pos: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Stated against actual lead time (order to delivery) per PO supplier."""
    lead = F.datediff(F.col("actual_delivery"), F.col("order_date"))
    per_supplier = (
        pos.where(
            F.col("supplier_id").isNotNull()
            & F.col("order_date").isNotNull()
            & F.col("actual_delivery").isNotNull()
        )
        .groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("po_count"),
            F.avg(lead).alias("actual_avg_lead_days"),
            F.max(lead).cast("long").alias("actual_max_lead_days"),
        )
    )
    stated = suppliers.select("supplier_id", F.col("avg_lead_days").alias("stated_lead_days"))
    return per_supplier.join(stated, "supplier_id", "left").select(
        "supplier_id",
        "stated_lead_days",
        "po_count",
        "actual_avg_lead_days",
        "actual_max_lead_days",
        (F.col("actual_avg_lead_days") - F.col("stated_lead_days")).alias("lead_gap_days"),
    )


def supplier_delivery_trend(pos: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Punctuality per PO supplier and delivery month.

    A PO counts in the month of its actual delivery when its supplier id,
    expected date and actual delivery are known, whatever its status. Rows:
    supplier_id, supplier_name (NULL when unknown), month_start,
    delivered_count, on_time_count, on_time_rate and the mean signed delay
    against the promised date.
    """
    per_month = (
        pos.where(
            F.col("supplier_id").isNotNull()
            & F.col("expected_date").isNotNull()
            & F.col("actual_delivery").isNotNull()
        )
        .groupBy("supplier_id", F.trunc("actual_delivery", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("delivered_count"),
            F.count_if(F.col("actual_delivery") <= F.col("expected_date")).alias("on_time_count"),
            F.avg(_delivery_delay()).alias("avg_delay_days"),
        )
    )
    names = suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    return per_month.join(names, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "month_start",
        "delivered_count",
        "on_time_count",
        (F.col("on_time_count") / F.col("delivered_count")).alias("on_time_rate"),
        "avg_delay_days",
    )


def supplier_scorecard(suppliers: DataFrame, materials: DataFrame, pos: DataFrame) -> DataFrame:
    """One row per supplier: rating, materials supplied, open POs, on-time rate.

    All PO figures come from a single aggregation of the PO table.
    """
    material_counts = materials.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("_materials")
    )
    measured = F.col("expected_date").isNotNull() & F.col("actual_delivery").isNotNull()
    po_figures = pos.groupBy("supplier_id").agg(
        F.count_if(is_open()).alias("_open"),
        F.count_if(measured).alias("_measured"),
        F.count_if(measured & (F.col("actual_delivery") <= F.col("expected_date"))).alias("_on_time"),
    )
    return (
        suppliers.join(material_counts, "supplier_id", "left")
        .join(po_figures, "supplier_id", "left")
        .select(
            "supplier_id",
            F.col("name").alias("supplier_name"),
            "rating",
            "is_active",
            F.coalesce(F.col("_materials"), F.lit(0)).cast("long").alias("material_count"),
            F.coalesce(F.col("_open"), F.lit(0)).cast("long").alias("open_po_count"),
            F.when(F.col("_measured") > 0, F.col("_on_time") / F.col("_measured")).alias(
                "on_time_rate"
            ),
        )
    )


def supplier_concentration(suppliers: DataFrame, materials: DataFrame) -> DataFrame:
    """How much of the stock value depends on each supplier.

    One row per material supplier id (exact text, NULL its own row):
    material_count, stock_value_inr (exact, rounded) and value_share of the
    total stock value; largest value first (NULL last), then supplier id. The
    per-supplier sums are checkpointed, so the total and the rows both read
    them instead of scanning the materials twice; the order is a distributed
    sort, so no single task sees every supplier.
    """
    scratch_root(materials.sparkSession)
    per_supplier = (
        materials.groupBy("supplier_id")
        .agg(
            F.count(F.lit(1)).alias("material_count"),
            F.sum(value_of("current_stock", "unit_cost")).alias("_value"),
        )
        .checkpoint(eager=True)
    )
    total = per_supplier.agg(F.sum("_value")).scalar()
    names = suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    share = F.when(total != 0, F.col("_value").cast("double") / total.cast("double"))
    return (
        per_supplier.join(names, "supplier_id", "left")
        .orderBy(F.col("_value").desc_nulls_last(), F.col("supplier_id").asc_nulls_first())
        .select(
            "supplier_id",
            "supplier_name",
            "material_count",
            money(F.col("_value")).alias("stock_value_inr"),
            share.alias("value_share"),
        )
    )
