"""Demand and replenishment planning over stock, open orders and recent use.

"Recent use" of a material is the sum of its non-NULL consumed quantities in
a trailing window ending on ``as_of``; the average daily use divides the
30-day sum by 30.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.rules import (
    EXACT,
    date_lit,
    exact,
    is_open,
    money,
    value_of,
)
from stockroom.operators.consumption import recent_use
from stockroom.operators.stock import material_availability
from stockroom.session import scratch_root

COVER_DAYS = 30
HORIZON_DAYS = 365


def _avg_daily_use(log: DataFrame, as_of) -> DataFrame:
    return recent_use(log, as_of, COVER_DAYS).select(
        "material_id", F.col("qty").alias("_use_30d")
    )


def _avg_col() -> F.Column:
    return F.coalesce(F.col("_use_30d"), F.lit(0.0)) / COVER_DAYS


def days_of_cover(
    materials: DataFrame, pos: DataFrame, log: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """How many days each material's availability lasts at its 30-day average use."""
    avg = _avg_col()
    avail = F.col("total_available_qty")
    return (
        material_availability(materials, pos)
        .join(_avg_daily_use(log, as_of), "material_id", "left")
        .select(
            "material_id",
            "total_available_qty",
            avg.alias("avg_daily_use"),
            F.when((avg > 0) & avail.isNotNull(), avail / avg).alias("days_of_cover"),
        )
    )


def projected_stockout_date(
    materials: DataFrame, pos: DataFrame, log: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """First day within a year on which a material runs out at its recent use rate.

    projected(k) = stock + arrivals(k) - k * avg_daily_use for k = 1..365, where
    arrivals(k) sums the outstanding quantity of open POs arriving by day k (an
    overdue PO arrives on day 1; one without expected date never does).

    Instead of testing 365 days per material, the horizon is cut into segments
    at the arrival days of the material's POs. Within a segment arrivals are
    constant, so the first day below zero is found in closed form; the answer
    is the earliest over segments. Work per material is bounded by its number
    of distinct arrival days, and all arithmetic is exact.
    """
    day = date_lit(as_of)
    base = (
        materials.where(F.col("current_stock").isNotNull())
        .join(_avg_daily_use(log, as_of), "material_id", "inner")
        .where(F.col("_use_30d") > 0)
        .select(
            "material_id",
            exact("current_stock").alias("_stock"),
            exact("_use_30d").alias("_use"),
        )
    )
    due = F.coalesce(exact("qty_ordered"), F.lit(0).cast(EXACT)) - F.coalesce(
        exact("qty_received"), F.lit(0).cast(EXACT)
    )
    arrival = F.greatest(F.datediff(F.col("expected_date"), day), F.lit(1))
    by_day = Window.partitionBy("material_id").orderBy("_start")
    arrivals = (
        pos.where(is_open() & F.col("expected_date").isNotNull())
        .select("material_id", arrival.alias("_start"), due.alias("_due"))
        .where(F.col("_start") <= HORIZON_DAYS)
        .groupBy("material_id", "_start")
        .agg(F.sum("_due").alias("_due"))
        .select(
            "material_id",
            "_start",
            F.sum("_due").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("_arrived"),
            F.lit(1).alias("_event"),
        )
    )
    first_segment = base.select(
        "material_id",
        F.lit(1).alias("_start"),
        F.lit(0).cast("decimal(38,4)").alias("_arrived"),
        F.lit(0).alias("_event"),
    )
    ordered = Window.partitionBy("material_id").orderBy("_start", "_event")
    segments = (
        first_segment.unionByName(arrivals)
        .withColumn(
            "_end",
            F.coalesce(F.lead("_start").over(ordered) - 1, F.lit(HORIZON_DAYS)),
        )
        .join(base, "material_id", "inner")
    )
    # Smallest k >= start with k * use > 30 * (stock + arrived), i.e. projected(k) < 0.
    need = (F.col("_stock") + F.col("_arrived")) * COVER_DAYS
    guess = F.floor(need / F.col("_use")).cast("long") + 1
    k = F.greatest(F.col("_start").cast("long"), guess)
    k = F.when((k - 1 >= F.col("_start")) & ((k - 1) * F.col("_use") > need), k - 1).otherwise(k)
    first_k = (
        segments.withColumn("_k", k)
        .where(F.col("_k") <= F.col("_end"))
        .groupBy("material_id")
        .agg(F.min("_k").alias("_k"))
    )
    return base.select("material_id").join(first_k, "material_id", "left").select(
        "material_id",
        F.date_add(day, F.col("_k").cast("int")).alias("stockout_date"),
        F.col("_k").cast("int").alias("days_to_stockout"),
    )


def stockout_before_next_arrival(
    materials: DataFrame, pos: DataFrame, log: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Materials projected to run out before any open PO can arrive.

    The stock-out day is that of ``projected_stockout_date``. The next arrival
    is the earliest arrival day (expected date, or the day after ``as_of`` when
    overdue) of the material's open POs with goods still due; none means no
    help is on its way. A material appears when it runs out before that day,
    with ``days_without_stock`` from the stock-out day to the next arrival
    (NULL when nothing is due). These are the POs to expedite or the
    materials to order now.
    """
    day = date_lit(as_of)
    due = F.coalesce(exact("qty_ordered"), F.lit(0).cast(EXACT)) - F.coalesce(
        exact("qty_received"), F.lit(0).cast(EXACT)
    )
    next_arrival = (
        pos.where(is_open() & F.col("expected_date").isNotNull() & (due > 0))
        .groupBy("material_id")
        .agg(F.min(F.greatest(F.col("expected_date"), F.date_add(day, 1))).alias("next_arrival_date"))
    )
    return (
        projected_stockout_date(materials, pos, log, as_of)
        .where(F.col("stockout_date").isNotNull())
        .join(next_arrival, "material_id", "left")
        .where(
            F.col("next_arrival_date").isNull()
            | (F.col("stockout_date") < F.col("next_arrival_date"))
        )
        .join(materials.select("material_id", "name", "warehouse"), "material_id", "inner")
        .select(
            "material_id",
            "name",
            "warehouse",
            "stockout_date",
            "next_arrival_date",
            F.datediff("next_arrival_date", "stockout_date").cast("long").alias("days_without_stock"),
        )
    )


def reorder_point_review(
    materials: DataFrame, suppliers: DataFrame, log: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Reorder level against the demand over the supplier's stated lead time."""
    lead = suppliers.where(F.col("avg_lead_days").isNotNull()).select("supplier_id", "avg_lead_days")
    avg = _avg_col()
    demand = avg * F.col("avg_lead_days")
    return (
        materials.join(lead, "supplier_id", "inner")
        .join(_avg_daily_use(log, as_of), "material_id", "left")
        .select(
            "material_id",
            "reorder_level",
            "avg_lead_days",
            avg.alias("avg_daily_use"),
            demand.alias("lead_time_demand"),
            (F.col("reorder_level") - demand).alias("reorder_gap"),
        )
    )


def inventory_turnover(materials: DataFrame, log: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Quantity used over the last 365 days relative to stock on hand."""
    used = F.coalesce(F.col("qty"), F.lit(0.0))
    stock = F.col("current_stock")
    return (
        materials.join(recent_use(log, as_of, 365), "material_id", "left")
        .select(
            "material_id",
            used.alias("qty_consumed_365d"),
            "current_stock",
            F.when(stock > 0, used / stock).alias("turnover_ratio"),
        )
    )


def dead_stock_materials(materials: DataFrame, log: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Materials with stock on hand and no positive use in the last 90 days."""
    day = date_lit(as_of)
    last_used = (
        log.where((F.col("qty_consumed") > 0) & (F.col("log_date") <= day))
        .groupBy("material_id")
        .agg(F.max("log_date").alias("last_consumed_date"))
    )
    return (
        materials.where(F.col("current_stock") > 0)
        .join(last_used, "material_id", "left")
        .where(
            F.col("last_consumed_date").isNull()
            | (F.col("last_consumed_date") < F.date_sub(day, 89))
        )
        .select(
            "material_id",
            "name",
            "warehouse",
            "current_stock",
            money(value_of("current_stock", "unit_cost")).alias("stock_value_inr"),
            "last_consumed_date",
        )
    )


# Cumulative-share limits of the A and B classes; the rest is C.
ABC_LIMITS = (0.80, 0.95)


def abc_classification(materials: DataFrame, log: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Class A, B or C by share of the last 365 days' consumption value.

    Materials with positive value are ranked by value descending, then id.
    A material is A while the share of all values ranked before it is under
    80%, B under 95%, C otherwise.

    The running share needs a global order. Instead of one task holding every
    material, the ranked rows are range-partitioned by a distributed sort and
    checkpointed to the session's checkpoint folder; each partition's running
    sum is computed in place, and per-partition offsets (one small row per
    partition) are added afterwards.
    """
    scratch_root(materials.sparkSession)
    # Whole units of the products' eighth decimal: exact, with 38 digits for the sums.
    values = (
        materials.select("material_id", "unit_cost")
        .join(recent_use(log, as_of, 365), "material_id", "inner")
        .select("material_id", value_of("qty", "unit_cost").alias("_value"))
        .where(F.col("_value") > 0)
        .withColumn("_units", (F.col("_value") * 10**8).cast("decimal(38,0)"))
    )
    ranked = (
        values.orderBy(F.col("_value").desc(), F.col("material_id").asc())
        .checkpoint(eager=True)
        .withColumn("_part", F.spark_partition_id())
    )
    part_totals = ranked.groupBy("_part").agg(F.sum("_units").alias("_part_units"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_part",
        F.coalesce(F.sum("_part_units").over(earlier_parts), F.lit(0)).alias("_offset"),
        F.sum("_part_units").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    in_part = Window.partitionBy("_part").orderBy(F.col("_value").desc(), F.col("material_id").asc())
    running = ranked.withColumn(
        "_before", F.sum("_units").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_units")
    ).join(F.broadcast(offsets), "_part", "inner")
    before = F.col("_offset") + F.col("_before")
    abc = (
        F.when(before * 100 < F.col("_total") * int(ABC_LIMITS[0] * 100), "A")
        .when(before * 100 < F.col("_total") * int(ABC_LIMITS[1] * 100), "B")
        .otherwise("C")
    )
    return running.select(
        "material_id",
        money(F.col("_value")).alias("consumption_value_inr"),
        ((before + F.col("_units")).cast("double") / F.col("_total").cast("double")).alias("cumulative_share"),
        abc.alias("abc_class"),
    )


SMOOTHING_ALPHA = 0.3


def smoothed_daily_use(
    log: DataFrame, as_of: dt.date | str, alpha: float = SMOOTHING_ALPHA, days: int = 365
) -> DataFrame:
    """Exponentially smoothed daily use per material over ``days`` days to ``as_of``.

    The series starts on the material's first day with a row in the window;
    days without rows count as 0. The recursion
    level_t = alpha * x_t + (1 - alpha) * level_(t-1), level_first = x_first,
    unrolls to a weighted sum, so it is computed as one aggregation over daily
    totals rather than a sequential scan.
    """
    day = date_lit(as_of)
    daily = (
        log.where(F.col("log_date").between(F.date_sub(day, days - 1), day))
        .groupBy("material_id", "log_date")
        .agg(F.coalesce(F.sum("qty_consumed"), F.lit(0.0)).alias("_x"))
    )
    keep = 1.0 - alpha
    age = F.datediff(day, F.col("log_date"))
    per_material = daily.groupBy("material_id").agg(
        F.min("log_date").alias("_first"),
        F.sum(alpha * F.col("_x") * F.pow(F.lit(keep), age)).alias("_weighted"),
        F.min_by("_x", "log_date").alias("_x_first"),
    )
    first_age = F.datediff(day, F.col("_first"))
    return per_material.select(
        "material_id",
        (F.col("_weighted") + keep * F.col("_x_first") * F.pow(F.lit(keep), first_age)).alias(
            "smoothed_daily_use"
        ),
        (first_age + 1).cast("int").alias("series_days"),
    )


# One-sided 95% service level, in standard deviations of daily demand.
SERVICE_Z = 1.645
VARIABILITY_DAYS = 90


def safety_stock_review(
    materials: DataFrame, suppliers: DataFrame, log: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Reorder level against a reorder point with safety stock.

    Daily demand over the 90 days ending on ``as_of`` (days without use count
    as 0) gives a mean and a population standard deviation; over the
    supplier's stated lead time L:
    safety_stock = 1.645 * std * sqrt(L) and reorder_point = mean * L + safety_stock.
    ``reorder_level_gap`` = reorder_level - reorder_point, negative when the
    level is too low for a 95% service level. Moments come from per-day sums
    and sums of squares, so idle days are never materialised. Materials need a
    known supplier with a stated lead time.
    """
    day = date_lit(as_of)
    daily = (
        log.where(F.col("log_date").between(F.date_sub(day, VARIABILITY_DAYS - 1), day))
        .groupBy("material_id", "log_date")
        .agg(F.coalesce(F.sum("qty_consumed"), F.lit(0.0)).alias("_x"))
        .groupBy("material_id")
        .agg(F.sum("_x").alias("_s1"), F.sum(F.col("_x") * F.col("_x")).alias("_s2"))
    )
    mean = F.coalesce(F.col("_s1"), F.lit(0.0)) / VARIABILITY_DAYS
    variance = F.greatest(
        F.coalesce(F.col("_s2"), F.lit(0.0)) / VARIABILITY_DAYS - mean * mean, F.lit(0.0)
    )
    std = F.sqrt(variance)
    lead = F.col("avg_lead_days")
    safety = SERVICE_Z * std * F.sqrt(lead.cast("double"))
    point = mean * lead + safety
    directory = suppliers.where(lead.isNotNull() & (lead >= 0)).select("supplier_id", "avg_lead_days")
    return (
        materials.join(directory, "supplier_id", "inner")
        .join(daily, "material_id", "left")
        .select(
            "material_id",
            "supplier_id",
            "avg_lead_days",
            mean.alias("mean_daily_use"),
            std.alias("std_daily_use"),
            safety.alias("safety_stock"),
            point.alias("reorder_point"),
            "reorder_level",
            (F.col("reorder_level") - point).alias("reorder_level_gap"),
        )
    )


FORECAST_DAYS = 30
FORECAST_HISTORY_DAYS = 365


def demand_forecast(materials: DataFrame, log: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Forecast each material's use over the 30 days after ``as_of``.

    The forecast is the average daily use over the last 365 days times 30
    (days without use count as 0). On held-out months of the shipped
    consumption history this level has a lower absolute error than the
    30-, 90- and 180-day averages and than exponential smoothing, because
    daily use is noisy around a stable level. Materials without use in the
    last year forecast 0; the forecast is never negative.
    """
    day = date_lit(as_of)
    history = (
        log.where(F.col("log_date").between(F.date_sub(day, FORECAST_HISTORY_DAYS - 1), day))
        .groupBy("material_id")
        .agg(F.sum("qty_consumed").alias("_used"), F.min("log_date").alias("_first"))
    )
    daily = F.coalesce(F.col("_used"), F.lit(0.0)) / FORECAST_HISTORY_DAYS
    return (
        materials.select("material_id", "name", "unit")
        .join(history, "material_id", "left")
        .select(
            "material_id",
            "name",
            "unit",
            F.date_add(day, 1).alias("forecast_from"),
            F.date_add(day, FORECAST_DAYS).alias("forecast_to"),
            daily.alias("avg_daily_use"),
            F.greatest(daily * FORECAST_DAYS, F.lit(0.0)).alias("forecast_qty"),
            F.coalesce(F.datediff(day, F.col("_first")) + 1, F.lit(0)).alias("history_days"),
        )
    )
