"""Consumption-log operators.

The log is the largest table and one material may hold a large share of its
rows, so every operator aggregates the log by its own keys first (Spark's
partial aggregation combines map-side, which absorbs a hot material) and only
then joins the much smaller per-material result to the materials master.
Windows run over per-material daily or monthly totals, whose size per
material is bounded by the number of days, not by the number of log rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.rules import (
    check_non_negative_int,
    date_lit,
    exact,
    exact_sum,
    money,
    to_double,
    value_of,
)


def recent_use(log: DataFrame, as_of: dt.date | str, days: int) -> DataFrame:
    """Per material, the sum of non-NULL quantities over the ``days`` days
    ending on ``as_of`` (inclusive); NULL when every quantity is NULL."""
    day = date_lit(as_of)
    return (
        log.where(F.col("log_date").between(F.date_sub(day, days - 1), day))
        .groupBy("material_id")
        .agg(exact_sum("qty_consumed").alias("qty"))
    )


def top_consumed_materials(
    log: DataFrame,
    materials: DataFrame,
    suppliers: DataFrame,
    as_of: dt.date | str,
    limit: int,
) -> DataFrame:
    """Top ``limit`` material groups by quantity used since 30 days before ``as_of``.

    The window has no upper bound. Only rows whose material and the material's
    supplier exist count. Materials equal on name, category, unit, stock, unit
    cost, supplier name and supplier city merge into one group. Ties are broken
    by those seven values ascending, NULL first.
    """
    check_non_negative_int("limit", limit)
    since = F.date_sub(date_lit(as_of), 30)
    per_material = (
        log.where(F.col("log_date") >= since)
        .groupBy("material_id")
        .agg(exact_sum("qty_consumed").alias("_qty"))
    )
    keys = ["name", "category", "unit", "current_stock", "unit_cost", "supplier_name", "supplier_city"]
    directory = suppliers.select(
        "supplier_id", F.col("name").alias("supplier_name"), F.col("city").alias("supplier_city")
    )
    grouped = (
        per_material.join(
            materials.select("material_id", "name", "category", "unit", "current_stock", "unit_cost", "supplier_id"),
            "material_id",
            "inner",
        )
        .join(directory, "supplier_id", "inner")
        .groupBy(*keys)
        .agg(F.sum(exact("_qty")).alias("_total"))
    )
    order = [F.col("_total").desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]
    return (
        grouped.orderBy(*order)
        .limit(limit)
        .select(
            "name",
            "category",
            to_double(F.col("_total")).alias("total_consumed"),
            "unit",
            "current_stock",
            "supplier_name",
            "supplier_city",
            money(value_of("_total", "unit_cost")).alias("consumption_value_inr"),
        )
    )


def top_consumed_per_warehouse(
    log: DataFrame, materials: DataFrame, as_of: dt.date | str, k: int
) -> DataFrame:
    """The ``k`` most consumed materials of each warehouse since 30 days before ``as_of``.

    Ranks are 1, 2, 3... without ties (material id breaks them). Spark plans
    the ``rank <= k`` filter as a per-partition group limit before the shuffle,
    so a warehouse holding most materials still ships only ``k`` candidates per
    map task.
    """
    check_non_negative_int("k", k)
    since = F.date_sub(date_lit(as_of), 30)
    per_material = (
        log.where(F.col("log_date") >= since)
        .groupBy("material_id")
        .agg(exact_sum("qty_consumed").alias("total_consumed"))
        .where(F.col("total_consumed").isNotNull())
    )
    ranked = per_material.join(
        materials.select("material_id", "name", "warehouse"), "material_id", "inner"
    ).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("warehouse").orderBy(
                F.col("total_consumed").desc(), F.col("material_id").asc()
            )
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "warehouse", F.col("rank").cast("int").alias("rank"), "material_id", "name", "total_consumed"
    )


def consumption_by_department(log: DataFrame) -> DataFrame:
    """Total quantity, entries and distinct materials per exact department text."""
    return log.groupBy("department").agg(
        F.sum("qty_consumed").alias("total_qty"),
        F.count(F.lit(1)).alias("entry_count"),
        F.count_distinct("material_id").alias("material_count"),
    )


def daily_consumption_by_material(log: DataFrame) -> DataFrame:
    """Daily totals per (material, day), every row counted."""
    return log.groupBy("material_id", "log_date").agg(
        F.sum("qty_consumed").alias("total_qty"),
        F.count(F.lit(1)).alias("entry_count"),
    )


def write_by_day(df: DataFrame, path: str) -> None:
    """Write a table with a ``log_date`` column partitioned by day.

    Rows are clustered by day first, so that a folder gets few files. Adaptive
    execution splits a large day between tasks and lets one task write several
    small ones.
    """
    (
        df.hint("rebalance", F.col("log_date"))
        .write.mode("overwrite")
        .partitionBy("log_date")
        .parquet(path)
    )


def monthly_consumption_trend(log: DataFrame) -> DataFrame:
    """Monthly totals per material with the preceding calendar month's total."""
    monthly = log.groupBy(
        "material_id", F.trunc("log_date", "month").alias("month_start")
    ).agg(F.sum("qty_consumed").alias("total_qty"))
    by_month = Window.partitionBy("material_id").orderBy("month_start")
    prev_month = F.lag("month_start").over(by_month)
    prev_total = F.lag("total_qty").over(by_month)
    return monthly.select(
        "material_id",
        "month_start",
        "total_qty",
        F.when(prev_month == F.add_months(F.col("month_start"), -1), prev_total).alias(
            "prev_month_qty"
        ),
    )


def rolling_30day_consumption(log: DataFrame) -> DataFrame:
    """Trailing 30-calendar-day quantity and entry count per material on each day it is used."""
    daily = daily_consumption_by_material(log)
    span = (
        Window.partitionBy("material_id")
        .orderBy(F.unix_date(F.col("log_date")))
        .rangeBetween(-29, 0)
    )
    return daily.select(
        "material_id",
        "log_date",
        F.sum("total_qty").over(span).alias("qty_30d"),
        F.sum("entry_count").over(span).alias("entries_30d"),
    )


def duplicate_consumption_postings(log: DataFrame) -> DataFrame:
    """Sets of identical log rows (NULL equal to NULL) with two or more copies.

    Nearly every row is a set of its own, so counting before the shuffle would only
    fill a task's memory with all the rows it reads. Rows are dealt out first.
    """
    row = ["log_date", "material_id", "department", "qty_consumed"]
    return (
        log.repartition(*row)
        .groupBy(*row)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def consumption_cube(log: DataFrame, materials: DataFrame) -> DataFrame:
    """Totals over every combination of warehouse, category and department.

    ``grouping_id`` adds 4 when warehouse is rolled up, 2 for category and 1
    for department. The log is first reduced to one row per (material,
    department), so the cube expands that small relation, not the log.
    """
    per_material = log.groupBy("material_id", "department").agg(
        F.sum("qty_consumed").alias("_qty"), F.count(F.lit(1)).alias("_n")
    )
    known = per_material.join(
        materials.select("material_id", "warehouse", "category"), "material_id", "inner"
    )
    groups = known.cube("warehouse", "category", "department").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("_qty").alias("total_qty"),
        F.sum("_n").alias("entry_count"),
    )
    # A cube of no rows has no grand total; an aggregate without groups always has.
    total = known.agg(
        F.lit(7).alias("grouping_id"),
        F.sum("_qty").alias("total_qty"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("entry_count"),
    )
    return groups.where(F.col("grouping_id") < 7).unionByName(total, allowMissingColumns=True)


def consumption_by_warehouse_month(log: DataFrame, materials: DataFrame) -> DataFrame:
    """Monthly consumption quantity and value per warehouse and category.

    Rows of known materials count, repeats included; warehouse and category
    are the material's, exact text, NULL its own value. The log is first
    reduced to one row per (material, month), then valued at the material's
    unit cost (exact, rounded after summing) and rolled up.
    """
    per_material = log.groupBy(
        "material_id", F.trunc("log_date", "month").alias("month_start")
    ).agg(F.sum("qty_consumed").alias("_qty"), F.count(F.lit(1)).alias("_n"))
    return (
        per_material.join(
            materials.select("material_id", "warehouse", "category", "unit_cost"), "material_id", "inner"
        )
        .groupBy("warehouse", "category", "month_start")
        .agg(
            F.sum("_qty").alias("total_qty"),
            money(F.sum(value_of("_qty", "unit_cost"))).alias("consumption_value_inr"),
            F.sum("_n").alias("entry_count"),
            F.count(F.lit(1)).alias("material_count"),
        )
    )


def consumption_anomaly_days(log: DataFrame) -> DataFrame:
    """Days on which a material's total is above its mean daily total plus three
    population standard deviations (materials with zero spread excluded)."""
    daily = (
        log.groupBy("material_id", "log_date")
        .agg(exact_sum("qty_consumed").alias("total_qty"))
        .where(F.col("total_qty").isNotNull())
    )
    per_material = Window.partitionBy("material_id")
    return (
        daily.select(
            "material_id",
            "log_date",
            "total_qty",
            F.avg("total_qty").over(per_material).alias("mean_qty"),
            F.stddev_pop("total_qty").over(per_material).alias("std_qty"),
        )
        .where((F.col("std_qty") > 0) & (F.col("total_qty") > F.col("mean_qty") + 3 * F.col("std_qty")))
    )


# Reasons a consumption row is quarantined, in the order they are checked.
REJECT_REASONS = ("null_quantity", "unknown_material", "future_date")


def validate_consumption(log: DataFrame, materials: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The log with a ``reason`` column: the first failed rule, NULL for good rows.

    Zero and negative quantities, NULL departments and old dates are good. The log
    is dealt out by material for the join, so a task that sorts its rows afterwards,
    as ``write_validated`` does, has a shuffle partition to sort and not a whole
    stretch of a well compressed file.
    """
    known = materials.select("material_id", F.lit(True).alias("_known")).hint("shuffle_hash")
    reason = (
        F.when(F.col("qty_consumed").isNull(), REJECT_REASONS[0])
        .when(F.col("_known").isNull(), REJECT_REASONS[1])
        .when(F.col("log_date") > date_lit(as_of), REJECT_REASONS[2])
    )
    return log.join(known, "material_id", "left").select(
        "log_date", "material_id", "department", "qty_consumed", reason.alias("reason")
    )


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without the reason column, quarantined rows with it)."""
    clean = validated.where(F.col("reason").isNull()).drop("reason")
    quarantined = validated.where(F.col("reason").isNotNull())
    return clean, quarantined


def write_validated(validated: DataFrame, path: str) -> None:
    """Write clean and quarantined rows in one pass over the log.

    The output is partitioned by ``outcome``: ``<path>/outcome=clean`` is the
    clean table and ``<path>/outcome=quarantine`` the quarantine with reasons.
    One job writes both, so the log is read once rather than once per table.
    """
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    validated.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
