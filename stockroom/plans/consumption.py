"""Consumption-log jobs: each reads the tables under ``location``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.operators import consumption, estimates
from stockroom.plans.common import TOP_K, TOP_LIMIT, Inventory, resolve_as_of
from stockroom.session import new_work_dir
from stockroom.sources.schemas import CONSUMPTION_LOG


def top_consumed_materials(
    spark: SparkSession, location: str, as_of: dt.date | str | None = None, limit: int = TOP_LIMIT
) -> DataFrame:
    """Top ``limit`` materials by quantity used since 30 days before ``as_of``."""
    inv = Inventory(spark, location)
    return consumption.top_consumed_materials(
        inv.log, inv.materials, inv.suppliers, resolve_as_of(spark, as_of), limit
    )


def top_consumed_per_warehouse(
    spark: SparkSession, location: str, as_of: dt.date | str | None = None, k: int = TOP_K
) -> DataFrame:
    """The ``k`` most consumed materials per warehouse."""
    inv = Inventory(spark, location)
    return consumption.top_consumed_per_warehouse(
        inv.log, inv.materials, resolve_as_of(spark, as_of), k
    )


def consumption_by_department(spark: SparkSession, location: str) -> DataFrame:
    """Totals, entries and distinct materials per department."""
    return consumption.consumption_by_department(Inventory(spark, location).log)


def daily_consumption_by_material(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Daily totals per material written as a table partitioned by ``log_date``.

    Writes to ``target`` (a fresh folder under the scratch root when omitted)
    and returns the written table.
    """
    target = target or new_work_dir(spark, "daily_consumption")
    daily = consumption.daily_consumption_by_material(Inventory(spark, location).log)
    consumption.write_by_day(daily, target)
    return spark.read.schema(
        "material_id string, total_qty double, entry_count bigint, log_date date"
    ).parquet(target).select("material_id", "log_date", "total_qty", "entry_count")


def monthly_consumption_trend(spark: SparkSession, location: str) -> DataFrame:
    """Monthly totals per material with the previous month's total."""
    return consumption.monthly_consumption_trend(Inventory(spark, location).log)


def rolling_30day_consumption(spark: SparkSession, location: str) -> DataFrame:
    """Trailing 30-day use per material on each day it is used."""
    return consumption.rolling_30day_consumption(Inventory(spark, location).log)


def duplicate_consumption_postings(spark: SparkSession, location: str) -> DataFrame:
    """Log rows posted more than once."""
    return consumption.duplicate_consumption_postings(Inventory(spark, location).log)


def consumption_cube(spark: SparkSession, location: str) -> DataFrame:
    """Totals over all combinations of warehouse, category and department."""
    inv = Inventory(spark, location)
    return consumption.consumption_cube(inv.log, inv.materials)


def consumption_by_warehouse_month(spark: SparkSession, location: str) -> DataFrame:
    """Monthly consumption quantity and value per warehouse and category."""
    inv = Inventory(spark, location)
    return consumption.consumption_by_warehouse_month(inv.log, inv.materials)


def consumption_anomaly_days(spark: SparkSession, location: str) -> DataFrame:
    """Days far above a material's usual daily use."""
    return consumption.consumption_anomaly_days(Inventory(spark, location).log)


def consumption_ingest_validation(
    spark: SparkSession,
    location: str,
    as_of: dt.date | str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Validate the log into a clean table and a quarantine with reasons.

    Both are written in one pass under ``target`` (see ``read_clean_consumption``
    and ``read_quarantined_consumption``); returns the quarantine as written.
    """
    inv = Inventory(spark, location)
    validated = consumption.validate_consumption(inv.log, inv.materials, resolve_as_of(spark, as_of))
    target = target or new_work_dir(spark, "consumption_validation")
    consumption.write_validated(validated, target)
    return read_quarantined_consumption(spark, target)


def read_clean_consumption(spark: SparkSession, target: str) -> DataFrame:
    """The clean consumption table written by ``consumption_ingest_validation``."""
    return _validated(spark, target, "clean").drop("reason")


def read_quarantined_consumption(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined rows, with their reason, written by ``consumption_ingest_validation``."""
    return _validated(spark, target, "quarantine")


def _validated(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    # The folder of an outcome is missing when no row had it.
    more = [T.StructField(c, T.StringType()) for c in ("reason", "outcome")]
    rows = spark.read.schema(T.StructType(CONSUMPTION_LOG.fields + more)).parquet(target)
    return rows.where(F.col("outcome") == outcome).drop("outcome")


def approx_distinct_materials_by_department(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct materials per department."""
    return estimates.approx_distinct_materials_by_department(Inventory(spark, location).log)


def consumption_quantiles_by_material(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 95th percentile of entries per material."""
    return estimates.consumption_quantiles_by_material(Inventory(spark, location).log)


def approx_heavy_consumers(spark: SparkSession, location: str) -> DataFrame:
    """Materials with at least one percent of all log entries."""
    return estimates.approx_heavy_consumers(Inventory(spark, location).log)
