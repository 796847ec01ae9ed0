"""Planning jobs: cover, stock-outs, reorder points, turnover, ABC, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import planning
from stockroom.plans.common import Inventory, resolve_as_of


def days_of_cover(spark: SparkSession, location: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Days each material's availability lasts at recent use."""
    inv = Inventory(spark, location)
    return planning.days_of_cover(inv.materials, inv.pos, inv.log, resolve_as_of(spark, as_of))


def projected_stockout_date(
    spark: SparkSession, location: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """First day within a year each material runs out."""
    inv = Inventory(spark, location)
    return planning.projected_stockout_date(
        inv.materials, inv.pos, inv.log, resolve_as_of(spark, as_of)
    )


def stockout_before_next_arrival(
    spark: SparkSession, location: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Materials projected to run out before any open PO arrives."""
    inv = Inventory(spark, location)
    return planning.stockout_before_next_arrival(
        inv.materials, inv.pos, inv.log, resolve_as_of(spark, as_of)
    )


def reorder_point_review(
    spark: SparkSession, location: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Reorder levels against lead-time demand."""
    inv = Inventory(spark, location)
    return planning.reorder_point_review(
        inv.materials, inv.suppliers, inv.log, resolve_as_of(spark, as_of)
    )


def inventory_turnover(spark: SparkSession, location: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Yearly use relative to stock on hand."""
    inv = Inventory(spark, location)
    return planning.inventory_turnover(inv.materials, inv.log, resolve_as_of(spark, as_of))


def dead_stock_materials(spark: SparkSession, location: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Stocked materials without use in 90 days."""
    inv = Inventory(spark, location)
    return planning.dead_stock_materials(inv.materials, inv.log, resolve_as_of(spark, as_of))


def abc_classification(spark: SparkSession, location: str, as_of: dt.date | str | None = None) -> DataFrame:
    """A/B/C classes by share of yearly consumption value.

    The ranked values are checkpointed under the session's checkpoint folder.
    """
    inv = Inventory(spark, location)
    return planning.abc_classification(inv.materials, inv.log, resolve_as_of(spark, as_of))


def consumption_exponential_smoothing(
    spark: SparkSession, location: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Exponentially smoothed daily use per material over the last year."""
    return planning.smoothed_daily_use(Inventory(spark, location).log, resolve_as_of(spark, as_of))


def demand_forecast(spark: SparkSession, location: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each material's forecast use over the next 30 days."""
    inv = Inventory(spark, location)
    return planning.demand_forecast(inv.materials, inv.log, resolve_as_of(spark, as_of))


def safety_stock_review(spark: SparkSession, location: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Reorder levels against a reorder point with 95% safety stock."""
    inv = Inventory(spark, location)
    return planning.safety_stock_review(
        inv.materials, inv.suppliers, inv.log, resolve_as_of(spark, as_of)
    )
