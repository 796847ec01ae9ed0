"""Jobs on supplier prices: each reads the tables under ``location``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import prices
from stockroom.plans.common import Inventory, resolve_as_of


def po_price_check(spark: SparkSession, location: str) -> DataFrame:
    """Orders at their supplier's price of the day, against the cheapest supplier's."""
    inv = Inventory(spark, location)
    return prices.po_price_check(inv.pos, inv.table("price_history"))


def consumption_cost_at_day_price(spark: SparkSession, location: str) -> DataFrame:
    """Monthly use valued at each day's price and at present unit cost."""
    inv = Inventory(spark, location)
    return prices.consumption_cost_at_day_price(inv.log, inv.materials, inv.table("price_history"))


def purchase_price_index(
    spark: SparkSession, location: str, base: dt.date | str = "2025-07-01", last: dt.date | str = "2026-06-01"
) -> DataFrame:
    """Monthly price index per category over the basket used in the year before ``base``."""
    inv = Inventory(spark, location)
    return prices.purchase_price_index(inv.materials, inv.log, inv.table("price_history"), base, last)


def reorder_sourcing(spark: SparkSession, location: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The supplier to buy from for each material to reorder."""
    inv = Inventory(spark, location)
    return prices.reorder_sourcing(
        inv.materials, inv.suppliers, inv.pos, inv.log, inv.table("price_history"), resolve_as_of(spark, as_of)
    )


def fifo_stock_valuation(spark: SparkSession, location: str) -> DataFrame:
    """Stock on hand at what its latest deliveries cost."""
    inv = Inventory(spark, location)
    return prices.fifo_stock_valuation(
        inv.materials, inv.pos, inv.table("goods_receipts"), inv.table("price_history")
    )
