"""Jobs on goods movements: each reads the tables under ``location``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import movements, stock_counts
from stockroom.plans.common import Inventory


def po_fulfilment(spark: SparkSession, location: str) -> DataFrame:
    """Deliveries, completion day and lead time of every purchase order."""
    inv = Inventory(spark, location)
    return movements.po_fulfilment(inv.pos, inv.table("goods_receipts"))


def stock_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Changes between stock counts that receipts and usage do not explain."""
    inv = Inventory(spark, location)
    return movements.stock_reconciliation(
        inv.table("stock_history"), inv.table("goods_receipts"), inv.pos, inv.log
    )


def surplus_before_reorder(spark: SparkSession, location: str) -> DataFrame:
    """Surplus in other warehouses for materials that are low."""
    inv = Inventory(spark, location)
    return movements.surplus_before_reorder(inv.materials, inv.pos)


def stockout_projection_backtest(spark: SparkSession, location: str) -> DataFrame:
    """How well recent use and expected arrivals foretold which materials ran out."""
    inv = Inventory(spark, location)
    return stock_counts.stockout_projection_backtest(inv.table("stock_history"), inv.log, inv.pos)


def stock_turnover_trend(spark: SparkSession, location: str) -> DataFrame:
    """Stock value and yearly turnover per category at every count date."""
    inv = Inventory(spark, location)
    return stock_counts.stock_turnover_trend(inv.table("stock_history"), inv.log, inv.materials)


def stockout_causes(spark: SparkSession, location: str) -> DataFrame:
    """Every period without stock, with its cause."""
    inv = Inventory(spark, location)
    return movements.stockout_causes(inv.table("stock_history"), inv.table("goods_receipts"), inv.pos, inv.log)
