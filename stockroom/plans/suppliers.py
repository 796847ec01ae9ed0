"""Supplier jobs: each reads the tables under ``location``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import suppliers
from stockroom.plans.common import Inventory


def supplier_directory_by_city(spark: SparkSession, location: str) -> DataFrame:
    """Supplier counts and mean rating per unified city."""
    return suppliers.supplier_directory_by_city(Inventory(spark, location).suppliers)


def supplier_on_time_performance(spark: SparkSession, location: str) -> DataFrame:
    """On-time deliveries and mean delay per supplier."""
    inv = Inventory(spark, location)
    return suppliers.supplier_on_time_performance(inv.pos, inv.suppliers)


def supplier_actual_lead_time(spark: SparkSession, location: str) -> DataFrame:
    """Stated against actual lead time per supplier."""
    inv = Inventory(spark, location)
    return suppliers.supplier_actual_lead_time(inv.pos, inv.suppliers)


def supplier_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """One row per supplier with rating, materials, open POs and punctuality."""
    inv = Inventory(spark, location)
    return suppliers.supplier_scorecard(inv.suppliers, inv.materials, inv.pos)


def supplier_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Share of stock value held per supplier, largest first."""
    inv = Inventory(spark, location)
    return suppliers.supplier_concentration(inv.suppliers, inv.materials)


def supplier_delivery_trend(spark: SparkSession, location: str) -> DataFrame:
    """On-time rate and mean delay per supplier and delivery month."""
    inv = Inventory(spark, location)
    return suppliers.supplier_delivery_trend(inv.pos, inv.suppliers)
