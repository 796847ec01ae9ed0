"""Jobs that store tables: catalog load, demo seeding and JSON export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import procurement
from stockroom.plans.common import Inventory, resolve_as_of
from stockroom.session import new_work_dir, scratch_root
from stockroom.sources import loading
from stockroom.sources.export import export_json, read_json_export

PENDING_ORDERS_SCHEMA = (
    "po_id string, material_name string, supplier_name string, qty_ordered double, "
    "unit string, order_date date, expected_date date, status string, days_until_delivery bigint"
)


def _database_location(spark: SparkSession, database: str, given: str | None) -> str:
    return given or f"{scratch_root(spark).rstrip('/')}/{database}.db"


def load_inventory_tables(
    spark: SparkSession,
    location: str,
    database: str = "inventory",
    database_location: str | None = None,
) -> DataFrame:
    """Create or replace the four inventory tables in ``database`` from the
    files under ``location``; one row per table with its row count.

    Without ``database_location`` a new namespace is placed under the
    session's scratch folder.
    """
    return loading.load_inventory_tables(
        spark, location, database, _database_location(spark, database, database_location)
    )


def seed_demo_dataset(
    spark: SparkSession, database: str = "inventory_demo", database_location: str | None = None
) -> DataFrame:
    """Store the demonstration data set as the four tables of ``database``."""
    return loading.seed_demo_dataset(
        spark, database, _database_location(spark, database, database_location)
    )


def export_pending_orders_json(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Write the open purchase-order list as JSON lines to ``target`` and
    return the folder read back."""
    inv = Inventory(spark, location)
    pending = procurement.pending_purchase_orders(
        inv.pos, inv.materials, inv.suppliers, resolve_as_of(spark, as_of)
    )
    target = target or new_work_dir(spark, "pending_orders_json")
    export_json(pending, target)
    return read_json_export(spark, target, spark.createDataFrame([], PENDING_ORDERS_SCHEMA).schema)
