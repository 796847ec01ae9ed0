"""Status-feed jobs over ``po_status_updates``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import status_feed
from stockroom.plans.common import Inventory
from stockroom.session import new_work_dir
from stockroom.sources.schemas import PO_STATUS_UPDATES, PURCHASE_ORDERS


def po_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Validity intervals of every status event."""
    return status_feed.po_status_history(Inventory(spark, location).updates)


def po_status_merge(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    quarantine_target: str | None = None,
) -> DataFrame:
    """Upsert the feed into the PO table; quarantine events for unknown POs.

    The merged table is written to ``target`` (never over the input, which
    Spark would still be reading) and returned as written. Rerunning with the
    same inputs rewrites the same rows.
    """
    inv = Inventory(spark, location)
    merged, quarantined = status_feed.merge_po_status(inv.pos, inv.updates)
    target = target or new_work_dir(spark, "purchase_orders_merged")
    quarantine_target = quarantine_target or new_work_dir(spark, "po_status_quarantine")
    merged.write.mode("overwrite").parquet(target)
    quarantined.write.mode("overwrite").parquet(quarantine_target)
    return spark.read.schema(PURCHASE_ORDERS).parquet(target)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read feed rows set aside by ``po_status_merge``."""
    return spark.read.schema(PO_STATUS_UPDATES).parquet(path)
