"""Streaming jobs over the PO status feed and the consumption log.

Each job has two parts:

* a function from a DataFrame to an aggregation, which works on any stream
  source (a folder of arriving files, a message bus);
* a runner that reads the table under ``location`` as a stream, processes
  everything available, writes the per-batch updates to a restart-safe
  ``BatchLog`` and returns the current result table.

Sums are taken per micro-batch and added up when read (``TotalsLog``), so these
streams keep no state. The status jobs need the events seen so far: no watermark
is set, as they promise that no row is dropped for lateness, so per-key state is
kept for the life of the query (in RocksDB when the session uses the recommended
settings). Rerunning a runner with the same
``target`` resumes from its checkpoint: files already processed are not read
again, and new files are added to the existing state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.rules import EXACT, date_lit, exact, to_double
from stockroom.operators.status_feed import EVENT_ORDER
from stockroom.session import new_work_dir
from stockroom.sources.tables import read_table
from stockroom.streaming.sinks import (
    AlertLog,
    BatchLog,
    TotalsLog,
    read_table_stream,
    run_until_caught_up,
    start_update_stream,
)

WINDOW_DAYS = 7


def _event_key():
    return F.struct(*[F.col(c) for c in EVENT_ORDER])


def distinct_events(feed: DataFrame) -> DataFrame:
    """The feed without repeated copies of an event.

    The streaming deduplication keeps one state entry per event id, spread
    over partitions by that id, so a PO with very many events does not grow
    one large state value. Without a watermark no event is ever dropped as
    late; the price is that event ids are remembered for the life of the query.
    """
    return feed.dropDuplicates(["update_id"])


def po_state_updates(feed: DataFrame) -> DataFrame:
    """Current state per PO from a stream of status events (copies count once;
    events ordered by ``updated_at`` then ``update_id``, never by arrival)."""
    key = _event_key()
    return distinct_events(feed).groupBy("po_id").agg(
        F.max_by("status", key).alias("status"),
        F.max_by("qty_received", F.when(F.col("qty_received").isNotNull(), key)).alias("qty_received"),
        F.max_by("actual_delivery", F.when(F.col("actual_delivery").isNotNull(), key)).alias(
            "actual_delivery"
        ),
        F.max("updated_at").alias("last_updated_at"),
        F.count(F.lit(1)).alias("event_count"),
    )


def delayed_alert_updates(feed: DataFrame) -> DataFrame:
    """One alert per PO reported Delayed: earliest such event and their number."""
    return (
        distinct_events(feed.where(F.col("status") == "Delayed"))
        .groupBy("po_id")
        .agg(
            F.min("updated_at").alias("first_delayed_at"),
            F.count(F.lit(1)).alias("delayed_event_count"),
        )
    )


def daily_material_updates(log: DataFrame) -> DataFrame:
    """Totals per (day, material). Days are rolled up when read, so small
    per-material counters are kept rather than per-day sets."""
    return log.groupBy("log_date", "material_id").agg(
        F.sum(exact("qty_consumed")).alias("total_qty"),
        F.count(F.lit(1)).alias("entry_count"),
    )


def movement_rows(receipts: DataFrame, log: DataFrame, start: dt.date | str) -> DataFrame:
    """Goods received (by PO) and used (by material) after ``start``, from two streams.

    Which material an order is for is looked up only when the totals are read, so
    goods may arrive before their order is known.
    """
    received = receipts.where(F.col("receipt_date") > date_lit(start)).select(
        F.col("po_id"), F.lit(None).cast("string").alias("material_id"), exact("qty").alias("qty")
    )
    used = log.where(F.col("log_date") > date_lit(start)).select(
        F.lit(None).cast("string").alias("po_id"), "material_id", exact("qty_consumed").alias("qty")
    )
    return received.unionByName(used)


def movement_totals(rows: DataFrame) -> DataFrame:
    """Quantities received per PO and used per material, from ``movement_rows``."""
    return rows.groupBy("po_id", "material_id").agg(F.sum("qty").alias("qty"))


def movement_updates(receipts: DataFrame, log: DataFrame, start: dt.date | str) -> DataFrame:
    """Quantities received per PO and used per material after ``start``."""
    return movement_totals(movement_rows(receipts, log, start))


def stock_levels(
    materials: DataFrame, stock_history: DataFrame, pos: DataFrame, movements: DataFrame, start: dt.date | str
) -> DataFrame:
    """Stock on hand of every material: the count of ``start`` and the movements since.

    ``movements`` are the totals of ``movement_updates``. Without a count the
    current quantity is unknown (NULL). A material is critical below half its
    reorder level.
    """
    by_material = lambda df, name: df.groupBy("material_id").agg(F.sum("qty").alias(name))
    opening = stock_history.where(F.col("stock_date") == date_lit(start)).withColumn("qty", exact("stock_qty"))
    orders = pos.select("po_id", "material_id").distinct()
    received = movements.where(F.col("po_id").isNotNull()).drop("material_id").join(orders, "po_id")
    used = movements.where(F.col("po_id").isNull())
    zero = F.lit(0).cast(EXACT)
    current = F.col("opening") + F.coalesce("received", zero) - F.coalesce("used", zero)
    return (
        materials.join(by_material(opening, "opening"), "material_id", "left")
        .join(by_material(received, "received"), "material_id", "left")
        .join(by_material(used, "used"), "material_id", "left")
        .select(
            "material_id",
            to_double(F.col("opening")).alias("opening_qty"),
            to_double(F.coalesce("received", zero)).alias("received_qty"),
            to_double(F.coalesce("used", zero)).alias("used_qty"),
            to_double(current).alias("current_qty"),
            (current * 2 < exact("reorder_level")).alias("is_critical"),
        )
    )


def sliding_windows_from_daily(daily: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Totals per material over ``days``-day windows sliding by one day, from
    per-(day, material) totals.

    Each day makes the windows of which it is the first day with entries: those
    that end on it or up to ``days`` - 1 days later and start after the day with
    entries before it. So every window is made once, and only the daily totals
    are sorted. Windows are computed on dates, independent of the session time zone.
    """
    by_day = Window.partitionBy("material_id").orderBy(F.unix_date("log_date"))

    def window(later: int):
        span = by_day.rangeBetween(0, later)
        return F.struct(
            F.date_add("log_date", later - days + 1).alias("window_start"),
            F.date_add("log_date", later + 1).alias("window_end"),
            to_double(F.sum("total_qty").over(span)).alias("total_qty"),
            F.sum("entry_count").over(span).alias("entry_count"),
        )

    return (
        daily.where(F.col("log_date").isNotNull())
        .select(
            "material_id",
            F.lag("log_date").over(by_day).alias("day_before"),
            F.array(*[window(later) for later in range(days)]).alias("windows"),
        )
        .select("material_id", "day_before", F.inline("windows"))
        .where(F.col("day_before").isNull() | (F.col("window_start") > F.col("day_before")))
        .drop("day_before")
    )


def sliding_window_updates(log: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Sliding-window totals computed directly from log rows."""
    return sliding_windows_from_daily(daily_material_updates(log), days)


def _run(
    spark: SparkSession,
    stream: DataFrame,
    keys: list[str],
    name: str,
    target: str | None,
    log_type: type[BatchLog] = BatchLog,
) -> BatchLog:
    target = (target or new_work_dir(spark, name)).rstrip("/")
    log = log_type(spark, f"{target}/changes", stream.schema, keys)
    run_until_caught_up(start_update_stream(stream, log, f"{target}/checkpoint"))
    return log


def _run_totals(
    spark: SparkSession,
    rows: DataFrame,
    totals: Callable[[DataFrame], DataFrame],
    keys: list[str],
    name: str,
    target: str | None,
) -> TotalsLog:
    target = (target or new_work_dir(spark, name)).rstrip("/")
    log = TotalsLog(spark, f"{target}/totals", totals, rows, keys)
    run_until_caught_up(start_update_stream(rows, log, f"{target}/totals_checkpoint"))
    return log


def po_current_state_stream(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each PO's current state from the status feed read as a stream."""
    feed = read_table_stream(spark, location, "po_status_updates", max_files_per_trigger)
    return _run(spark, po_state_updates(feed), ["po_id"], "po_current_state", target).current()


def delayed_po_event_alerts(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert per PO the first time the feed reports it Delayed.

    Alerts are appended under ``<target>/changes_alerts``, one per PO however
    many batches, restarts or repeated events touched it. The returned table has
    the current figures of each alerted PO: its first-delayed time is revised
    when an earlier Delayed event arrives late.
    """
    feed = read_table_stream(spark, location, "po_status_updates", max_files_per_trigger)
    updates = delayed_alert_updates(feed)
    return _run(spark, updates, ["po_id"], "delayed_po_alerts", target, AlertLog).current()


def consumption_stream_daily_totals(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily consumption totals maintained as log entries stream in.

    Late and backdated rows update their day; the result does not depend on
    arrival order or on restarts.
    """
    log = read_table_stream(spark, location, "consumption_log", max_files_per_trigger)
    per_material = _run_totals(
        spark, log, daily_material_updates, ["log_date", "material_id"], "daily_totals", target
    ).current()
    return per_material.groupBy("log_date").agg(
        to_double(F.sum("total_qty")).alias("total_qty"),
        F.sum("entry_count").alias("entry_count"),
        F.count(F.lit(1)).alias("material_count"),
    )


def consumption_sliding_window_totals(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consumption per material over 7-day windows sliding by one day.

    The stream keeps totals per (day, material), as the daily-totals job does,
    so late rows update their day; the windows are derived from those totals
    when read.
    """
    log = read_table_stream(spark, location, "consumption_log", max_files_per_trigger)
    daily = _run_totals(
        spark, log, daily_material_updates, ["log_date", "material_id"], "sliding_windows", target
    ).current(together="material_id")
    return sliding_windows_from_daily(daily)


def live_stock_levels(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    start: dt.date | str = "2026-05-31",
) -> DataFrame:
    """Every material's stock on hand, kept current while receipts and use stream in.

    Order of arrival, batch sizes and restarts make no difference to the result.
    """
    receipts, log = (
        read_table_stream(spark, location, name, max_files_per_trigger)
        for name in ("goods_receipts", "consumption_log")
    )
    rows = movement_rows(receipts, log, start)
    keys = ["po_id", "material_id"]
    movements = _run_totals(spark, rows, movement_totals, keys, "stock_movements", target).current()
    table = lambda name: read_table(spark, location, name)
    return stock_levels(table("raw_materials"), table("stock_history"), table("purchase_orders"), movements, start)
