"""Purchase-order status feed: event history, current state and merge.

The feed may repeat an event (same ``update_id``, identical row) and may
deliver events out of order. A PO's events are therefore always ordered by
``(updated_at, update_id)``, never by arrival, and copies are counted once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import scratch_root

EVENT_ORDER = ("updated_at", "update_id")


def _event_key() -> Column:
    return F.struct(*[F.col(c) for c in EVENT_ORDER])


def _last_non_null(value: str) -> Column:
    """The value of the latest event that reports one (``max_by`` skips NULL keys)."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), _event_key()))


def current_state_columns() -> list[Column]:
    """Aggregates giving a PO's current state from its events.

    They are order-insensitive and unaffected by repeated copies, so the same
    expressions serve a batch over the whole feed and a streaming aggregation.
    """
    return [
        F.max_by(F.col("status"), _event_key()).alias("status"),
        _last_non_null("qty_received").alias("qty_received"),
        _last_non_null("actual_delivery").alias("actual_delivery"),
        F.max("updated_at").alias("last_updated_at"),
        F.count_distinct("update_id").alias("event_count"),
    ]


def po_current_state(updates: DataFrame) -> DataFrame:
    """One row per PO in the feed with its current status, last reported
    quantity and delivery day, last change time and number of distinct events."""
    return updates.groupBy("po_id").agg(*current_state_columns())


def po_status_history(updates: DataFrame) -> DataFrame:
    """Validity interval of every distinct event.

    ``valid_to`` is the time of the PO's next event, NULL for the last one,
    which is the only current row.

    A window partitioned by PO would put all events of one PO in one task, so
    a PO with a large share of the feed would stall the job. Instead the
    deduplicated feed is sorted by (po_id, updated_at, update_id) with a
    distributed range sort and checkpointed; each partition finds the next
    event of its own rows, and the last row of a partition takes the first
    row of the next non-empty partition (a table with one row per partition)
    when both belong to the same PO. Copies are removed first by update id,
    which Spark combines map-side however many copies an event has.
    """
    scratch_root(updates.sparkSession)
    events = updates.dropDuplicates(["update_id"])
    ordered = (
        events.orderBy(*[F.col(c).asc() for c in ("po_id", *EVENT_ORDER)])
        .checkpoint(eager=True)
        .withColumn("_part", F.spark_partition_id())
    )
    first_of_part = ordered.groupBy("_part").agg(
        F.min_by(F.struct("po_id", "updated_at"), F.struct("po_id", *EVENT_ORDER)).alias("_first")
    )
    following = Window.orderBy("_part")
    boundary = first_of_part.select(
        "_part",
        F.lead(F.col("_first.po_id")).over(following).alias("_next_part_po"),
        F.lead(F.col("_first.updated_at")).over(following).alias("_next_part_at"),
    )

    def next_within_partition(batches):
        # Defined here so executors receive it by value. Rows arrive in sort
        # order; a partition may span several Arrow batches.
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if len(pdf) == 0:
                continue
            carry = pdf.iloc[[-1]].drop(columns=["_next_at", "_is_last"], errors="ignore")
            body = pdf.iloc[:-1].copy()
            same = body["po_id"].to_numpy() == pdf["po_id"].iloc[1:].to_numpy()
            body["_next_at"] = pdf["updated_at"].iloc[1:].where(same).to_numpy()
            body["_is_last"] = False
            yield body
        if carry is not None:
            last = carry.copy()
            last["_next_at"] = pd.NaT
            last["_is_last"] = True
            yield last

    columns = ["update_id", "po_id", "status", "qty_received", "actual_delivery", "updated_at", "_part"]
    within = ordered.select(*columns).mapInPandas(
        next_within_partition,
        "update_id long, po_id string, status string, qty_received double, "
        "actual_delivery date, updated_at timestamp, _part int, _next_at timestamp, _is_last boolean",
    )
    crosses = F.col("_is_last") & (F.col("_next_part_po") == F.col("po_id"))
    valid_to = F.when(crosses, F.col("_next_part_at")).otherwise(F.col("_next_at"))
    return within.join(F.broadcast(boundary), "_part", "left").select(
        "update_id",
        "po_id",
        "status",
        "qty_received",
        "actual_delivery",
        F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def merge_po_status(pos: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the feed into the PO table.

    Returns ``(merged, quarantined)``: every PO row with its status replaced by
    that of its last event and quantity received and delivery day by the last
    reported values (else its own); and the events naming unknown POs, copies once.
    Reordering or repeating feed rows gives the same result, and merging the
    same feed twice equals merging it once.
    """
    state = updates.groupBy("po_id").agg(
        F.max_by(F.col("status"), _event_key()).alias("_status"),
        _last_non_null("qty_received").alias("_qty_received"),
        _last_non_null("actual_delivery").alias("_actual_delivery"),
    )
    merged = pos.join(state, "po_id", "left").select(
        "po_id",
        "material_id",
        "supplier_id",
        "order_date",
        "expected_date",
        F.coalesce("_actual_delivery", "actual_delivery").alias("actual_delivery"),
        "qty_ordered",
        F.coalesce("_qty_received", "qty_received").alias("qty_received"),
        F.coalesce("_status", "status").alias("status"),
    )
    quarantined = updates.join(pos.select("po_id"), "po_id", "left_anti").dropDuplicates(["update_id"])
    return merged, quarantined
