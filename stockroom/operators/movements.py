"""Goods movements: what was delivered, what stock counts confirm, what can be moved.

Receipts, usage and counts are summed per day before anything is joined or
ordered, so a busy material or order costs at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.rules import EXACT, days_between, exact, is_open, to_double
from stockroom.operators.stock import material_availability


def _or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(EXACT))


def po_fulfilment(pos: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per purchase order, what its single deliveries add up to.

    An order is complete on the first day by whose end the quantities received,
    less those sent back, reach the ordered quantity; later returns do not
    change that day. Orders without receipts are kept, receipts of unknown
    orders are not. A NULL quantity received counts as 0.
    """
    delivered = F.col("qty") > 0
    daily = receipts.groupBy("po_id", "receipt_date").agg(
        F.sum(_or_zero(exact("qty"))).alias("qty"),
        F.count(F.when(delivered, 1)).alias("deliveries"),
        F.min(F.when(delivered, F.col("receipt_date"))).alias("first_date"),
    )
    dated = F.when(F.col("receipt_date").isNotNull(), F.col("qty"))
    so_far = F.sum(dated).over(Window.partitionBy("po_id").orderBy("receipt_date"))
    totals = (
        daily.withColumn("so_far", so_far)
        .groupBy("po_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("first_date").alias("first_receipt_date"),
            F.sum("qty").alias("net"),
            F.collect_list(F.struct("receipt_date", "so_far")).alias("days"),
        )
    )
    reached = F.filter("days", lambda d: (F.col("qty_ordered") > 0) & (d.so_far >= exact("qty_ordered")))
    net = _or_zero(F.col("net"))
    return (
        pos.join(totals, "po_id", "left")
        .withColumn("completed_date", F.array_min(F.transform(reached, lambda d: d.receipt_date)))
        .select(
            "po_id",
            F.coalesce("deliveries", F.lit(0)).alias("delivery_count"),
            "first_receipt_date",
            "completed_date",
            days_between("completed_date", "order_date").alias("lead_days"),
            to_double(net).alias("net_received_qty"),
            to_double(net - _or_zero(exact("qty_received"))).alias("record_gap_qty"),
        )
    )


def _counts_and_moves(stock_history: DataFrame, receipts: DataFrame, pos: DataFrame, log: DataFrame) -> DataFrame:
    """Stock ``counted``, ``received`` and ``used`` per material and day, on separate rows.

    A date with only NULL quantities is no count.
    """
    counted = (
        stock_history.where(F.col("stock_qty").isNotNull())
        .groupBy("material_id", F.col("stock_date").alias("day"))
        .agg(F.sum(exact("stock_qty")).alias("counted"))
    )
    received = (
        receipts.groupBy("po_id", F.col("receipt_date").alias("day"))
        .agg(F.sum(exact("qty")).alias("qty"))
        .join(pos.select("po_id", "material_id").distinct(), "po_id")
        .groupBy("material_id", "day")
        .agg(F.sum("qty").alias("received"))
    )
    used = log.groupBy("material_id", F.col("log_date").alias("day")).agg(
        F.sum(exact("qty_consumed")).alias("used")
    )
    moves = received.unionByName(used, allowMissingColumns=True).where(F.col("material_id").isNotNull())
    return counted.unionByName(moves, allowMissingColumns=True)


def stock_reconciliation(
    stock_history: DataFrame, receipts: DataFrame, pos: DataFrame, log: DataFrame
) -> DataFrame:
    """Per material and count date, the change since its previous count that
    receipts and usage do not explain.

    A movement belongs to the period that ends with the first count on its day
    or later. A date with only NULL quantities is no count.
    """
    # Backwards in time, so that a running minimum tells the next count.
    onwards = Window.partitionBy("material_id").orderBy(F.desc("day"))
    next_count = F.min(F.when(F.col("counted").isNotNull(), F.col("day"))).over(onwards)
    periods = (
        _counts_and_moves(stock_history, receipts, pos, log)
        .withColumn("period_end", next_count)
        .where(F.col("period_end").isNotNull())
        .groupBy("material_id", "period_end")
        .agg(
            F.sum("counted").alias("closing"),
            _or_zero(F.sum("received")).alias("received"),
            _or_zero(F.sum("used")).alias("used"),
        )
    )
    by_count = Window.partitionBy("material_id").orderBy("period_end")
    unexplained = F.col("closing") - F.col("opening") - F.col("received") + F.col("used")
    return (
        periods.withColumn("period_start", F.lag("period_end").over(by_count))
        .withColumn("opening", F.lag("closing").over(by_count))
        .where(F.col("period_start").isNotNull())
        .select(
            "material_id",
            "period_start",
            "period_end",
            to_double(F.col("opening")).alias("opening_qty"),
            to_double(F.col("received")).alias("received_qty"),
            to_double(F.col("used")).alias("used_qty"),
            to_double(F.col("closing")).alias("closing_qty"),
            to_double(unexplained).alias("unexplained_qty"),
        )
    )


def stockout_causes(stock_history: DataFrame, receipts: DataFrame, pos: DataFrame, log: DataFrame) -> DataFrame:
    """Every period without stock, and whether an order was late, on its way or never placed.

    Stock on a day is the latest count with the movements since. It is followed
    from a material's first count to the last date of all counts. Orders are not
    joined to periods: each adds one on the day it becomes outstanding (or late)
    and takes it away after its delivery, so a running sum tells how many there are.
    """
    last_date = stock_history.agg(F.max("stock_date")).scalar()
    by_day = Window.partitionBy("material_id").orderBy("day")
    since_count = Window.partitionBy("material_id", "count_day").orderBy("day")
    was_out = F.lag("out").over(by_day)
    periods = (
        _counts_and_moves(stock_history, receipts, pos, log)
        .groupBy("material_id", "day")
        .agg(F.sum("counted").alias("counted"), (_or_zero(F.sum("received")) - _or_zero(F.sum("used"))).alias("moved"))
        .where(F.col("day") <= last_date)
        .withColumn("count_day", F.last(F.when(F.col("counted").isNotNull(), F.col("day")), True).over(by_day))
        .where(F.col("count_day").isNotNull())
        .withColumn("out", F.sum(F.coalesce("counted", "moved")).over(since_count) <= 0)
        .withColumn("turned", was_out.isNull() | (was_out != F.col("out")))
        .where("turned")
        .withColumn("out_to", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_date))
        .where("out")
        .select("material_id", "day", "out_to")
    )

    until = F.coalesce("actual_delivery", F.when(is_open(), F.lit(dt.date(9999, 12, 30))))
    late_from = F.when(F.col("expected_date").isNotNull(), F.greatest("order_date", "expected_date"))
    step = lambda day, waiting, late: F.struct(
        F.date_add(day, 1).alias("day"), F.lit(waiting).alias("waiting"), F.lit(late).alias("late")
    )
    ordered = F.when(F.col("order_date") < until, F.array(step("order_date", 1, 0), step(until, -1, 0)))
    overdue = F.when(late_from < until, F.array(step(late_from, 0, 1), step(until, 0, -1)))
    steps = (
        pos.select("material_id", F.explode(F.array_compact(F.array(ordered, overdue))).alias("steps"))
        .select("material_id", F.inline("steps"))
        .groupBy("material_id", "day")
        .agg(F.sum("waiting").alias("waiting"), F.sum("late").alias("late"))
    )
    so_far = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        periods.unionByName(steps, allowMissingColumns=True)
        .withColumn("waiting", F.sum("waiting").over(so_far))
        .withColumn("late", F.sum("late").over(so_far))
        .where(F.col("out_to").isNotNull())
        .select(
            "material_id",
            F.col("day").alias("out_from"),
            "out_to",
            (days_between("out_to", "day") + 1).alias("days_out"),
            F.when(F.col("late") > 0, "late")
            .when(F.col("waiting") > 0, "on the way")
            .otherwise("not ordered")
            .alias("cause"),
        )
    )


def surplus_before_reorder(materials: DataFrame, pos: DataFrame) -> DataFrame:
    """For each material low in availability, surplus of the same item elsewhere.

    Items agree when name and unit do; case and extra spaces make no difference,
    nor do they in warehouse names. Surplus is stock above the reorder level of
    materials that are not low themselves. It is summed per item and warehouse,
    so a low material meets one row per item and not every other material.
    """

    def plain(c: str) -> Column:
        return F.regexp_replace(F.trim(F.lower(c)), " +", " ").alias(c)

    needed = ["unit", "warehouse", "current_stock", "reorder_level"]
    rows = (
        material_availability(materials, pos)
        .dropna(subset=needed)
        .select(
            "material_id",
            plain("name"),
            plain("unit"),
            plain("warehouse"),
            (exact("reorder_level") - exact("total_available_qty")).alias("shortage"),
            (exact("current_stock") - exact("reorder_level")).alias("surplus"),
        )
    )
    stores = (
        rows.where((F.col("shortage") < 0) & (F.col("surplus") > 0))
        .groupBy("name", "unit", "warehouse")
        .agg(F.sum("surplus").alias("qty"), F.count(F.lit(1)).alias("donors"))
        .groupBy("name", "unit")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("qty")).alias("less"), "warehouse", "donors"))).alias("all"))
    )
    others = F.filter("all", lambda s: s.warehouse != F.col("warehouse"))
    total = "decimal(38,4)"
    surplus = F.aggregate("others", F.lit(0).cast(total), lambda a, s: (a - s.less).cast(total))
    donors = F.aggregate("others", F.lit(0).cast("long"), lambda a, s: a + s.donors)
    return (
        rows.where(F.col("shortage") >= 0)
        .join(stores, ["name", "unit"])
        .withColumn("others", others)
        .where(F.size("others") > 0)
        .select(
            "material_id",
            to_double(F.col("shortage")).alias("shortage_qty"),
            donors.alias("donor_count"),
            to_double(surplus).alias("surplus_qty"),
            F.col("others")[0].warehouse.alias("best_warehouse"),
            (surplus >= F.col("shortage")).alias("covers_shortage"),
        )
    )
