"""What materials cost on a given day, by the prices that suppliers quoted.

A supplier's price for a material holds from its first day until that supplier's
next one. Of several entries with the same first day the last one entered counts,
and an entry without a price withdraws the offer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.rules import EXACT, as_date, date_lit, exact, exact_sum, money, to_double, value_of
from stockroom.operators.planning import projected_stockout_date
from stockroom.operators.stock import material_availability


def with_price(rows: DataFrame, price_history: DataFrame) -> DataFrame:
    """``rows`` with ``price``: what ``supplier_id`` charges for ``material_id`` on ``day``.

    NULL where that supplier offers none on that day. Prices and rows are put in
    one sequence per material and supplier, and each row takes the latest price
    before it, so no row meets more than one price. Give it one row per day and
    not single postings: then a busy material costs no more than its days.
    """
    quotes = price_history.groupBy("material_id", "supplier_id", F.col("valid_from").alias("day")).agg(
        F.max_by(F.struct("unit_price"), "price_id").alias("_quote")
    )
    so_far = (
        Window.partitionBy("material_id", "supplier_id")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.withColumn("_asked", F.lit(True))
        .unionByName(quotes, allowMissingColumns=True)
        .withColumn("price", F.last("_quote", ignorenulls=True).over(so_far)["unit_price"])
        .where("_asked")
        .drop("_asked", "_quote")
    )


def po_price_check(pos: DataFrame, price_history: DataFrame) -> DataFrame:
    """Each purchase order at its supplier's price on the order day, and what the
    cheapest supplier of that day would have saved.

    Offers are worked out once per material and order day, for the suppliers that
    ever quoted the material, however many orders fall on that day. Orders without
    a quantity or without a price are left out. Among equally cheap suppliers the
    order's own counts as the best, else the one with the smallest id.
    """
    days = pos.select("material_id", F.col("order_date").alias("day")).distinct()
    quoting = price_history.select("material_id", "supplier_id").distinct()
    offers = with_price(days.join(quoting, "material_id"), price_history).where(F.col("price").isNotNull())
    best = offers.groupBy("material_id", "day").agg(F.min(F.struct("price", "supplier_id")).alias("best"))
    saved = exact("price") - exact("best.price")
    return (
        pos.where(F.col("qty_ordered").isNotNull())
        .withColumn("day", F.col("order_date"))
        .join(offers, ["material_id", "supplier_id", "day"])
        .join(best, ["material_id", "day"])
        .select(
            "po_id",
            F.col("price").alias("order_price"),
            money(value_of("qty_ordered", "price")).alias("order_value_inr"),
            F.when(F.col("price") == F.col("best.price"), F.col("supplier_id"))
            .otherwise(F.col("best.supplier_id"))
            .alias("best_supplier_id"),
            F.col("best.price").alias("best_price"),
            money(value_of("qty_ordered", saved)).alias("saving_inr"),
        )
    )


def consumption_cost_at_day_price(log: DataFrame, materials: DataFrame, price_history: DataFrame) -> DataFrame:
    """Monthly use per material at the price of each day, beside its present unit cost.

    The price is that of the material's own supplier. Use is summed per day before
    it meets the prices. Repeated entries, returns and future days count; entries
    without a quantity or of unknown materials do not.
    """
    daily = (
        log.where(F.col("qty_consumed").isNotNull())
        .groupBy("material_id", F.col("log_date").alias("day"))
        .agg(F.sum(exact("qty_consumed")).alias("qty"))
        .join(materials.select("material_id", "supplier_id", "unit_cost"), "material_id")
    )
    priced = F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("qty"))), F.lit(0))
    return (
        with_price(daily, price_history)
        .groupBy("material_id", F.trunc("day", "month").alias("month"), "unit_cost")
        .agg(
            to_double(F.sum("qty")).alias("qty"),
            priced.alias("priced"),
            money(F.sum(value_of("qty", "price"))).alias("day_price_value_inr"),
        )
        .select(
            "material_id",
            "month",
            "qty",
            to_double(F.col("priced")).alias("priced_qty"),
            "day_price_value_inr",
            money(value_of("priced", "unit_cost")).alias("unit_cost_value_inr"),
        )
    )


def purchase_price_index(
    materials: DataFrame, log: DataFrame, price_history: DataFrame, base: dt.date | str, last: dt.date | str
) -> DataFrame:
    """Price of a fixed basket per category and month, with ``base`` as 100.

    The basket is what was used in the 365 days before ``base``, so the index moves
    with prices only. A month compares the materials that have a price of their own
    supplier both on its first day and on ``base``. Categories are matched ignoring
    case; ``base`` and ``last`` are first days of months.
    """
    if as_date(base).day != 1 or as_date(last).day != 1:
        raise ValueError("base and last must be first days of months")
    start = date_lit(base)
    basket = (
        log.where(F.col("log_date").between(F.date_sub(start, 365), F.date_sub(start, 1)))
        .groupBy("material_id")
        .agg(exact_sum("qty_consumed").alias("qty"))
        .where(F.col("qty") > 0)
    )
    months = F.explode(F.sequence(start, date_lit(last), F.expr("interval 1 month")))
    asked = materials.join(basket, "material_id").select(
        "material_id", "supplier_id", F.lower("category").alias("category_key"), "qty", months.alias("day")
    )
    at_start = F.max(F.when(F.col("day") == start, F.col("price"))).over(Window.partitionBy("material_id"))
    now, then = to_double(F.sum(value_of("qty", "price"))), to_double(F.sum(value_of("qty", "at_start")))
    return (
        with_price(asked, price_history)
        .withColumn("at_start", at_start)
        .where(F.col("price").isNotNull() & F.col("at_start").isNotNull())
        .groupBy("category_key", F.col("day").alias("month"))
        .agg(F.count(F.lit(1)).alias("material_count"), F.when(then != 0, 100 * now / then).alias("price_index"))
    )


def reorder_sourcing(
    materials: DataFrame,
    suppliers: DataFrame,
    pos: DataFrame,
    log: DataFrame,
    price_history: DataFrame,
    as_of: dt.date | str,
) -> DataFrame:
    """For each material to reorder, the supplier to buy from.

    Materials at or below their reorder level, open orders included, are filled up
    to capacity. Of the active suppliers with a price on ``as_of``, the cheapest that
    delivers before the projected stock-out is chosen; if none does, the fastest.
    Materials without any offer are kept, with no supplier.
    """
    order_qty = exact("max_stock") - exact("total_available_qty")
    low = (
        material_availability(materials, pos)
        .where((F.col("total_available_qty") <= F.col("reorder_level")) & (order_qty > 0))
        .select("material_id", order_qty.alias("order_qty"))
    )
    able = suppliers.where("is_active and avg_lead_days is not null").select("supplier_id", "avg_lead_days")
    asked = (
        price_history.select("material_id", "supplier_id")
        .distinct()
        .join(low, "material_id", "left_semi")
        .join(able, "supplier_id")
        .withColumn("day", date_lit(as_of))
    )
    arrival = F.date_add("day", F.col("avg_lead_days").cast("int"))
    in_time = F.col("stockout_date").isNull() | (arrival <= F.col("stockout_date"))
    offer = F.struct(
        (~in_time).alias("late"),
        F.when(~in_time, arrival).alias("first_if_late"),
        F.col("price").alias("unit_price"),
        arrival.alias("arrival_date"),
        "supplier_id",
    )
    chosen = (
        with_price(asked, price_history)
        .where(F.col("price").isNotNull())
        .join(projected_stockout_date(materials, pos, log, as_of), "material_id", "left")
        .groupBy("material_id")
        .agg(F.count(F.lit(1)).alias("offers"), F.min(offer).alias("best"))
    )
    return low.join(chosen, "material_id", "left").select(
        "material_id",
        to_double(F.col("order_qty")).alias("order_qty"),
        F.coalesce("offers", F.lit(0)).alias("offer_count"),
        "best.supplier_id",
        "best.unit_price",
        "best.arrival_date",
        (~F.col("best.late")).alias("in_time"),
        money(value_of("order_qty", "best.unit_price")).alias("order_value_inr"),
    )


def fifo_stock_valuation(
    materials: DataFrame, pos: DataFrame, receipts: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Stock on hand at what its latest deliveries cost, as the oldest goods are used first.

    One row per material in stock. A delivery is valued at its supplier's price on
    the day it was ordered; where there is none, and for stock that no delivery
    explains, the material's unit cost counts. Goods sent back are ignored.

    Deliveries are summed per day first. Only those of days that still matter are
    put in order one by one, so a material's long past costs one row per day.
    """
    stocked = materials.where(F.col("current_stock") > 0)
    deliveries = (
        receipts.where(F.col("qty") > 0)
        .join(pos.select("po_id", "material_id", "supplier_id", F.col("order_date").alias("day")), "po_id")
        .join(stocked.select("material_id", exact("current_stock").alias("stock")), "material_id")
        .withColumn("qty", exact("qty"))
    )
    nothing = F.lit(0).cast(EXACT)
    earlier_rows = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    later_days = earlier_rows(Window.partitionBy("material_id").orderBy(F.desc("receipt_date")))
    later_that_day = earlier_rows(Window.partitionBy("material_id", "receipt_date").orderBy(F.desc("receipt_id")))
    days = (
        deliveries.groupBy("material_id", "receipt_date", "stock")
        .agg(F.sum("qty").alias("qty"))
        .withColumn("later", F.coalesce(F.sum("qty").over(later_days), nothing))
        .where(F.col("later") < F.col("stock"))
        .select("material_id", "receipt_date", "later")
    )
    open_stock = F.col("stock") - F.col("later") - F.coalesce(F.sum("qty").over(later_that_day), nothing)
    lots = (
        deliveries.join(days, ["material_id", "receipt_date"])
        .withColumn("left", F.least(F.col("qty"), open_stock))
        .where(F.col("left") > 0)
        .groupBy("material_id", "supplier_id", "day")
        .agg(F.sum("left").alias("qty"), F.min("receipt_date").alias("oldest"))
    )
    covered = (
        with_price(lots, price_history)
        .groupBy("material_id")
        .agg(
            F.sum("qty").alias("covered"),
            F.sum(F.when(F.col("price").isNotNull(), F.col("qty"))).alias("priced"),
            F.sum(value_of("qty", "price")).alias("value"),
            F.min("oldest").alias("oldest_receipt_date"),
        )
    )
    stock = exact("current_stock")
    at_unit_cost = stock - F.coalesce("priced", nothing)
    rest = F.when(at_unit_cost == 0, nothing).otherwise(value_of(at_unit_cost, "unit_cost"))
    return stocked.join(covered, "material_id", "left").select(
        "material_id",
        to_double(stock - F.coalesce("covered", nothing)).alias("uncovered_qty"),
        "oldest_receipt_date",
        money(F.coalesce("value", nothing) + rest).alias("fifo_value_inr"),
        money(value_of("current_stock", "unit_cost")).alias("unit_cost_value_inr"),
    )
