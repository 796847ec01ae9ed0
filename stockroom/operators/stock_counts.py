"""What month-end stock counts tell: turnover over time, and how good projections were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.rules import EXACT, exact, to_double, value_of

USE_DAYS = 30
YEAR_DAYS = 365


def _ratio(part: str, whole: str) -> F.Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def stockout_projection_backtest(stock_history: DataFrame, log: DataFrame, pos: DataFrame) -> DataFrame:
    """Count date by count date, how well use and arrivals foretold what ran out.

    On each date, materials with stock are projected to the next date with the use
    of the last 30 days and the orders then expected. All dates are done in one
    pass: two calendars say which count dates a day of use concerns and to which
    one an expected arrival belongs, and log and orders are joined to them by day.
    """
    next_date = F.lead("stock_date").over(Window.orderBy("stock_date"))
    dates = stock_history.select("stock_date").distinct().withColumn("next_date", next_date)
    dates = dates.where(F.col("next_date").isNotNull())
    counted = (
        stock_history.where(F.col("stock_qty").isNotNull())
        .groupBy("material_id", "stock_date")
        .agg(F.sum(exact("stock_qty")).alias("stock"))
    )
    later = counted.select("material_id", F.col("stock_date").alias("next_date"), F.col("stock").alias("left"))
    checked = counted.where(F.col("stock") > 0).join(dates, "stock_date").join(later, ["material_id", "next_date"])

    use_days = F.explode(F.sequence(F.date_sub("stock_date", USE_DAYS - 1), F.col("stock_date")))
    used = (
        log.groupBy("material_id", "log_date")
        .agg(F.sum(exact("qty_consumed")).alias("used"))
        .join(dates.select("stock_date", use_days.alias("log_date")), "log_date")
        .groupBy("material_id", "stock_date")
        .agg(F.sum("used").alias("used"))
    )
    due_days = F.explode(F.sequence(F.date_add("stock_date", 1), F.col("next_date")))
    still_out = F.col("actual_delivery").isNull() | (F.col("actual_delivery") > F.col("stock_date"))
    due = (
        pos.join(dates.select("stock_date", due_days.alias("expected_date")), "expected_date")
        .where((F.col("order_date") <= F.col("stock_date")) & still_out)
        .groupBy("material_id", "stock_date")
        .agg(F.sum(exact("qty_ordered")).alias("due"))
    )
    none = F.lit(0).cast(EXACT)
    supply = (F.col("stock") + F.coalesce("due", none)) * USE_DAYS
    demand = F.coalesce("used", none) * F.datediff("next_date", "stock_date")
    keys = ["material_id", "stock_date"]
    return (
        checked.join(used, keys, "left")
        .join(due, keys, "left")
        .select("stock_date", (supply < demand).alias("projected"), (F.col("left") <= 0).alias("out"))
        .groupBy("stock_date")
        .agg(
            F.count(F.lit(1)).alias("checked"),
            F.count_if("projected").alias("projected_out"),
            F.count_if("out").alias("ran_out"),
            F.count_if(F.col("projected") & F.col("out")).alias("hits"),
        )
        .withColumn("hit_precision", _ratio("hits", "projected_out"))
        .withColumn("hit_recall", _ratio("hits", "ran_out"))
    )


def stock_turnover_trend(stock_history: DataFrame, log: DataFrame, materials: DataFrame) -> DataFrame:
    """Stock value per category on every count date, with the yearly turnover on average stock.

    Counts and use are valued and summed per category and day, then both tables lie
    in one sequence of days per category, where a window reads the year before each
    count date. The year's figures are NULL until counts reach back that far.
    """
    costs = materials.select("material_id", F.lower("category").alias("category_key"), "unit_cost")

    def valued(rows: DataFrame, day: str, qty: str, name: str) -> DataFrame:
        daily = rows.groupBy("material_id", F.col(day).alias("day")).agg(F.sum(exact(qty)).alias("qty"))
        value = F.sum(value_of("qty", "unit_cost")).alias(name)
        return daily.join(costs, "material_id").groupBy("category_key", "day").agg(value)

    stock = valued(stock_history, "stock_date", "stock_qty", "stock").withColumn("counted", F.lit(True))
    used = valued(log, "log_date", "qty_consumed", "used")
    first_full = F.date_add(stock_history.agg(F.min("stock_date")).scalar(), YEAR_DAYS)
    by_day = Window.partitionBy("category_key").orderBy(F.unix_date("day"))
    year_used = F.coalesce(to_double(F.sum("used").over(by_day.rangeBetween(1 - YEAR_DAYS, 0))), F.lit(0.0))
    # The mean of decimals keeps few places, so it is taken of the exact sum.
    window = by_day.rangeBetween(-YEAR_DAYS, 0)
    average = to_double(F.sum("stock").over(window)) / F.nullif(F.count("stock").over(window), F.lit(0))
    full = F.col("day") >= F.col("first_full")
    return (
        stock.unionByName(used, allowMissingColumns=True)
        .withColumn("year_used", year_used)
        .withColumn("average", average)
        .where("counted")
        .withColumn("first_full", first_full)
        .select(
            "category_key",
            F.col("day").alias("stock_date"),
            to_double(F.col("stock")).alias("stock_value_inr"),
            F.when(full, F.col("year_used")).alias("used_value_inr"),
            F.when(full, F.col("average")).alias("avg_stock_value_inr"),
            F.when(full & (F.col("average") > 0), F.col("year_used") / F.col("average")).alias("turnover"),
        )
    )
