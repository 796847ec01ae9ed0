"""Publishing the answers to the standing inventory questions as JSON records."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.plans import consumption, procurement, stock, storage
from stockroom.plans.common import CATEGORY, TOP_LIMIT
from stockroom.session import new_work_dir, scratch_root
from stockroom.sources.export import export_json, read_json_export
from stockroom.sources.tables import CATALOG

ANSWERS_SCHEMA = "query_name string, position bigint, subject string, record string"

#: Rows of one partition that ``monotonically_increasing_id`` can number.
PARTITION_BITS = 33


def with_position(df: DataFrame) -> DataFrame:
    """Rows of a sorted table with their ``position`` in it, from 1.

    Rows are numbered within their partition, and each partition starts where the
    ones before it end, so no task sees all rows. Only the partitions' sizes are
    broadcast.
    """
    scratch_root(df.sparkSession)  # names the checkpoint folder
    rows = df.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("_part", F.shiftright("_id", PARTITION_BITS))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    so_far = F.sum("_size").over(Window.orderBy("_part"))
    starts = sizes.select("_part", (so_far - F.col("_size")).alias("_start"))
    within = F.col("_id") - F.shiftleft("_part", PARTITION_BITS)
    return (
        rows.join(F.broadcast(starts), "_part")
        .withColumn("position", F.col("_start") + within + 1)
        .drop("_id", "_part", "_start")
    )


def catalog_query_answers(
    spark: SparkSession,
    location: str,
    database: str = "inventory_answers",
    target: str | None = None,
    as_of: dt.date | str | None = None,
    category: str = CATEGORY,
    limit: int = TOP_LIMIT,
) -> DataFrame:
    """Answer the seven standing questions from tables stored in the catalog.

    The files under ``location`` are loaded into ``database`` first; a location
    ``catalog:<database>`` uses tables that are stored already. Every result row
    becomes one JSON record under ``target``, with its query and its position in
    that query's order. A second run with the same ``target`` replaces the answers.
    """
    if not location.startswith(CATALOG):
        storage.load_inventory_tables(spark, location, database)
        location = f"{CATALOG}{database}"
    answers = {
        "low_stock_materials": stock.low_stock_materials(spark, location),
        "inventory_summary": stock.inventory_summary(spark, location),
        "materials_by_category": stock.materials_by_category(spark, location, category=category),
        "pending_purchase_orders": procurement.pending_purchase_orders(spark, location, as_of=as_of),
        "supplier_locations": procurement.supplier_locations(spark, location),
        "top_consumed_materials": consumption.top_consumed_materials(spark, location, as_of=as_of, limit=limit),
        "warehouse_stock_breakdown": stock.warehouse_stock_breakdown(spark, location),
    }
    records = [
        with_position(
            rows.select(
                F.lit(name).alias("query_name"),
                F.col(rows.columns[0]).cast("string").alias("subject"),
                F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("record"),
            )
        )
        for name, rows in answers.items()
    ]
    target = target or new_work_dir(spark, "query_answers")
    published = reduce(DataFrame.unionByName, records).select("query_name", "position", "subject", "record")
    export_json(published, target)
    return read_json_export(spark, target, spark.createDataFrame([], ANSWERS_SCHEMA).schema)
