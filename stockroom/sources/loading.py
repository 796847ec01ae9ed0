"""Loading the inventory tables into a catalog namespace, and the demo data set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.sources.schemas import INVENTORY_TABLES, SCHEMAS
from stockroom.sources.tables import (
    check_file_schema,
    create_namespace,
    inline_rows,
    replace_table,
    table_path,
)


def load_inventory_tables(
    spark: SparkSession,
    location: str,
    database: str,
    database_location: str | None = None,
) -> DataFrame:
    """Create or fully replace the four inventory tables from their Parquet files.

    Every file is checked against its declared schema before any table is
    touched, so a file with other column names or types fails the job and
    replaces nothing. Rows are stored unchanged: no trimming, case folding,
    deduplication or filtering. Running the job again replaces the tables.

    Returns one row per table with the number of rows stored.
    """
    for name in INVENTORY_TABLES:
        check_file_schema(spark, table_path(location, name), SCHEMAS[name])
    create_namespace(spark, database, database_location)
    counts = []
    for name in INVENTORY_TABLES:
        df = spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))
        replace_table(df, database, name)
        counts.append((name, spark.table(f"`{database}`.`{name}`").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# The demonstration data set, invented for a small furniture workshop, in table
# column order. It has what reports stumble over: two materials used equally, a
# return to store, missing values, an order received beyond its quantity, and a
# category written in two ways.
DEMO_MATERIALS = [
    ("OAK", "Oak boards", "Timber", "m", 80.0, 100.0, 400.0, 12.50, "SAW", "North"),
    ("ASH", "Ash boards", "timber", "m", 80.0, 100.0, 300.0, 10.00, "SAW", "North"),
    ("GLUE", "Wood glue", "Adhesives", "litre", 20.0, 50.0, 200.0, 4.20, "LAC", "South"),
    ("SCREW", "Screws 4x40", "Fittings", "box", 500.0, 200.0, 1000.0, 3.00, "FIX", "South"),
    ("FELT", "Felt pads", "Fittings", "pcs", None, 100.0, 500.0, 0.10, "FIX", "South"),
    ("OIL", "Hard wax oil", "Finishes", "litre", 5.0, 20.0, 60.0, 18.00, "LAC", "North"),
]

DEMO_SUPPLIERS = [
    ("SAW", "Valley Sawmill", "Lund", 4.6, 9, True),
    ("LAC", "Lacquer and Glue Works", "Aarhus", 3.8, 14, True),
    ("FIX", "Fastener Depot", "Lund", 4.1, 5, False),
    ("NEW", "Newcomer Trading", "Oslo", None, None, None),
]

DEMO_PURCHASE_ORDERS = [
    ("P1", "OAK", "SAW", _d("2026-01-20"), _d("2026-02-03"), None, 120.0, 30.0, "In Transit"),
    ("P2", "GLUE", "LAC", _d("2026-01-25"), _d("2026-02-15"), None, 40.0, None, "Pending"),
    ("P3", "OIL", "LAC", _d("2026-01-10"), _d("2026-01-31"), None, 10.0, 12.0, "Delayed"),
    ("P4", "SCREW", "FIX", _d("2026-01-05"), _d("2026-01-12"), _d("2026-01-11"), 300.0, 300.0, "Delivered"),
    ("P5", "ASH", "SAW", _d("2026-02-01"), _d("2026-02-10"), None, 15.0, 0.0, "Delayed"),
]

DEMO_CONSUMPTION = [
    (_d("2026-02-01"), "OAK", "Bench 1", 25.0),
    (_d("2026-02-02"), "OAK", "Bench 2", 15.0),
    (_d("2026-02-02"), "ASH", "Bench 1", 40.0),
    (_d("2026-02-03"), "GLUE", "Bench 1", 6.5),
    (_d("2026-02-04"), "GLUE", "Bench 1", -1.5),
    (_d("2026-02-04"), "SCREW", "Packing", None),
    (_d("2026-01-05"), "SCREW", "Packing", 30.0),
    (_d("2026-02-05"), "OIL", "Finishing", 3.0),
]

DEMO_ROWS = {
    "raw_materials": DEMO_MATERIALS,
    "suppliers": DEMO_SUPPLIERS,
    "purchase_orders": DEMO_PURCHASE_ORDERS,
    "consumption_log": DEMO_CONSUMPTION,
}


def demo_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The demonstration data set as four DataFrames with the declared schemas."""
    return {name: inline_rows(spark, name, rows) for name, rows in DEMO_ROWS.items()}


def seed_demo_dataset(
    spark: SparkSession, database: str, database_location: str | None = None
) -> DataFrame:
    """Store the demonstration data set as the four inventory tables.

    Safe to repeat: each run replaces the tables. Returns one row per table
    with the number of rows stored.
    """
    create_namespace(spark, database, database_location)
    counts = []
    for name, df in demo_tables(spark).items():
        replace_table(df, database, name)
        counts.append((name, spark.table(f"`{database}`.`{name}`").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
