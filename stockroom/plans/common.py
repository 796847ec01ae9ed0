"""Shared pieces of the jobs: table access and default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.functions.rules import as_date
from stockroom.sources.tables import read_table

# Session setting that names the day date-relative jobs treat as today, for
# stock extracted on another day. ``as_of=`` overrides it.
AS_OF_SETTING = "stockroom.asOf"

# Defaults of the other job parameters.
TOP_LIMIT = 5  # groups returned by top_consumed_materials
TOP_K = 3  # materials per warehouse in top_consumed_per_warehouse
CATEGORY = "Metals"  # category of materials_by_category
NAME_TERM = "bolt"  # search term of material_name_search


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None) -> dt.date:
    """The day a job treats as today: the argument, else the session setting,
    else the session's current date."""
    day = as_of or spark.conf.get(AS_OF_SETTING, None)
    if day is None:
        return spark.sql("SELECT current_date()").first()[0]
    return as_date(day)


class Inventory:
    """The inventory tables stored as Parquet under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)

    @property
    def materials(self) -> DataFrame:
        return self.table("raw_materials")

    @property
    def suppliers(self) -> DataFrame:
        return self.table("suppliers")

    @property
    def pos(self) -> DataFrame:
        return self.table("purchase_orders")

    @property
    def log(self) -> DataFrame:
        return self.table("consumption_log")

    @property
    def updates(self) -> DataFrame:
        return self.table("po_status_updates")
