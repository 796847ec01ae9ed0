"""Writing results as JSON records for chat replies and other consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines, one object per row keyed by column name.

    Every key is present in every object (NULL written as ``null``), dates are
    ISO ``yyyy-mm-dd`` text and numbers stay numbers. Rewriting to the same
    folder replaces the earlier output. Each task writes its own file, so the
    export never passes through the driver.
    """
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def read_json_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``export_json`` back with the given schema."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)
