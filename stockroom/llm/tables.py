"""Reading the text tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.session import new_work_dir
from stockroom.sources.tables import table_path


def text_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<location>/<name>.parquet``."""
    return spark.read.parquet(table_path(location, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared work folder and read from there.

    Cuts the lineage: what follows neither repeats the work nor depends on the
    executors that did it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
