"""Reading, creating and replacing the inventory tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockroom.sources.schemas import SCHEMAS, same_columns

#: Start of a location that names a catalog database instead of a folder.
CATALOG = "catalog:"

#: Parquet footers read at the same time while files are checked.
FOOTER_READERS = 16


class SchemaMismatchError(ValueError):
    """A file's columns or types differ from the table's declared schema."""


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` stored as ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table stored as Parquet under ``location`` with its declared schema.

    The schema is given to the reader, so no footer inference runs and column
    pruning and filter pushdown reach the Parquet scan. A location
    ``catalog:<database>`` names tables stored in the catalog instead.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; expected one of {sorted(SCHEMAS)}")
    if location.startswith(CATALOG):
        return read_catalog_table(spark, location.removeprefix(CATALOG), name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table that ``replace_table`` stored in the catalog."""
    return spark.table(f"`{database}`.`{name}`")


def file_schemas(spark: SparkSession, files: list[str]) -> list[T.StructType]:
    """Schema of each Parquet file. Only footers are read, several at a time.

    ``files`` are URLs as Spark reports them, with special characters escaped.
    """
    with ThreadPoolExecutor(max_workers=FOOTER_READERS) as pool:
        return list(pool.map(lambda file: spark.read.parquet(unquote(file)).schema, files))


def check_file_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise ``SchemaMismatchError`` unless every file of the table at ``path`` has
    exactly the declared column names and types."""
    files = spark.read.schema(declared).parquet(path).inputFiles()
    for file, actual in zip(files, file_schemas(spark, files), strict=True):
        if not same_columns(actual, declared):
            raise SchemaMismatchError(
                f"{file}: columns {actual.simpleString()} differ from {declared.simpleString()}"
            )


def inline_rows(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Turn literal records (NULLs as ``None``) into a table with ``name``'s schema."""
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def create_namespace(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the catalog namespace if it does not exist yet."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def replace_table(df: DataFrame, database: str, name: str) -> None:
    """Create or fully replace ``database.name`` with the rows of ``df``.

    The rows are written to a new folder ``<namespace location>/<name>-<version>``
    first. Only when that is complete does the catalog table point to it, so a run
    that stops half-way leaves the old table as it was, and readers never meet a
    half-written one. Earlier versions' folders stay, for readers that still use
    them; remove them when none does.
    """
    spark = df.sparkSession
    table = f"`{database}`.`{name}`"
    location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    version = f"{location}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(version)
    if spark.catalog.tableExists(table) and same_columns(spark.table(table).schema, df.schema):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=version, source="parquet", schema=df.schema)
    spark.catalog.refreshTable(table)
