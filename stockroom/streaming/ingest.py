"""Exactly-once incremental ingest of consumption files.

New Parquet files dropped into a folder are appended to the consumption
table once each, unchanged (repeated rows stay). A file whose columns or
types differ from the declared schema is rejected and appends nothing.

The folder is read with Structured Streaming's file source, which records in
its checkpoint which files each micro-batch covers. For every micro-batch
the job lists the batch's files (file metadata only), checks each file's
Parquet footer against the declared schema, reads the accepted files and
writes them to the table folder ``batch_id=<n>``, replacing any earlier
attempt of the same batch. A restart therefore resumes without losing or
repeating a file.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.session import new_work_dir
from stockroom.sources.schemas import CONSUMPTION_LOG, same_columns
from stockroom.sources.tables import file_schemas
from stockroom.streaming.sinks import read_folder_stream, run_until_caught_up

# Files taken per micro-batch unless the caller says otherwise.
FILES_PER_BATCH = 1000

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("found_schema", T.StringType()),
    ]
)


def _with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


class ConsumptionIngest:
    """Appends accepted files of each micro-batch to ``table_path``."""

    def __init__(self, spark: SparkSession, table_path: str, rejects_path: str):
        self.spark = spark
        self.table_path = table_path.rstrip("/")
        self.rejects_path = rejects_path.rstrip("/")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The batch's file names: a metadata-only scan, so a file with
        # conflicting column types is listed, not decoded.
        paths = sorted(r["path"] for r in batch.select("path").distinct().collect())
        accepted, rejected = [], []
        for path, schema in zip(paths, file_schemas(self.spark, paths), strict=True):
            if same_columns(schema, CONSUMPTION_LOG):
                accepted.append(unquote(path))
            else:
                rejected.append((path, schema.simpleString()))
        rows = (
            self.spark.read.schema(CONSUMPTION_LOG).parquet(*accepted)
            if accepted
            else self.spark.createDataFrame([], CONSUMPTION_LOG)
        )
        rows.write.mode("overwrite").parquet(f"{self.table_path}/batch_id={batch_id}")
        self.spark.createDataFrame(rejected, REJECTS_SCHEMA).write.mode("overwrite").parquet(
            f"{self.rejects_path}/batch_id={batch_id}"
        )

    def table(self) -> DataFrame:
        """The ingested rows, without the batch column."""
        return (
            self.spark.read.schema(_with_batch_id(CONSUMPTION_LOG))
            .parquet(self.table_path)
            .drop("batch_id")
        )

    def rejects(self) -> DataFrame:
        """Rejected files with the schema found and the batch that saw them."""
        return self.spark.read.schema(_with_batch_id(REJECTS_SCHEMA)).parquet(self.rejects_path)


def consumption_incremental_ingest(
    spark: SparkSession,
    source_folder: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every new file in ``source_folder`` to the table under ``target``.

    Processes all files present at start and returns the table. Call again
    with the same ``target`` after more files arrive (or after a stop) to
    append only the files not yet taken.
    """
    target = (target or new_work_dir(spark, "consumption_ingest")).rstrip("/")
    ingest = ConsumptionIngest(spark, f"{target}/table", f"{target}/rejects")
    # Keep both folders readable before the first batch lands.
    spark.createDataFrame([], CONSUMPTION_LOG).write.mode("overwrite").parquet(
        f"{target}/table/batch_id=-1"
    )
    spark.createDataFrame([], REJECTS_SCHEMA).write.mode("overwrite").parquet(
        f"{target}/rejects/batch_id=-1"
    )
    per_batch = max_files_per_trigger or FILES_PER_BATCH
    files = read_folder_stream(spark, source_folder, CONSUMPTION_LOG, per_batch).select(
        F.col("_metadata.file_path").alias("path")
    )
    query = (
        files.writeStream.foreachBatch(ingest.process_batch)
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return ingest.table()
