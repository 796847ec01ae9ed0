"""Restart-safe sinks and sources for the streaming jobs.

Structured Streaming records which input files each micro-batch covered and
the aggregation state in its checkpoint folder; after a stop or a crash, the
query resumes from there and may run the last, uncommitted micro-batch again
with the same input. The sinks here make such a replay harmless: a batch
always writes to its own folder, ``batch_id=<n>``, replacing whatever an
earlier attempt of the same batch left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockroom.sources.schemas import SCHEMAS
from stockroom.sources.tables import table_path


def read_table_stream(
    spark: SparkSession,
    location: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` under ``location`` as a stream of arriving files.

    The table may be a folder that receives new Parquet files or a single
    Parquet file; files are taken oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(location, name)
    if _is_single_file(spark, path):
        # A stream source lists a folder; take the one file from its parent.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)
    return reader.parquet(path)


def read_folder_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of arriving Parquet files as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    # Asks the file system about the path itself, so that no folder is listed.
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(place).isFile()


class BatchLog:
    """Table of micro-batch outputs, one folder per batch id.

    Update-mode aggregations emit, per batch, the new value of every key the
    batch changed. ``current()`` returns the latest value of each key, which
    is the aggregation's whole result table.

    Every ``compact_every`` batches the log is folded into a snapshot
    (``<path>_snapshots/upto=<n>``), and reads start from the latest snapshot
    plus the batches after it, so reading stays bounded however long the
    stream runs. A replayed batch rewrites the same snapshot, because the
    snapshot depends only on batches up to its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        keys: list[str],
        compact_every: int = 50,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.schema = schema
        self.keys = keys
        self.compact_every = compact_every
        # Empty placeholders keep both folders readable before any batch.
        empty = spark.createDataFrame([], schema)
        empty.write.mode("overwrite").parquet(f"{self.path}/batch_id=-1")
        empty.write.mode("overwrite").parquet(f"{self.snapshots}/upto=-1")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def changes(self) -> DataFrame:
        return self.spark.read.schema(_with_column(self.schema, "batch_id")).parquet(self.path)

    def _snapshot_table(self) -> DataFrame:
        return self.spark.read.schema(_with_column(self.schema, "upto")).parquet(self.snapshots)

    def _latest_snapshot(self, before: int | None) -> int:
        # An empty snapshot has no rows and is passed over; the batches after the
        # one before it give the same state.
        found = self._snapshot_table()
        if before is not None:
            found = found.where(F.col("upto") < before)
        latest = found.agg(F.max("upto")).first()[0]
        return -1 if latest is None else latest

    def _rows(self, upto: int | None = None) -> DataFrame:
        """The latest snapshot and the batches after it, with their ``batch_id``."""
        base_id = self._latest_snapshot(before=upto)
        base = (
            self._snapshot_table()
            .where(F.col("upto") == base_id)
            .withColumnRenamed("upto", "batch_id")
        )
        later = self.changes().where(F.col("batch_id") > base_id)
        if upto is not None:
            later = later.where(F.col("batch_id") <= upto)
        return base.unionByName(later)

    def _merged(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest"))
        return latest.select(*self.keys, *[F.col(f"_latest.{c}").alias(c) for c in values])

    def compact(self, upto: int) -> None:
        """Fold batches up to ``upto`` into the snapshot ``upto``."""
        self._merged(self._rows(upto)).write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")

    def current(self) -> DataFrame:
        return self._merged(self._rows())


class AlertLog(BatchLog):
    """A batch log that also raises one alert per key, in the first batch that has it.

    An alert is written once and never changed: later batches with the same key
    revise the log's current state only, and a replayed batch writes the same
    alerts again in place of its earlier ones.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]):
        super().__init__(spark, path, schema, keys)
        self.alerts_path = f"{self.path}_alerts"
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.alerts_path}/batch_id=-1")

    def alerts(self) -> DataFrame:
        """Every alert as it was raised, with the batch that raised it."""
        return self.spark.read.schema(_with_column(self.schema, "batch_id")).parquet(self.alerts_path)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(batch, batch_id)
        # Read back, as using the batch twice would run its aggregation twice.
        written = self.spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")
        earlier = self.alerts().where(F.col("batch_id") < batch_id)
        written.join(earlier, self.keys, "left_anti").write.mode("overwrite").parquet(
            f"{self.alerts_path}/batch_id={batch_id}"
        )


class TotalsLog(BatchLog):
    """A batch log for sums: each batch adds the totals of its own rows.

    ``totals`` turns the rows of a batch into sums per key; the current value of a
    key is the sum over all batches. So the stream itself keeps no state, and a
    batch costs as much as its own rows however many keys there are. As a batch
    always replaces its own folder, a replayed one is not counted twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        totals: Callable[[DataFrame], DataFrame],
        rows: DataFrame,
        keys: list[str],
        compact_every: int = 50,
    ):
        super().__init__(spark, path, totals(rows).schema, keys, compact_every)
        self.totals = totals

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(self.totals(batch), batch_id)

    def _merged(self, rows: DataFrame) -> DataFrame:
        values = [f for f in self.schema.fields if f.name not in self.keys]
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in values]
        return rows.groupBy(*self.keys).agg(*sums)

    def current(self, together: str | None = None) -> DataFrame:
        """The totals; with ``together``, rows equal in this key lie in one partition."""
        rows = self._rows()
        return self._merged(rows.repartition(together) if together else rows)


def _with_column(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(name, T.LongType())])


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present at start."""
    query.awaitTermination()
    return query


def start_update_stream(
    updates: DataFrame, log: BatchLog, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a stream that writes into ``log``: an update-mode aggregation, or plain
    rows for a ``TotalsLog``."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(log.write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
