"""Places of rows in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stockroom.llm.tables import stored

#: ``monotonically_increasing_id`` numbers the rows of a partition in so many low bits.
ROW_BITS = 33


def numbered(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` with ``position``: each row's place in this order, from 0.

    The rows are sorted in partitions by range and written out with their place
    in the partition. Only the partitions' sizes, one row each, are added up in
    one task and broadcast.
    """
    rows = stored(df.orderBy(*order).withColumn("position", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("position", ROW_BITS)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(W.orderBy("_part")) - F.col("_size")
    starts = sizes.select("_part", before.alias("_start"))
    place = F.col("_start") + F.col("position") - F.shiftleft("_part", ROW_BITS)
    return rows.join(F.broadcast(starts), part == F.col("_part")).select(*df.columns, place.alias("position"))
