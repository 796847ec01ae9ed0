"""Bounded-memory estimates over very large consumption logs.

Each runs as one aggregation with partial (map-side) merging, so a material
or department holding a large share of the log is summarised inside every
map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import scratch_root

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.02
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Share of all log rows above which a material is a heavy consumer.
HEAVY_SHARE = 0.01


def approx_distinct_materials_by_department(log: DataFrame) -> DataFrame:
    """Exact entry count and estimated distinct materials per exact department text.

    The HyperLogLog++ sketch ignores repeated values, so repeated rows do not
    change the estimate's target.
    """
    return log.groupBy("department").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.approx_count_distinct("material_id", DISTINCT_RSD).cast("double").alias(
            "approx_material_count"
        ),
    )


def consumption_quantiles_by_material(log: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of single entries per material."""
    quantiles = F.percentile_approx("qty_consumed", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        log.where(F.col("qty_consumed").isNotNull())
        .groupBy("material_id")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
        .select(
            "material_id",
            "n",
            F.col("_q")[0].alias("median_qty"),
            F.col("_q")[1].alias("p95_qty"),
        )
    )


def approx_heavy_consumers(log: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Materials with at least ``share`` of all log rows, with their entry counts.

    One pass over the log: rows are counted per material with map-side
    combining and the (far fewer) counts are checkpointed, so the total and
    the filter both read the counts instead of scanning the log again. The
    counts are exact, which is within any estimate's error bound.
    """
    scratch_root(log.sparkSession)
    counts = (
        log.groupBy("material_id")
        .agg(F.count(F.lit(1)).alias("approx_entry_count"))
        .checkpoint(eager=True)
    )
    total = counts.agg(F.sum("approx_entry_count")).scalar()
    return counts.where(F.col("approx_entry_count") >= total * share)
