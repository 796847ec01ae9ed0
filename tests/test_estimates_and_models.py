"""Estimates against exact counts, the forecast on held-out data, the risk
model's ranking quality, and results that must not depend on partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stockroom.operators import estimates, planning
from stockroom.plans import planning as planning_jobs
from stockroom.plans import risk
from tests.compare import mismatches, rows_of


@pytest.fixture(scope="module")
def log(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/consumption_log.parquet")


def test_distinct_estimate_within_ten_percent(log):
    exact = {
        r.department: (r.n, r.m)
        for r in log.groupBy("department")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("material_id").alias("m"))
        .collect()
    }
    got = estimates.approx_distinct_materials_by_department(log).collect()
    assert {r.department for r in got} == set(exact)
    for r in got:
        n, m = exact[r.department]
        assert r.entry_count == n
        assert abs(r.approx_material_count - m) <= 0.1 * m


def test_quantile_ranks_within_one_percent(log):
    got = {r.material_id: r for r in estimates.consumption_quantiles_by_material(log).collect()}
    values = (
        log.where(F.col("qty_consumed").isNotNull())
        .groupBy("material_id")
        .agg(F.sort_array(F.collect_list("qty_consumed")).alias("v"))
        .collect()
    )
    assert set(got) == {r.material_id for r in values}
    for r in values:
        n = len(r.v)
        row = got[r.material_id]
        assert row.n == n
        for q, estimate in ((0.5, row.median_qty), (0.95, row.p95_qty)):
            # Ranks (1-based) of the estimate among the sorted values.
            low = sum(1 for x in r.v if x < estimate) + 1
            high = sum(1 for x in r.v if x <= estimate)
            target = q * n
            assert low - 1 - 0.01 * n <= target <= high + 0.01 * n


def test_heavy_consumers_bounds(log):
    n = log.count()
    counts = {r.material_id: r.c for r in log.groupBy("material_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.material_id: r.approx_entry_count for r in estimates.approx_heavy_consumers(log).collect()}
    assert {m for m, c in counts.items() if c > 0.01 * n} <= set(got)
    assert all(counts[m] >= 0.005 * n for m in got)
    assert all(abs(got[m] - counts[m]) <= 0.005 * n for m in got)


def test_forecast_beats_naive_on_held_out_month(spark, medium_dir, log):
    as_of = dt.date(2026, 5, 31)
    materials = spark.read.parquet(f"{medium_dir}/raw_materials.parquet")
    forecast = planning.demand_forecast(materials, log, as_of)
    actual = (
        log.where(F.col("log_date").between(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=30))))
        .groupBy("material_id")
        .agg(F.sum("qty_consumed").alias("actual"))
    )
    last_month = planning.recent_use(log, as_of, 30).withColumnRenamed("qty", "naive")
    scored = (
        forecast.join(actual, "material_id", "left")
        .join(last_month, "material_id", "left")
        .fillna(0.0, ["actual", "naive"])
        .agg(
            F.sum(F.abs(F.col("forecast_qty") - F.col("actual"))).alias("model"),
            F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive"),
            F.sum(F.abs(F.col("actual"))).alias("zero"),
        )
        .collect()[0]
    )
    assert scored.model < scored.naive < scored.zero
    assert forecast.count() == materials.count()


def test_risk_model_ranks_late_orders(spark, medium_dir):
    scores = risk.po_delay_risk_model(spark, medium_dir, "2026-01-01")
    pos = spark.read.parquet(f"{medium_dir}/purchase_orders.parquet")
    assert scores.count() == pos.where(F.col("order_date") >= "2026-01-01").count()
    assert scores.where(F.col("late_probability").isNull() | (F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    labelled = (
        scores.join(pos, "po_id")
        .where(F.col("expected_date").isNotNull() & F.col("actual_delivery").isNotNull())
        .withColumn("label", (F.col("actual_delivery") > F.col("expected_date")).cast("double"))
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.60


def test_projected_stockout_brute_force(spark, small_dir):
    as_of = dt.date(2026, 6, 30)
    materials = spark.read.parquet(f"{small_dir}/raw_materials.parquet")
    pos = spark.read.parquet(f"{small_dir}/purchase_orders.parquet")
    log = spark.read.parquet(f"{small_dir}/consumption_log.parquet")
    got = {r.material_id: r.days_to_stockout for r in planning.projected_stockout_date(materials, pos, log, as_of).collect()}
    use = {r.material_id: r.qty for r in planning.recent_use(log, as_of, 30).collect()}
    arrivals = {}
    for p in pos.where(F.col("status").isin("Pending", "In Transit", "Delayed") & F.col("expected_date").isNotNull()).collect():
        day = max((p.expected_date - as_of).days, 1)
        arrivals.setdefault(p.material_id, []).append((day, (p.qty_ordered or 0.0) - (p.qty_received or 0.0)))
    expected = {}
    for m in materials.collect():
        used = use.get(m.material_id)
        if m.current_stock is None or not used or used <= 0:
            continue
        expected[m.material_id] = None
        for k in range(1, 366):
            arrived = sum(q for d, q in arrivals.get(m.material_id, []) if d <= k)
            # Compare in tenths to stay exact for one-decimal quantities.
            if round((m.current_stock + arrived) * 300) < round(k * used * 10):
                expected[m.material_id] = k
                break
    assert got == expected


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    first = planning_jobs.abc_classification(spark, small_dir).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = planning_jobs.abc_classification(spark, small_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert not mismatches(rows_of(first), rows_of(second), ordered=False)
