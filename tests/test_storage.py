"""Loading, seeding, JSON export and incremental ingest."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockroom.plans import storage
from stockroom.sources.schemas import CONSUMPTION_LOG
from stockroom.sources.tables import SchemaMismatchError, create_namespace, replace_table
from stockroom.streaming.ingest import ConsumptionIngest, consumption_incremental_ingest
from tests.compare import mismatches, rows_of


def test_load_twice_replaces(spark, small_dir, work_dir):
    first = {r.table_name: r.row_count for r in storage.load_inventory_tables(
        spark, small_dir, "load_test", f"{work_dir}/db").collect()}
    second = {r.table_name: r.row_count for r in storage.load_inventory_tables(
        spark, small_dir, "load_test", f"{work_dir}/db").collect()}
    expected = {
        name: spark.read.parquet(f"{small_dir}/{name}.parquet").count()
        for name in ("raw_materials", "suppliers", "purchase_orders", "consumption_log")
    }
    assert first == second == expected
    stored = spark.table("load_test.consumption_log")
    original = spark.read.parquet(f"{small_dir}/consumption_log.parquet")
    assert stored.exceptAll(original).count() == 0 and original.exceptAll(stored).count() == 0


def test_load_rejects_file_with_other_types(spark, small_dir, work_dir):
    src = f"{work_dir}/src"
    os.makedirs(src)
    for name in ("raw_materials", "suppliers", "purchase_orders"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{src}/{name}.parquet")
    # A deliberately wrong file made up for the test: quantities stored as text.
    bad = spark.read.parquet(f"{small_dir}/consumption_log.parquet").withColumn(
        "qty_consumed", F.col("qty_consumed").cast("string")
    )
    bad.coalesce(1).write.parquet(f"{src}/consumption_log.parquet")
    with pytest.raises(SchemaMismatchError):
        storage.load_inventory_tables(spark, src, "load_bad", f"{work_dir}/bad_db")
    assert not spark.catalog.databaseExists("load_bad")


def test_load_rejects_one_wrong_file_among_several(spark, small_dir, work_dir):
    src = f"{work_dir}/src"
    os.makedirs(src)
    for name in ("raw_materials", "suppliers", "purchase_orders"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{src}/{name}.parquet")
    # Deliberately wrong, made up for the test: the second file lacks a column.
    log = spark.read.parquet(f"{small_dir}/consumption_log.parquet").limit(10).coalesce(1)
    log.write.parquet(f"{src}/consumption_log.parquet")
    log.drop("qty_consumed").write.mode("append").parquet(f"{src}/consumption_log.parquet")
    with pytest.raises(SchemaMismatchError):
        storage.load_inventory_tables(spark, src, "load_mixed", f"{work_dir}/mixed_db")
    assert not spark.catalog.databaseExists("load_mixed")


def test_stopped_replacement_leaves_the_old_table(spark, work_dir):
    create_namespace(spark, "replaced", f"{work_dir}/replaced_db")
    replace_table(spark.range(5), "replaced", "numbers")
    # The write fails in the middle, as on a lost cluster.
    broken = spark.range(1000).repartition(4).select(
        F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, "replaced", "numbers")
    assert sorted(r.id for r in spark.table("replaced.numbers").collect()) == [0, 1, 2, 3, 4]
    replace_table(spark.range(2), "replaced", "numbers")
    assert spark.table("replaced.numbers").count() == 2
    replace_table(spark.range(3).withColumnRenamed("id", "other"), "replaced", "numbers")
    assert spark.table("replaced.numbers").columns == ["other"]


def test_seed_demo_dataset_is_repeatable(spark, work_dir):
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in storage.seed_demo_dataset(
            spark, "demo_test", f"{work_dir}/demo").collect()}
        assert counts == {"raw_materials": 6, "suppliers": 4, "purchase_orders": 5, "consumption_log": 8}


def test_export_json_keeps_nulls_and_dates(spark, small_dir, work_dir):
    target = f"{work_dir}/json"
    first_count = storage.export_pending_orders_json(spark, small_dir, target).count()
    again = storage.export_pending_orders_json(spark, small_dir, target)
    assert first_count == again.count() > 0
    lines = [line for f in Path(target).glob("part-*.json") for line in f.read_text().splitlines()]
    assert len(lines) == again.count()
    records = [json.loads(line) for line in lines]
    keys = set(again.columns)
    assert all(set(r) == keys for r in records)
    assert any(r["expected_date"] is None for r in records) or all(
        isinstance(r["expected_date"], str) for r in records
    )
    for r in records:
        if r["order_date"] is not None:
            dt.date.fromisoformat(r["order_date"])
        assert isinstance(r["qty_ordered"], (int, float)) or r["qty_ordered"] is None


def _write_part(df, folder: str, name: str) -> None:
    out = f"{folder}/{name}.tmp"
    df.coalesce(1).write.parquet(out)
    for f in Path(out).glob("part-*.parquet"):
        os.rename(f, f"{folder}/{name}.parquet")


def test_ingest_exactly_once_with_restart_and_rejects(spark, small_dir, work_dir):
    log = spark.read.parquet(f"{small_dir}/consumption_log.parquet")
    inbox, staging = f"{work_dir}/inbox", f"{work_dir}/staging"
    os.makedirs(inbox)
    os.makedirs(staging)
    pieces = log.randomSplit([1.0, 1.0, 1.0], seed=7)
    # A repeated file content: rows appear twice in the table, as delivered.
    for i, piece in enumerate([pieces[0], pieces[1], pieces[0]]):
        _write_part(piece, staging, f"good_{i}")
    # A deliberately wrong file made up for the test: dates stored as text.
    _write_part(log.limit(5).withColumn("log_date", F.col("log_date").cast("string")), staging, "bad")
    for name in ("good_0", "bad"):
        os.rename(f"{staging}/{name}.parquet", f"{inbox}/{name}.parquet")
    target = f"{work_dir}/table"
    consumption_incremental_ingest(spark, inbox, target, max_files_per_trigger=1)
    # More files arrive; the same target resumes and takes only those.
    for name in ("good_1", "good_2"):
        os.rename(f"{staging}/{name}.parquet", f"{inbox}/{name}.parquet")
    table = consumption_incremental_ingest(spark, inbox, target, max_files_per_trigger=1)
    expected = pieces[0].unionAll(pieces[1]).unionAll(pieces[0])
    problems = mismatches(rows_of(table.toPandas()), rows_of(expected.toPandas()), ordered=False)
    assert not problems, "\n".join(problems)
    rejects = ConsumptionIngest(spark, f"{target}/table", f"{target}/rejects").rejects().collect()
    assert [Path(r.path).name for r in rejects] == ["bad.parquet"]
    assert table.schema == CONSUMPTION_LOG


def test_validation_splits_the_log_once_into_clean_and_quarantine(spark, small_dir, work_dir):
    from stockroom.plans import consumption as jobs

    target = f"{work_dir}/validated"
    quarantine = jobs.consumption_ingest_validation(spark, small_dir, "2026-06-30", target)
    clean = jobs.read_clean_consumption(spark, target)
    log = spark.read.parquet(f"{small_dir}/consumption_log.parquet")
    together = clean.unionByName(quarantine.drop("reason"))
    assert together.exceptAll(log).count() == 0 and log.exceptAll(together).count() == 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert clean.columns == ["log_date", "material_id", "department", "qty_consumed"]
