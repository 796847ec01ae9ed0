"""Streaming jobs: arrival order, repeats, restarts and replayed batches.

The feed and the log are laid out as folders of files arriving over time.
A job run is stopped after part of the files, resumed with the rest, and its
result must equal the batch computation over everything.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockroom.operators.status_feed import po_current_state
from stockroom.sources.schemas import CONSUMPTION_LOG, PO_STATUS_UPDATES
from stockroom.streaming import jobs
from stockroom.streaming.sinks import (
    BatchLog,
    TotalsLog,
    read_folder_stream,
    run_until_caught_up,
    start_update_stream,
)
from tests.compare import mismatches, rows_of


def _arrivals(spark, source_dir: str, name: str, folder: str, parts: int) -> list[str]:
    """Write table ``name`` as ``parts`` files (kept in file order) under ``folder``/all."""
    df = spark.read.parquet(f"{source_dir}/{name}.parquet")
    staged = f"{folder}/staged"
    df.coalesce(1).write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged).withColumn("_seq", F.monotonically_increasing_id())
    total = rows.count()
    paths = []
    for i in range(parts):
        lo, hi = i * total // parts, (i + 1) * total // parts
        path = f"{folder}/part_{i}"
        rows.where((F.col("_seq") >= lo) & (F.col("_seq") < hi)).drop("_seq").coalesce(1).write.mode(
            "overwrite"
        ).parquet(path)
        paths.append(path)
    return paths


def _drop_into(paths: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for path in paths:
        for f in Path(path).glob("*.parquet"):
            os.link(f, Path(inbox) / f"{Path(path).name}-{f.name}")


def _same(actual, expected):
    problems = mismatches(rows_of(actual.toPandas()), rows_of(expected.toPandas()), ordered=False)
    assert not problems, "\n".join(problems)


def test_po_state_survives_restart(spark, small_dir, work_dir):
    parts = _arrivals(spark, small_dir, "po_status_updates", f"{work_dir}/feed", 4)
    inbox, target = f"{work_dir}/inbox", f"{work_dir}/state"

    def feed():
        return read_folder_stream(spark, inbox, PO_STATUS_UPDATES, max_files_per_trigger=1)

    _drop_into(parts[:2], inbox)
    log = BatchLog(spark, f"{target}/changes", jobs.po_state_updates(feed()).schema, ["po_id"])
    run_until_caught_up(start_update_stream(jobs.po_state_updates(feed()), log, f"{target}/checkpoint"))
    _drop_into(parts[2:], inbox)
    # A new query object on the same checkpoint: only the new files are read.
    run_until_caught_up(start_update_stream(jobs.po_state_updates(feed()), log, f"{target}/checkpoint"))
    expected = po_current_state(spark.read.parquet(f"{small_dir}/po_status_updates.parquet"))
    _same(log.current(), expected)


@pytest.mark.parametrize("compact_every", [1, 50])
def test_replayed_batch_is_not_counted_twice(spark, small_dir, work_dir, compact_every):
    parts = _arrivals(spark, small_dir, "consumption_log", f"{work_dir}/log", 3)
    inbox, target = f"{work_dir}/inbox", f"{work_dir}/daily"
    _drop_into(parts, inbox)

    def stream():
        return jobs.daily_material_updates(
            read_folder_stream(spark, inbox, CONSUMPTION_LOG, max_files_per_trigger=1)
        )

    log = BatchLog(
        spark, f"{target}/changes", stream().schema, ["log_date", "material_id"], compact_every
    )
    run_until_caught_up(start_update_stream(stream(), log, f"{target}/checkpoint"))
    # Forget that the last batch committed: the restarted query runs it again.
    commits = sorted(Path(f"{target}/checkpoint/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    crc = commits[-1].with_name(f".{commits[-1].name}.crc")
    if crc.exists():
        crc.unlink()
    run_until_caught_up(start_update_stream(stream(), log, f"{target}/checkpoint"))
    current = log.current()
    totals = current.groupBy().agg(F.sum("entry_count").alias("n")).collect()[0].n
    assert totals == spark.read.parquet(f"{small_dir}/consumption_log.parquet").count()
    assert current.count() == current.select("log_date", "material_id").distinct().count()


def test_each_po_is_alerted_once_across_restarts(spark, work_dir):
    # Made-up events: P1 is delayed again, and earlier, in a file that arrives later.
    import datetime as dt

    day = lambda n: dt.datetime(2026, 1, n)
    files = [
        [(1, "P1", "Delayed", None, None, day(5)), (2, "P2", "Pending", None, None, day(5))],
        [(3, "P1", "Delayed", None, None, day(2)), (4, "P2", "Delayed", None, None, day(6))],
    ]
    source, target = f"{work_dir}/feed", f"{work_dir}/alerts"
    for rows in files:
        events = spark.createDataFrame(rows, PO_STATUS_UPDATES).coalesce(1)
        events.write.mode("append").parquet(f"{source}/po_status_updates.parquet")
        current = jobs.delayed_po_event_alerts(spark, source, target)
    assert {tuple(r) for r in current.collect()} == {("P1", day(2), 2), ("P2", day(6), 1)}
    raised = spark.read.parquet(f"{target}/changes_alerts").select("po_id", "first_delayed_at")
    assert sorted(map(tuple, raised.collect())) == [("P1", day(5)), ("P2", day(6))]


def test_stream_jobs_match_batch_results(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/consumption_log.parquet")
    daily = jobs.consumption_stream_daily_totals(spark, small_dir)
    expected = log.groupBy("log_date").agg(
        F.sum("qty_consumed").alias("total_qty"),
        F.count(F.lit(1)).alias("entry_count"),
        F.count_distinct("material_id").alias("material_count"),
    )
    _same(daily, expected)
    alerts = jobs.delayed_po_event_alerts(spark, small_dir)
    feed = spark.read.parquet(f"{small_dir}/po_status_updates.parquet")
    expected_alerts = (
        feed.where(F.col("status") == "Delayed")
        .groupBy("po_id")
        .agg(F.min("updated_at").alias("first_delayed_at"), F.count_distinct("update_id").alias("delayed_event_count"))
    )
    _same(alerts, expected_alerts)


@pytest.mark.parametrize("job", ["consumption_sliding_window_totals", "consumption_stream_daily_totals"])
def test_totals_add_up_over_restarts_without_state(spark, work_dir, job):
    # Made-up rows: the second file repeats a row of the first and adds to its day.
    import datetime as dt

    day = dt.date(2026, 1, 5)
    source, target = f"{work_dir}/feed", f"{work_dir}/totals"
    for rows in ([(day, "A", "x", 0.1), (day, "B", "x", None)], [(day, "A", "x", 0.1), (day, "A", None, 0.1)]):
        batch = spark.createDataFrame(rows, CONSUMPTION_LOG).coalesce(1)
        batch.write.mode("append").parquet(f"{source}/consumption_log.parquet")
        for _ in range(2):  # the second run finds nothing new
            current = getattr(jobs, job)(spark, source, target)
    if job == "consumption_stream_daily_totals":
        assert [tuple(r) for r in current.collect()] == [(day, 0.3, 4, 2)]
    else:
        starts = [day - dt.timedelta(days=n) for n in range(7)]
        expected = {("A", s, s + dt.timedelta(days=7), 0.3, 3) for s in starts}
        expected |= {("B", s, s + dt.timedelta(days=7), None, 1) for s in starts}
        found = [tuple(r) for r in current.collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert not [p for p in Path(target).rglob("state") if any(p.iterdir())]


@pytest.mark.parametrize("compact_every", [1, 50])
def test_replayed_totals_are_not_counted_twice(spark, work_dir, compact_every):
    import datetime as dt

    rows = spark.createDataFrame([(dt.date(2026, 1, 5), "A", "x", 0.1)], CONSUMPTION_LOG)
    log = TotalsLog(
        spark, f"{work_dir}/totals", jobs.daily_material_updates, rows, ["log_date", "material_id"], compact_every
    )
    for batch_id in (0, 1, 2, 2):
        log.write_batch(rows, batch_id)
    assert [(float(r.total_qty), r.entry_count) for r in log.current().collect()] == [(0.3, 3)]


def test_sliding_windows_brute_force(spark):
    # Made-up rows: two materials, a gap, a NULL quantity and a repeated row.
    import datetime as dt

    rows = [
        (dt.date(2026, 1, 1), "A", "x", 1.0),
        (dt.date(2026, 1, 1), "A", "x", 1.0),
        (dt.date(2026, 1, 5), "A", "x", None),
        (dt.date(2026, 1, 20), "A", "x", 4.0),
        (dt.date(2026, 1, 3), "B", None, 2.0),
    ]
    log = spark.createDataFrame(rows, CONSUMPTION_LOG)
    got = {
        (r.material_id, r.window_start): (r.total_qty, r.entry_count)
        for r in jobs.sliding_window_updates(log).collect()
    }
    assert all(
        r.window_end == r.window_start + dt.timedelta(days=7)
        for r in jobs.sliding_window_updates(log).collect()
    )
    expected = {}
    for day, mid, _, qty in rows:
        for back in range(7):
            start = day - dt.timedelta(days=back)
            total, count = expected.get((mid, start), (None, 0))
            if qty is not None:
                total = (total or 0.0) + qty
            expected[(mid, start)] = (total, count + 1)
    assert got == expected


def test_status_history_with_one_hot_po(spark):
    # Made-up feed: one PO holds most events (with copies and ties in time),
    # so the sorted feed splits it over several partitions.
    import datetime as dt

    from stockroom.operators.status_feed import po_status_history

    base = dt.datetime(2026, 1, 1)
    rows, uid = [], 0
    for i in range(600):
        uid += 1
        at = base + dt.timedelta(minutes=i // 2)  # pairs share updated_at
        rows.append((uid, "HOT", "Pending" if i % 3 else "Delayed", None, None, at))
        if i % 50 == 0:
            rows.append((uid, "HOT", "Pending" if i % 3 else "Delayed", None, None, at))
    for j in range(40):
        uid += 1
        rows.append((uid, f"PO{j % 7}", "In Transit", float(j), None, base + dt.timedelta(hours=j)))
    feed = spark.createDataFrame(rows, PO_STATUS_UPDATES).repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.update_id: (r.valid_to, r.is_current) for r in po_status_history(feed).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    distinct = {r[0]: r for r in rows}
    by_po = {}
    for r in distinct.values():
        by_po.setdefault(r[1], []).append(r)
    expected = {}
    for events in by_po.values():
        events.sort(key=lambda r: (r[5], r[0]))
        for a, b in zip(events, events[1:] + [None]):
            expected[a[0]] = (b[5] if b else None, b is None)
    assert got == expected


def test_stock_levels_survive_late_movements_and_a_restart(spark, small_dir, work_dir):
    location, target = f"{work_dir}/tables", f"{work_dir}/levels"
    os.makedirs(location)
    for name in ("raw_materials", "stock_history", "purchase_orders"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{location}/{name}.parquet")
    parts = {
        name: _arrivals(spark, small_dir, name, f"{work_dir}/{name}", 3) for name in ("goods_receipts", "consumption_log")
    }

    def levels(files_at_once):
        return jobs.live_stock_levels(spark, location, target, max_files_per_trigger=files_at_once)

    # The last movements arrive first; then the job stops and goes on with the rest.
    for name, own in parts.items():
        _drop_into(own[2:], f"{location}/{name}.parquet")
    levels(1).count()
    for name, own in parts.items():
        _drop_into(own[:2], f"{location}/{name}.parquet")
    resumed = levels(1).collect()
    assert sorted(resumed) == sorted(jobs.live_stock_levels(spark, small_dir).collect())
    assert any(r.is_critical for r in resumed)


def test_movements_add_up_exactly(spark):
    # Made-up movements: 0.1 and 0.2 must give 0.3.
    day = "2026-06-05"
    rows = lambda values, schema: spark.createDataFrame(values, schema)
    dated = lambda df, name: df.withColumn(name, F.to_date(name))
    receipts = dated(rows([("P1", day, 0.1), ("P1", day, 0.2), ("P?", day, 5.0), ("P1", "2026-05-31", 9.0)],
                          "po_id string, receipt_date string, qty double"), "receipt_date")
    log = dated(rows([("A", day, 0.3), ("A", day, None), ("B", day, -1.0)],
                     "material_id string, log_date string, qty_consumed double"), "log_date")
    state = jobs.movement_updates(receipts, log, "2026-05-31")
    materials = rows([("A", 1.0), ("B", None)], "material_id string, reorder_level double")
    counts = dated(rows([("A", "2026-05-31", 0.2), ("A", "2026-05-31", 0.1)],
                        "material_id string, stock_date string, stock_qty double"), "stock_date")
    orders = rows([("P1", "A")], "po_id string, material_id string")
    found = {r.material_id: tuple(r)[1:] for r in jobs.stock_levels(materials, counts, orders, state, "2026-05-31").collect()}
    assert found == {"A": (0.3, 0.3, 0.3, 0.3, True), "B": (None, 0.0, -1.0, None, None)}
