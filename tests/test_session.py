"""Scratch folders and the day a job treats as today."""

from __future__ import annotations

import datetime as dt
import os

from stockroom.plans.common import AS_OF_SETTING, resolve_as_of
from stockroom.session import new_work_dir, scratch_root


def test_work_dirs_are_unique_and_under_the_scratch_root(spark):
    root = scratch_root(spark).rstrip("/")
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-")
    # Only a name is chosen; Spark creates the folder when it first writes.
    assert not os.path.exists(first.removeprefix("file:"))


def test_as_of_prefers_argument_then_setting_then_today(spark):
    before = spark.conf.get(AS_OF_SETTING)
    assert resolve_as_of(spark, "2026-01-02") == dt.date(2026, 1, 2)
    spark.conf.set(AS_OF_SETTING, "2025-12-31")
    try:
        assert resolve_as_of(spark, None) == dt.date(2025, 12, 31)
        assert resolve_as_of(spark, dt.date(2026, 3, 1)) == dt.date(2026, 3, 1)
        spark.conf.unset(AS_OF_SETTING)
        assert resolve_as_of(spark, None) == spark.sql("SELECT current_date()").first()[0]
    finally:
        spark.conf.set(AS_OF_SETTING, before)
