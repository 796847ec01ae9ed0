"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from stockroom.plans.common import AS_OF_SETTING
from stockroom.session import build_session
from tests.compare import EXTRACT_DAY


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="stockroom-tests",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "6g", AS_OF_SETTING: EXTRACT_DAY.isoformat()},
    )
    # Tests name their own checkpoint folder; a cluster names a shared one.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockroom-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture()
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="stockroom-test-")
