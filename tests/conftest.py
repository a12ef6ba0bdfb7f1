"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from tidemark.session import build_session

# Python-side datetimes from collect() follow the process clock; keep it on UTC.
os.environ["TZ"] = "UTC"
time.tzset()



def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("tidemark-tests", master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return str(data_root() / "sf0.01")
