"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1 (and odd); it has no
default.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tokenscope.schemas import LOG_BATCH


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tokenscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-tests-"))
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def make_batches(spark, batches: list[dict]):
    """A log-batch DataFrame from plain dicts (missing fields are null)."""
    rows = []
    for b in batches:
        events = b.get("logEvents")
        if events is not None:
            events = [
                (
                    e.get("id"),
                    e.get("timestamp"),
                    e["message"] if isinstance(e.get("message"), (str, type(None))) else json.dumps(e["message"]),
                )
                for e in events
            ]
        rows.append(
            (
                b.get("messageType", "DATA_MESSAGE"),
                b.get("owner", "000000000042"),
                b.get("logGroup", "/telemetry/raw"),
                b.get("logStream", "collector-a"),
                b.get("subscriptionFilters", []),
                events,
                b.get("year"),
                b.get("month"),
                b.get("day"),
            )
        )
    return spark.createDataFrame(rows, LOG_BATCH)


def one_event(message, event_id="e1", timestamp="1600000000000") -> dict:
    return {"logEvents": [{"id": event_id, "timestamp": timestamp, "message": message}], "year": 2020, "month": 1, "day": 1}
