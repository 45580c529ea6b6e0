"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from razao import build_session, checkpoint_dir

LINE_SCHEMA = ("file_name string, modified_time timestamp, line_no bigint, "
               "row_time timestamp, value string")
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="razao-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session, tempfile.mkdtemp(prefix="razao-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def make_lines(spark, files: dict[str, list[str]], version_seconds: int = 0,
               start_row_time: dt.datetime = T0):
    """Ledger line rows: each file's values in order, one version per file."""
    rows = []
    for name, values in files.items():
        for i, value in enumerate(values):
            rows.append((name, T0 + dt.timedelta(seconds=version_seconds), i + 1,
                         start_row_time + dt.timedelta(seconds=i), value))
    return spark.createDataFrame(rows, LINE_SCHEMA)
