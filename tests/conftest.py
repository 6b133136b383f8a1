"""Shared fixtures: a local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tallyline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "tallyline-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyline-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def lines_df(spark, lines: list[str], start: int = 0, step: int = 10):
    """A line table built from literal lines: line_id rises in file order."""
    rows = [(start + i * step, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, line string")
