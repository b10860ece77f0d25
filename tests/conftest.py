"""Shared fixtures: one local Spark session, the test tables, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from chatlake.session import build_session

TABLES = ["event_feed", "topic_log", "schema_subjects", "channels", "live_streams", "landed_chat"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chatlake-test-")
    session = build_session(
        "chatlake-tests", master="local[*]",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false",
           "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every input table as a view, clock in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
