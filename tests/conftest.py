"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from mallmetrics.schemas import TABLES
from mallmetrics.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="mallmetrics-test-")
    session = build_session("mallmetrics-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g",
                                   "spark.sql.autoBroadcastJoinThreshold": "10MB"})
    yield session
    session.stop()


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con
