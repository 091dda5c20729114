"""Shared fixtures: one local Spark session, the data folders and DuckDB views."""

from __future__ import annotations

import os

import duckdb
import pytest

from cairn.session import build_session
from cairn.sources.tables import INPUT_TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="cairn-tests", shuffle_partitions=8, driver_memory="8g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con
