"""Shared fixtures: one local Spark session, the table exports, DuckDB views over them."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from snapwarden.session import SESSION_CONF, ship_package

TABLES = ("projects", "servers", "volumes", "backups", "tasks", "report_log", "remote_backups",
          "quota_sets", "users", "role_assignments", "api_log", "task_events")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="snapwarden-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("snapwarden-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints"))
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="snapwarden-out-")


def duck_for(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
