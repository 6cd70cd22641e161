"""Shared fixtures: one local Spark session, the test tables and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from fleetlens.session import build_session

TABLES = ["agent_events", "antibody_instances", "antibody_instance_groups", "antibodies",
          "pathnames", "filenames", "hostmain", "host_groups", "custom_rules", "event_subtypes",
          "shepherd_configs", "task_executions", "antibody_instances_deleted", "event_dependents",
          "performance_series", "code_labels"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", app="fleetlens-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": work,
        "spark.fleetlens.asOf": "2024-01-31 00:00:00",
    })
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(work)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
