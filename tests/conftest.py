"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from enrichkit.plans.schema import ROLES


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="enrichkit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("enrichkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="enrichkit-run-")


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str, extra: tuple[str, ...] = ()) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    for role in (*ROLES, *extra):
        path = os.path.join(folder, f"{role}.parquet")
        con.execute(f"CREATE VIEW {role} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    got, want = spark_rows(df), duck_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
