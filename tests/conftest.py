"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The session runs in a zone with daylight saving (New York) on purpose: every
analysis must give the same wall-clock results whatever the session zone.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripscope-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tripscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def _duck_over(folder: str):
    con = duckdb.connect()
    for table in ("trips", "trip_lines", "count_lines", "events"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = _duck_over(sf_dir)
    yield con
    con.close()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_set(request):
    """A table folder and DuckDB views over it: the regular tables and the
    small copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), request.param)
    con = _duck_over(folder)
    yield folder, con
    con.close()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tripscope-run-")


@pytest.fixture
def executed_plans(monkeypatch):
    """Plans of all tables that are checkpointed during the test, as they were executed."""
    from tripscope.operators import components, density, lineage
    from tripscope.plans import spatial

    plans = []

    def cut_lineage(df):
        cut = lineage.cut_lineage(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut

    for module in (components, density, spatial):
        monkeypatch.setattr(module, "cut_lineage", cut_lineage)
    return plans


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(df, duck_con, sql: str):
    got = rows_of(df.collect())
    expected = rows_of(duck_con.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
