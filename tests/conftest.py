"""Shared fixtures: one local Spark session, DuckDB over the test tables, comparison helpers."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("alert_log", "stored_alerts", "feed_responses", "tsv_lines", "cache_writes", "search_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadwatch-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("roadwatch-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    yield con
    con.close()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(round(v, 9))
    if hasattr(v, "asDict"):
        return str({k: _norm(x) for k, x in v.asDict().items()})
    if isinstance(v, (list, tuple)):
        return str([_norm(x) for x in v])
    if isinstance(v, dict):
        return str({k: _norm(x) for k, x in v.items()})
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return str(v)


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in records)


def assert_same_as_sql(df, duck, sql: str) -> None:
    """The DataFrame holds exactly the rows (as a multiset) and columns the SQL returns."""
    res = duck.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    assert rows_of(df.collect()) == rows_of(res.fetchall())
