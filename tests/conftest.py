"""Shared fixtures: a local Spark session, table folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

TABLES = (
    "access_log",
    "text_corpus",
    "ratings",
    "follows",
    "start_ranks",
    "matrix_entries",
    "matrix_rows",
    "ledger_files",
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = SparkSession.builder
    if not SparkConf().get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", scratch)
    session = (
        builder.master("local[4]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "rdd"))
    yield session
    session.stop()


@pytest.fixture
def out_dir():
    """A fresh output folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places):
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), places)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df, places=6):
    cols = df.columns
    return Counter(tuple(_norm(r[c], places) for c in cols) for r in df.collect())


def rows_of_duck(con, sql, columns, places=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], places) for i in idx) for row in rel.fetchall())


def assert_same_rows(df, con, sql, places=6):
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, df.columns, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
