"""Parquet tables the jobs start from."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table lazily; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
