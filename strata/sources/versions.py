"""Versioned output folders.

A job never deletes earlier output. Each write goes to a fresh folder
``<path>/.version=<utc time>-<random id>``; the newest version whose write
completed (it holds Spark's ``_SUCCESS`` marker) is the current content of
``<path>``. A rerun therefore replaces a job's output for every reader
without removing anything, and an interrupted write never hides the last
good version. Spark skips names with a leading dot, so reading ``<path>`` itself finds no
table instead of all versions at once. Old versions are left for the operator's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = ".version="


def new_version_path(path: str) -> str:
    """A fresh, never used version folder below ``path``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Completed version folders below ``path``, oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(status.getPath().toString())
    return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest completed version folder below ``path``, if any."""
    versions = complete_versions(spark, path)
    return versions[-1] if versions else None


def current_path(spark: SparkSession, path: str) -> str:
    """The folder holding the current content of ``path`` (its newest version, or ``path`` itself)."""
    return latest_version(spark, path) or path


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the Parquet table at ``path``."""
    return spark.read.parquet(current_path(spark, path))
