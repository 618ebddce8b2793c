"""Helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from strata.sources.sinks import write_version
from strata.sources.tables import table_path


def persist_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    inputs: Iterable[str] = (),
    partition_by: Iterable[str] = (),
) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path`` and return it read back."""
    return spark.read.parquet(write_version(df, path, inputs=inputs, partition_by=partition_by))


def input_paths(tables_dir: str, *names: str) -> list[str]:
    return [table_path(tables_dir, n) for n in names]


def load_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` shipped beside the module in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
