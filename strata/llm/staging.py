"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.config import work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a new Parquet table in the shared work folder and read it back.

    Later steps then read the table instead of repeating the work, also after
    executors were lost. Every call uses a new folder.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
