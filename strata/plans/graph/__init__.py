"""Rank jobs over the ``follows`` graph and the ``start_ranks`` vector.

The iterative job keeps its state in written tables below its output folder:

* ``weights`` – the link weights, written once;
* ``nodes`` – every node id, written once;
* ``ranks/step=<k>`` – the ranks after step k (step 0 is the start vector);
* ``params`` – damping, rounding and node count of the run;
* ``result`` – the normalised ranks.

The first four live in ``runs/v<layout>-<digest>``, where the digest names
the input files (paths, sizes and modification times), so a rerun over
unchanged input resumes and a run over changed input, or with another table
layout, starts from step 0.

Every step reads the previous step's table, so the lineage never grows, a
lost executor only recomputes one step, and a stopped run resumes from the
last step whose write completed, with the same result as an uninterrupted run.
Each table is written as a new version folder; an interrupted write leaves
an incomplete version that is never read, and nothing is deleted.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.functions.numbers import fixed_decimals
from strata.plans.common import input_paths, load_sql, persist_table
from strata.sources.files import input_fingerprint
from strata.sources.sinks import read_text_lines, write_text_version, write_version
from strata.sources.versions import latest_version
from strata.sources.tables import read_table

ITERATIONS = 10

# Version of the step-table layout; runs written with another layout are
# never resumed.
STEP_LAYOUT = 2
INPUTS = ("follows", "start_ranks")


def _follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "follows").select("src", "dst")


def _start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "start_ranks").select(F.col("node_id").alias("id"), "rank")


def _write_once(spark: SparkSession, df: DataFrame, path: str, inputs: list[str]) -> DataFrame:
    """The completed table at ``path``, writing it first if no version has completed."""
    done = latest_version(spark, path)
    return spark.read.parquet(done or write_version(df, path, inputs=inputs))


# Queries with a DuckDB statement of their result.
EXPECTED_SQL_QUERIES = (
)


def expected_sql(name: str) -> str:
    """DuckDB SQL stating the result of query ``name``."""
    return load_sql(__name__, name)
