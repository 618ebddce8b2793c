"""Jobs that turn ratings and follows into short lists, and a test of the recommender.

They read ``ratings`` (``user_id, item_id, pref, rated_at``; rows without ``pref`` don't
count) and ``follows`` (``src, dst, followed_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.operators import suggest as ops
from strata.plans.common import input_paths, load_sql, persist_table
from strata.sources.tables import read_table


def follow_suggestions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return whom to follow: accounts that at least two of those an account follows follow."""
    suggestions = ops.follow_suggestions(read_table(spark, tables_dir, "follows"))
    path = work_dir(spark, "follow_suggestions", out_dir=out_dir)
    return persist_table(spark, suggestions, path, input_paths(tables_dir, "follows"))


# Queries with a DuckDB statement of their result.
EXPECTED_SQL_QUERIES = (
    "follow_suggestions",
)


def expected_sql(name: str) -> str:
    """DuckDB SQL stating the result of query ``name``."""
    return load_sql(__name__, name)
