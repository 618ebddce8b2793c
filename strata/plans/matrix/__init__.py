"""Matrix-product jobs over ``matrix_rows`` (dense) and ``matrix_entries`` (sparse).

Both tables hold two matrices told apart by ``matrix`` ('A' or 'B'); the
product is A × B, where B's row index is the inner index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import work_dir
from strata.operators import matrix as ops
from strata.plans.common import input_paths, load_sql, persist_table
from strata.sources.tables import read_table
from strata.sources.text import read_dense_matrix_text, read_tagged_integers


def _dense(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, "matrix_rows").where(F.col("matrix") == name).select("i", "cells")


def _sparse(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, "matrix_entries").where(F.col("matrix") == name).select("i", "j", "v")


def dense_matmul(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the shapes, then write and return A × B in coordinate form."""
    product = ops.dense_matmul(_dense(spark, tables_dir, "A"), _dense(spark, tables_dir, "B"))
    path = work_dir(spark, "dense_matmul", out_dir=out_dir)
    return persist_table(spark, product, path, inputs=input_paths(tables_dir, "matrix_rows"))


def sparse_matmul(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the sparse product: cells reached by some inner index."""
    product = ops.sparse_matmul(_sparse(spark, tables_dir, "A"), _sparse(spark, tables_dir, "B"))
    path = work_dir(spark, "sparse_matmul", out_dir=out_dir)
    return persist_table(spark, product, path, inputs=input_paths(tables_dir, "matrix_entries"))


def sparse_matmul_all_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse product over every cell of A's rows × B's columns, zeros included."""
    return ops.sparse_matmul_all_cells(_sparse(spark, tables_dir, "A"), _sparse(spark, tables_dir, "B"))


def dense_matrix_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a dense matrix from text whose 1-based line number is the row index."""
    return read_dense_matrix_text(spark, path)


def load_matrix_files(spark: SparkSession, folders: str | Sequence[str], out_dir: str | None = None) -> DataFrame:
    """Load text files with lines ``i,j,v`` into one table of matrix entries, and return it.

    Every folder holds one matrix and gives it its name. A line that is short or not numeric fails the load.
    """
    folders = [folders] if isinstance(folders, str) else list(folders)
    entries = read_tagged_integers(spark, folders, "matrix", ["i", "j", "v"])
    return persist_table(spark, entries, work_dir(spark, "load_matrix_files", out_dir=out_dir), inputs=folders)


# Queries with a DuckDB statement of their result.
EXPECTED_SQL_QUERIES = ("dense_matmul", "sparse_matmul", "sparse_matmul_all_cells")


def expected_sql(name: str) -> str:
    """DuckDB SQL stating the result of query ``name``."""
    return load_sql(__name__, "matrices") + "\n" + load_sql(__name__, name)
