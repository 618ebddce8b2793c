"""Integer matrix products in coordinate and row form.

Dense matrices are rows ``(i, cells)``; sparse ones are triples ``(i, j, v)``.
Products are exact 64-bit sums (ANSI arithmetic raises on overflow rather
than wrapping).

Every product joins on the inner index and sums per cell, which Spark
pre-aggregates in each task. Spark chooses the join from the measured bytes:
a small right-hand matrix is broadcast, a large one is shuffled. Null cells
count as nothing in a sum; a sum of null cells alone is null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

@dataclass(frozen=True)
class DenseShape:
    rows: int
    min_i: int
    max_i: int
    distinct_i: int
    min_width: int
    max_width: int

    def check_inner(self) -> int:
        """Raise unless the rows are exactly 1..K with one common width; return K."""
        ok = (
            self.rows == self.distinct_i == self.max_i
            and self.min_i == 1
            and self.min_width == self.max_width > 0
        )
        if not ok:
            raise ValueError(f"right-hand matrix must have rows 1..K of one width above 0, got {self}")
        return self.rows


def dense_shape(m: DataFrame) -> DenseShape:
    """Row count, index range and widths of a dense matrix (one small aggregate)."""
    row = m.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("i").alias("min_i"),
        F.max("i").alias("max_i"),
        F.count_distinct("i").alias("distinct_i"),
        F.min(F.size("cells")).alias("min_width"),
        F.max(F.size("cells")).alias("max_width"),
    ).collect()[0]
    return DenseShape(*(int(x) if x is not None else 0 for x in row))


def dense_to_coo(m: DataFrame) -> DataFrame:
    """``(i, j, v)`` triples of a dense matrix, zero cells included (j is 1-based)."""
    return m.select("i", F.posexplode("cells").alias("pos", "v")).select(
        "i", (F.col("pos") + 1).alias("j"), "v"
    )


def dense_matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """``(i, j, v)`` for every A row i and B column j: ``Σ_k A[i,k]·B[k,j]``.

    B's rows must be 1..K of one width n above 0, and every A row must hold K cells;
    any other shape raises an error instead of giving a result.
    """
    k = dense_shape(b).check_inner()
    width_error = F.raise_error(F.lit(f"left-hand matrix rows must hold {k} cells"))
    checked = a.select("i", F.when(F.size("cells") == k, F.col("cells")).otherwise(width_error).alias("cells"))
    left = dense_to_coo(checked).withColumnRenamed("j", "k").withColumnRenamed("v", "a")
    # B joins as whole rows, so that a shuffle of it moves no indexes of cells.
    rows = left.join(b.select(F.col("i").alias("k"), "cells"), "k")
    cells = rows.select("i", "a", F.posexplode("cells").alias("pos", "b"))
    return cells.groupBy("i", (F.col("pos") + 1).cast("bigint").alias("j")).agg(_sum_of_products())


def _sum_of_products() -> Column:
    return F.sum(F.col("a").cast("bigint") * F.col("b").cast("bigint")).alias("v")


def coo_product(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(i, j, v)`` from ``left (i, k, a)`` and ``right (k, j, b)`` joined on k."""
    return left.join(right, "k").groupBy("i", "j").agg(_sum_of_products())


def summed_entries(m: DataFrame) -> DataFrame:
    """Sparse entries with repeated coordinates summed; zero entries are kept."""
    return m.groupBy("i", "j").agg(F.sum(F.col("v").cast("bigint")).alias("v"))


def sparse_matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """``(i, j, v)`` for every cell reached by some inner index k, zero sums included."""
    left = summed_entries(a).select("i", F.col("j").alias("k"), F.col("v").alias("a"))
    right = summed_entries(b).select(F.col("i").alias("k"), "j", F.col("v").alias("b"))
    return coo_product(left, right)


def sparse_matmul_all_cells(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every cell of A's rows × columns 1..n (n = B's largest column), zeros included."""
    n = b.agg(F.max("j")).scalar()
    grid = a.select("i").distinct().select("i", F.explode(F.sequence(F.lit(1).cast("bigint"), n)).alias("j"))
    product = sparse_matmul(a, b)
    return grid.join(product, ["i", "j"], "left").select("i", "j", F.coalesce("v", F.lit(0).cast("bigint")).alias("v"))
