"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is filed under one of its
leaves. A query walks the tree best bin first: a priority queue holds the
branches not yet taken, and the most similar one is opened next. How many
leaves are visited is calibrated: queries from the table are compared with all
vectors, and visits widen until enough of their true neighbours are reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import stage
from strata.sources import read_table

# Bounds of what the tree is fitted on and calibrated with; all vectors are indexed.
SAMPLE_VECTORS = 20_000
CALIBRATION_QUERIES = 100
TARGET_RECALL = 0.97
BRANCHES = 8
LEAF_SAMPLE = 64
# Leaves with more vectors are searched in parts of about this size, each by its own group of rows.
PART_VECTORS = 5_000


@dataclass
class Node:
    """A branch point of the tree (``children`` and their ``centres``) or, without children, a leaf."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, float)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def fit_tree(vectors: np.ndarray, branches: int = BRANCHES, leaf_size: int = LEAF_SAMPLE, seed: int = 0) -> tuple[Node, int]:
    """A k-means tree over unit vectors and its number of leaves. No vectors give a single leaf."""
    random, leaves = np.random.default_rng(seed), iter(range(len(vectors) + 1))

    def grow(rows: np.ndarray) -> Node:
        if len(rows) <= leaf_size:
            return Node(next(leaves))
        centres = rows[random.choice(len(rows), branches, replace=False)]
        for _ in range(8):
            nearest = (rows @ centres.T).argmax(1)
            sums = np.array([rows[nearest == i].sum(0) for i in range(branches)])
            norms = np.sqrt((sums * sums).sum(1, keepdims=True))
            centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
        nearest = (rows @ centres.T).argmax(1)
        used = np.unique(nearest)
        if len(used) < 2:  # equal vectors can't be told apart further
            return Node(next(leaves))
        return Node(-1, centres[used], [grow(rows[nearest == i]) for i in used])

    root = grow(vectors)
    return root, next(leaves)


def leaf_order(root: Node, query: np.ndarray, visits: int, held: dict[int, int] | None = None, least: int = 0) -> list[int]:
    """The first ``visits`` leaves for a unit vector, best bin first; more until they hold ``least`` vectors by ``held``."""
    queue, count, found = [(0.0, 0, root)], 1, []
    while queue and (len(found) < visits or least > 0):
        node = heapq.heappop(queue)[2]
        while node.children:
            near = node.centres @ query
            best = int(near.argmax())
            for i, child in enumerate(node.children):
                if i != best:
                    heapq.heappush(queue, (-float(near[i]), count, child))
                    count += 1
            node = node.children[best]
        found.append(node.leaf)
        least -= held.get(node.leaf, 0) if held else 0
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` as doubles, without vectors that are null, empty, zero or hold null or non-finite parts."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select("vec_id", x.alias("embedding")).where(finite & F.exists(x, lambda v: v != 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.tolist())


def _nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """The ``k`` best rows of each query in double precision, ties to the smaller id, never the query's own row."""
    units, lengths = _unit(rows), np.sqrt((rows * rows).sum(1))
    for i, similar in enumerate(_unit(queries) @ units.T):
        other = ids != query_ids[i]
        if not other.any():
            continue
        similar = np.where(other, similar, -np.inf)
        least = np.partition(similar, -min(k, other.sum()))[-min(k, other.sum())]
        near = np.flatnonzero(similar >= least - 1e-9)  # every row that may belong to them; then exactly
        exact = (rows[near] * queries[i]).sum(1) / (lengths[near] * np.sqrt((queries[i] * queries[i]).sum()))
        for j in np.lexsort((ids[near], -exact))[:k]:
            yield int(query_ids[i]), int(ids[near[j]]), float(exact[j])


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


_FOUND = "query_id long, vec_id long, score double"


def brute_force(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """Exact neighbours of a bounded set of queries (``vec_id, embedding``) among all ``vectors``."""
    wanted, wanted_ids = _matrix(queries["embedding"]), queries["vec_id"].to_numpy()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                near = _nearest(wanted, wanted_ids, _matrix(rows["embedding"]), rows["vec_id"].to_numpy(), k)
                yield pd.DataFrame(near, columns=["query_id", "vec_id", "score"])

    return _top(vectors.mapInPandas(search, _FOUND), k)


def search(vectors: DataFrame, is_query, k: int = 5, recall: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` nearest found for each row that ``is_query`` selects, among all other rows.

    Returns ``query_id, rank, vec_id, score``, the cosine in double precision.
    Vectors that :func:`usable` leaves out take no part, nor do those of another
    length than most (of equally frequent lengths, the greatest). A query has
    fewer than ``k`` rows only if there are fewer candidates. ``vec_id`` is
    expected to be unique.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, total = vectors.where(F.size("embedding") == usual["length"]), usual["n"]
    draw = F.pmod(F.xxhash64("vec_id", F.lit("tree")), F.lit(1 << 30))
    sample = vectors.where(draw <= int(min(1.0, SAMPLE_VECTORS / total) * (1 << 30))).limit(2 * SAMPLE_VECTORS).toPandas()
    points = _unit(_matrix(sample["embedding"])) if len(sample) else np.zeros((0, 1))
    tree, leaves = fit_tree(points)
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf_of(rows: pd.Series) -> pd.Series:
        return pd.Series([leaf_order(shared.value, v, 1)[0] for v in _unit(_matrix(rows))] if len(rows) else [], dtype="int32")

    filed = stage(vectors.withColumn("leaf", leaf_of("embedding")), "filed-vectors")
    visits = leaves
    if len(sample):
        probes = sample.sort_values("vec_id").sample(min(len(sample), CALIBRATION_QUERIES), random_state=0)
        true = brute_force(vectors, probes, k).join(filed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
        orders = {int(i): {leaf: n for n, leaf in enumerate(leaf_order(tree, v, leaves), 1)} for i, v in zip(probes["vec_id"], _unit(_matrix(probes["embedding"])))}
        reached = sorted(orders[r["query_id"]][r["leaf"]] for r in true)
        if reached:
            visits = reached[min(len(reached) - 1, int(np.ceil(recall * len(reached))) - 1)]

    # Leaves are no more than the vectors of the sample. A query's own vector may be among those held.
    held = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}

    @F.pandas_udf("array<int>")
    def leaves_of(rows: pd.Series) -> pd.Series:
        return pd.Series([leaf_order(shared.value, v, visits, held, k + 1) for v in _unit(_matrix(rows))] if len(rows) else [], dtype=object)

    # A leaf's vectors are dealt to parts of bounded size; a query visits all parts of its leaves.
    parts = filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts"))
    rows = filed.join(parts, "leaf").select(
        "leaf", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"), "vec_id", "embedding"
    )
    queries = (
        filed.where(is_query)
        .select(
            F.col("vec_id").alias("query_id"),
            F.col("embedding").alias("query"),
            F.explode(leaves_of("embedding")).alias("leaf"),
        )
        .join(parts, "leaf")
        .select(
            F.col("leaf").alias("of_leaf"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("of_part"), "query_id", "query"
        )
    )

    def look(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        near = []
        if len(wanted) and len(held):
            near = _nearest(_matrix(wanted["query"]), wanted["query_id"].to_numpy(), _matrix(held["embedding"]), held["vec_id"].to_numpy(), k)
        return pd.DataFrame(near, columns=["query_id", "vec_id", "score"])

    found = queries.groupBy("of_leaf", "of_part").cogroup(rows.groupBy("leaf", "part")).applyInPandas(look, _FOUND)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors found for every row of ``embeddings`` whose ``vec_id`` is divisible by 50."""
    return search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
