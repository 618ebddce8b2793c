"""Comparison of the members of large groups in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows on either side of a comparison in one task.
BLOCK_ROWS = 1_000
SMALL_GROUP = 200


def compare_in_blocks(
    queries: DataFrame, members: DataFrame, texts: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Rows that ``compare`` returns for the queries and the members of every group.

    ``queries`` and ``members`` are distinct pairs ``p, g`` of a row and its group;
    ``texts`` has the columns that ``compare`` needs for each ``p``. Within a group every
    block of queries meets every block of members, each time in one call.
    """
    # Small groups are put together, so that a call has enough to do; what is similar across them is found as well.
    bins = 1 + members.count() // SMALL_GROUP
    sizes = members.groupBy("g").agg(F.count(F.lit(1)).alias("size"))
    put = F.when(F.col("size") < SMALL_GROUP, F.pmod(F.xxhash64("g"), F.lit(bins))).otherwise(F.xxhash64("g"))
    put = sizes.select("g", put.alias("call"))
    queries, members = (rows.join(put, "g").select("p", F.col("call").alias("g")).distinct() for rows in (queries, members))

    blocks = lambda rows, name: rows.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    counts = blocks(queries, "asking").join(blocks(members, "holding"), "g")
    own = lambda name: F.pmod(F.xxhash64("p"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    asking = queries.join(counts, "g").select("p", "g", own("asking").alias("i"), every("holding").alias("j"))
    holding = members.join(counts, "g").select("p", "g", every("asking").alias("i"), own("holding").alias("j"))
    # New names for the columns keep the two sides apart.
    columns = [F.col(c).alias(c) for c in ("g", "i", "j", *texts.drop("p").columns)]
    # Few bytes can be much to compare, so the calls are spread over a fixed number of tasks.
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["g", "i", "j"]
    sides = [rows.join(texts, "p").select(columns).repartition(tasks, *keys).groupBy(keys) for rows in (asking, holding)]
    return sides[0].cogroup(sides[1]).applyInPandas(compare, schema)
