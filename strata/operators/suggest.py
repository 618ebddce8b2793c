"""Short lists made from the recommender's scores and from the follow graph.

Scores and co-occurrence counts are those of :mod:`strata.operators.recommend`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import first_of_each, multiplying_join
from strata.operators.products import block_scores

LIST_LENGTH = 10


def unrated_scores(items: DataFrame, cooc: DataFrame, best: int | None = None, reached: DataFrame | None = None) -> DataFrame:
    """``user_id, item_id, score`` of the items that a user hasn't rated.

    Where only high scores are needed, ``best`` or ``reached`` leave out others before they are
    written or shuffled: see :func:`strata.operators.products.block_scores`.
    """
    return block_scores(items, cooc, "p", unrated=True, best=best, reached=reached)


def top_recommendations(unrated: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """``user_id, rnk, item_id, score``: each user's ``n`` best-scored items, of equals the smaller ids."""
    best = first_of_each(unrated, "user_id", [F.desc("score"), F.asc("item_id")], n)
    return best.select("user_id", "rnk", "item_id", "score")


def latest_items(rated: DataFrame) -> DataFrame:
    """``user_id, held_item``: the item each user rated last (of equals the smallest id), for users of two items or more."""
    last = F.max(F.struct("rated_at", (-F.col("item_id")).alias("item")))
    users = rated.groupBy("user_id").agg(last.alias("last"), (F.min("item_id") < F.max("item_id")).alias("several"))
    return users.where("several").select("user_id", (-F.col("last.item")).alias("held_item"))


def without_held_items(rated: DataFrame, held: DataFrame) -> DataFrame:
    """``rated`` without the rows of each user's held item."""
    kept = F.col("held_item").isNull() | (F.col("item_id") != F.col("held_item"))
    return rated.join(held, "user_id", "left").where(kept).drop("held_item")


def held_item_scores(items: DataFrame, cooc: DataFrame, held: DataFrame) -> DataFrame:
    """``user_id, item_id, score`` of each user's held item, where it has a score."""
    asked = items.join(held, "user_id").select("user_id", "p", F.col("item_id").alias("item_a"), F.col("held_item").alias("item_b"))
    return asked.join(cooc, ["item_a", "item_b"]).groupBy("user_id", F.col("item_b").alias("item_id")).agg(F.sum(F.col("p") * F.col("n")).alias("score"))


def held_item_positions(reached: DataFrame, held: DataFrame, hit: int = LIST_LENGTH) -> DataFrame:
    """``user_id, held_item, position, hit``: the place of each held item among the user's unrated items.

    ``reached`` has the unrated items up to the held one, so that places are found by counting. Items without a score have no place.
    """
    placed = reached.groupBy("user_id").agg(F.count(F.lit(1)).alias("position"))
    return held.join(placed, "user_id", "left").select(
        "user_id", "held_item", "position", F.coalesce(F.col("position") <= hit, F.lit(False)).alias("hit")
    )


def similar_items(items: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """``item_id, rnk, similar_id, similarity``: the ``n`` items that share most of their users with each item.

    ``items`` has one row per ``user_id, item_id``. Similarity is the number of common users out of all users of either item.
    """
    a, b = items.select("user_id", "item_id"), items.select("user_id", F.col("item_id").alias("similar_id"))
    both = multiplying_join(a, b, "user_id", by="item_id").where("item_id <> similar_id")
    shared = both.groupBy("item_id", "similar_id").agg(F.count(F.lit(1)).alias("shared"))
    users = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("users"))
    others = users.select(F.col("item_id").alias("similar_id"), F.col("users").alias("others"))
    similarity = F.col("shared") / (F.col("users") + F.col("others") - F.col("shared"))
    scored = shared.join(users, "item_id").join(others, "similar_id").select("item_id", "similar_id", similarity.alias("similarity"))
    best = first_of_each(scored, "item_id", [F.desc("similarity"), F.asc("similar_id")], n)
    return best.select("item_id", "rnk", "similar_id", "similarity")


def follow_suggestions(follows: DataFrame, least: int = 2) -> DataFrame:
    """``account_id, suggested_id, via``: accounts that ``least`` or more of those an account follows follow.

    ``follows`` has ``src, dst``; repeated follows count once, self-follows not at all. The
    followers of a popular account are spread over many tasks. Accounts that are followed already are marked in the
    aggregate that counts the ways.
    """
    links = follows.where("src <> dst").select("src", "dst").distinct()
    to, on = links.select(F.col("src").alias("account_id"), F.col("dst").alias("via_id")), links.select(F.col("src").alias("via_id"), F.col("dst").alias("suggested_id"))
    ways = multiplying_join(to, on, "via_id", by="account_id").where("account_id <> suggested_id")
    marked = ways.select("account_id", "suggested_id", F.lit(1).alias("way")).union(links.select("src", "dst", F.lit(None).cast("int")))
    counted = marked.groupBy("account_id", "suggested_id").agg(F.count("way").alias("via"), F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("via") >= least) & (F.col("via") == F.col("rows"))).drop("rows")
