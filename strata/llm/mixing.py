"""Mixing sources to target weights, with a cap on how often a source is repeated.

Targets come from capped water-filling: every source gets its weight's share of
the total, a source whose share exceeds ``max_epochs`` times its size is clamped
there, and what it leaves is shared out among the others by weight until no
target is too large. A document is then taken whole as often as its source
allows, and a seeded hash decides which documents are taken once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import stage
from strata.llm.words import WORD
from strata.operators.ordering import with_positions
from strata.sources import read_table

MAX_EPOCHS = 3
# Documents fall into this many hash ranges per source; only those of one range are taken in part.
_RANGES = 1 << 16


def target_sizes(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size, weight``; targets add up to the sum of sizes.

    Only three sums per round come to the driver; a round clamps at least one
    more source or is the last. Sources without a positive weight get 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    level, clamped = 0.0, -1
    while True:
        full = cap <= weight * F.lit(level)
        found = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, cap)).alias("capped"),
            F.sum(F.when(~full, weight)).alias("open"),
            F.count(F.when(full, 1)).alias("clamped"),
        ).first()
        if found["clamped"] == clamped or not found["open"]:
            break
        clamped = found["clamped"]
        level = ((found["total"] or 0) - (found["capped"] or 0.0)) / found["open"]
    return sources.withColumn("target", F.least(cap, weight * F.lit(level)) if found["open"] else F.when(weight > 0, cap).otherwise(0.0))


def mix(sized: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Decide how much of each document the mixture takes.

    ``sized`` needs ``doc_id, source, size``, ``weights`` one row per source
    with ``source, weight``. Adds ``source_size``, ``target`` (the source's),
    ``copies`` (whole repetitions) and ``part`` (words of one more, partial
    repetition). A source's taken words differ from its target by rounding
    alone. Documents of a null source belong together; those of a source
    without a weight are not taken. The same seed gives the same result.
    """
    ranged = sized.withColumn("_range", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_RANGES)))
    ranges = ranged.groupBy("source", "_range").agg(F.sum("size").alias("n"))
    sums = ranges.groupBy("source").agg(F.sum("n").alias("source_size")).alias("s")
    w = weights.select(F.col("source").alias("_source"), "weight")
    weighted = sums.join(w, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "source_size", "weight")
    sources = target_sizes(stage(weighted, "source-sizes"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(epochs)).select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        "whole",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("_rest"),
    )
    # Ranges are taken once more in order until the rest of the target is used up.
    in_order = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        ranges.where("n > 0")
        .withColumn("_before", F.coalesce(F.sum("n").over(in_order), F.lit(0)))
        .join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("n")))
        .select(F.col("source").alias("_s"), F.col("_range").alias("_last"), ((F.col("_rest") - F.col("_before")) / F.col("n")).alias("_share"))
    )
    plan = sources.join(last, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")
    more = F.col("_range") < F.col("_last")
    part = F.when(F.col("_range") == F.col("_last"), F.round(F.col("size") * F.col("_share")).cast("long"))
    return (
        ranged.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.col("whole") + F.when(more, 1).otherwise(0))
        .withColumn("part", F.coalesce(part, F.lit(0)))
        .drop("_range", "_source", "whole", "_rest", "_last", "_share")
    )


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """``source, weight``: sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3, ..."""
    order = [F.col("source").asc_nulls_last()]
    placed = with_positions(docs.select("source").distinct(), order)
    return placed.select("source", (F.pmod(F.col("position") - 1, F.lit(3)) + 1).alias("weight"))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture with cyclic weights takes of every row of ``documents``.

    Returns ``doc_id, size, source_size, target, taken``; a null text has size 0.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    sized = stage(_sized(docs).drop("text"), "document-sizes")
    taken = (F.col("copies") * F.col("size") + F.col("part")).alias("taken")
    return mix(sized, cyclic_weights(sized)).select("doc_id", "size", "source_size", "target", taken)


def apply_mixture(docs: DataFrame) -> DataFrame:
    """The mixture itself: ``docs`` with rows repeated or left out as :func:`mix` decides.

    A partial repetition holds the document's first words. ``n_chars``, where
    present, follows the text. Documents without words are kept once.
    """
    sized = stage(_sized(docs.select("doc_id", "source", "text")).drop("text"), "document-sizes")
    plan = mix(sized, cyclic_weights(sized)).groupBy(F.col("doc_id").alias("_mix_id")).agg(
        F.max("size").alias("_mix_size"), F.max("copies").cast("int").alias("_mix_copies"), F.max("part").alias("_mix_part")
    )
    joined = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_mix_id")))
    # One element per repetition: null for the whole text, else the number of words.
    whole = F.array_repeat(F.lit(None).cast("long"), F.when(F.col("_mix_size") == 0, 1).otherwise(F.col("_mix_copies")))
    partial = F.when(F.col("_mix_part") > 0, F.array("_mix_part")).otherwise(F.array().cast("array<long>"))
    # The text up to the end of its n-th word.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", -1)
    first_words = F.array_join(F.slice(pieces, F.lit(1), F.col("_mix_words").cast("int")), "")
    out = joined.withColumn("_mix_words", F.explode(F.concat(whole, partial))).withColumn("text", F.when(F.col("_mix_words").isNull(), F.col("text")).otherwise(first_words))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_mix_words").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(docs.columns)
