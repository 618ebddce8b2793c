"""From raw documents to packed training sequences.

The stages follow each other: drop documents in no known language, cut repeated
lines, keep one document of each group of near copies, mix the sources to their
target weights, and pack the result into sequences. Every stage takes the whole
table its predecessor kept and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import language, lines, mixing, near_duplicates, packing
from strata.llm.staging import stage
from strata.sources import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified."""
    return language.keep_identified(docs)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document or line has already."""
    return lines.keep_new_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source gets its weight."""
    return mixing.apply_mixture(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that fill each training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", new_lines),
    ("near-duplicate removal", one_of_each),
    ("source mixture", mixture),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
