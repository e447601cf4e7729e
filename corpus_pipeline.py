"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote, so a stage can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souqlens.llm import jobs, language, lines, near_copies
from souqlens.llm.common import stored
from souqlens.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear, learned from their own labels."""
    return language.keep_identified(docs, language.language_samples(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that resemble an earlier one."""
    return lines.drop_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the target weights; some appear more than once."""
    return jobs.mixed(docs, epoch_col=None)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 2,048 tokens."""
    return jobs.packed(docs)


STAGES = [
    ("language", identified),
    ("lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
