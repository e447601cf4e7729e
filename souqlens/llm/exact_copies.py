"""Exact copies of documents, found with a two-pass Bloom filter.

The first pass sets two bits per document in a filter of fixed size and keeps the bits
that were set more than once. The second pass tests every document against those bits:
one whose bits were set only once has no copy and passes straight through; only the
others are shuffled and grouped by their digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqlens.llm.common import FILTER_WORDS, SPACE, filter_bits, filter_mask, filter_word, stored, text_of


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space."""
    # A single space is already what it should be, so only the other runs are matched.
    return F.regexp_replace(text, SPACE + r"{2,}|[\x09-\x0D]", " ")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_words: int = FILTER_WORDS) -> DataFrame:
    """One row per document with its group of equal texts.

    Texts are equal when they are identical after every run of white space is replaced by
    one space; a missing text equals an empty one. Returns the id, `keep_id` (the smallest
    id of the group), `group_size` (rows), `kept` and `text_sha256` (lower-case hex).

    A missing id is larger than any other; if all ids of a group are missing, `keep_id`
    is missing and all its rows are kept. Rows that repeat the kept id cannot be told
    apart and are all kept. An empty table gives an empty result.

    `filter_words` is the number of 64-bit words in the filter, which is broadcast (16
    bytes a word). A filter that is small for the corpus marks more documents as possibly
    repeated, which costs shuffled rows and never changes the result.
    """
    digest = F.sha2(normalised(text_of(text_col)).cast("binary"), 256)
    rows = stored(docs.select(F.col(id_col).alias("id"), digest.alias("digest")), "text-digests")

    hashed = rows.withColumn("hash", F.xxhash64("digest"))
    word, bits, mask = filter_word(F.col("hash"), filter_words), filter_bits(F.col("hash")), filter_mask(F.col("hash"))
    twice = (
        hashed.select(word.alias("word"), F.explode(F.array_distinct(bits)).alias("bit"))
        .groupBy("word", "bit").count().where("count > 1")
        .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("twice"))
    )
    tested = hashed.withColumn("word", word).withColumn("mask", mask).join(F.broadcast(twice), "word", "left")
    repeated = F.coalesce(F.col("twice").bitwiseAND(F.col("mask")) == F.col("mask"), F.lit(False))

    single = tested.where(~repeated).select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    several = tested.where(repeated).select("id", "digest")
    groups = several.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    found = several.join(groups, "digest").select("id", "digest", "keep_id", "group_size")
    return single.unionByName(found).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
