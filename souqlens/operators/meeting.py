"""Rows that share their key with other rows, found without moving whole rows.

Where few keys repeat, most rows need not meet any other. So only a hash of each key is
moved and counted; rows whose hash is found once stay where they are. Different keys with one
hash are taken for a repeated key, so the rows that are picked must still be compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqlens.operators.joins import broadcast_if, is_small
from souqlens.session import new_work_dir

HASH = "_key_hash"
# Hashes are broadcast up to this many, about 40 bytes each.
MAX_LISTED = 5_000_000
# Smaller tables are moved at once, which takes fewer steps.
LEAST_ROWS = 1_000_000


def key_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(F.xxhash64(*key).alias(HASH))


def listed(hashes: DataFrame) -> DataFrame:
    """Stored hashes, broadcast unless they are very many."""
    return broadcast_if(hashes, hashes.count() <= MAX_LISTED)


def repeated_hashes(hashes: DataFrame, having: str = "count(*) > 1") -> DataFrame:
    """The hashes that fulfil `having` over their rows, stored once."""
    folder = new_work_dir(hashes.sparkSession, "repeated-keys")
    # Nearly all differ, so combining them before the move would only fill memory. Their bytes
    # are few for the memory that counting takes, so tasks are not joined by size.
    tasks = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes.repartition(tasks, HASH).groupBy(HASH).agg(F.expr(having).alias("met")).where("met").select(HASH).write.parquet(folder)
    return hashes.sparkSession.read.schema(f"{HASH} long").parquet(folder)


def having_hash(rows: DataFrame, key: Sequence[str], hashes: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose key has one of the hashes, or with `left_anti` the others."""
    return rows.join(hashes, F.xxhash64(*[rows[c] for c in key]) == hashes[HASH], how)


def alone_and_met(rows: DataFrame, key: Sequence[str], counted: DataFrame | None = None, least_rows: int | None = None) -> tuple[DataFrame, DataFrame] | None:
    """The rows that are alone with their key, and those that may not be. None where moving
    all rows is cheaper: in a small table, or when very many keys repeat.

    `counted`, when given, has the same key columns and at least the rows of `rows` per key.
    """
    keys = (rows if counted is None else counted).select(*key)
    if is_small(keys, LEAST_ROWS if least_rows is None else least_rows):
        return None
    hashes = repeated_hashes(key_hashes(keys, key))
    if hashes.count() > MAX_LISTED:
        return None
    hashes = F.broadcast(hashes)
    return having_hash(rows, key, hashes, "left_anti"), having_hash(rows, key, hashes)
