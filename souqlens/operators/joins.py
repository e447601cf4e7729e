"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be broadcast: about 50 MB for narrow rows.
BROADCAST_MAX_ROWS = 500_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when a bounded count proves `df` has at most `max_rows` rows.

    The count stops after `max_rows + 1` rows, so the check costs at most that many
    rows of the input, whatever its size.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where NULL matches NULL, as groups treat it."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast hint when the caller proved `df` small; else the planner decides,
    which is a sort-merge join with adaptive skew splitting for large inputs."""
    return F.broadcast(df) if small else df


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], salt_of: list[str], buckets: int = 64) -> DataFrame:
    """Inner equi-join on `keys` that spreads each key over `buckets` tasks.

    For join keys with few distinct values (a store and a category, say), every key's
    rows would meet in one task. The large side gets a salt from a hash of `salt_of`
    (columns that vary within a key) and the small side is repeated once per salt, so
    a key's rows are spread over `buckets` tasks at the cost of `buckets` copies of the
    small side.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_of]), F.lit(buckets)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [*keys, "_salt"]).drop("_salt")
