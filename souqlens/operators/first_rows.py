"""The first row of every key, when one key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqlens.operators.joins import join_null_safe
from souqlens.operators.meeting import alone_and_met

# A key with more rows than this is split over several tasks, about this many rows each.
HOT_ROWS = 100_000
# Hot keys are listed on the driver and broadcast up to this many; beyond, they are joined.
MAX_HOT_KEYS = 10_000


def _is_first(rank: str) -> Column:
    """`rank` is 1, written so that the optimizer does not add a per-key limit before
    the shuffle: that limit sorts every input split once more, which pays only when a
    key repeats many times, and such keys are split here instead."""
    return (F.col(rank) - F.lit(1)) == F.lit(0)


def hot_keys(
    df: DataFrame,
    key: Sequence[str],
    hot_rows: int = HOT_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
    sampled_per_hot_key: int = 100,
    seed: int = 17,
) -> DataFrame | None:
    """Keys estimated to hold more than half of `hot_rows` rows, with `_salts`, the
    number of tasks to split each over; None when there is none.

    The estimate counts a seeded Bernoulli sample of the key columns, drawn at the rate
    that gives a key of `hot_rows` rows about `sampled_per_hot_key` sampled rows, so the
    count touches a small fraction of the rows. The sample only decides how the work is
    split, never which rows are kept: a key it misses is still exact, in one task, and
    a key with a large share of all rows cannot be missed. At most `max_hot_keys` keys
    come back to the driver (a bounded list, then broadcast); if there are more, the
    estimate itself is returned and joined like any other table.
    """
    rate = min(1.0, sampled_per_hot_key / hot_rows)
    counts = (
        df.select(*key)
        .sample(fraction=rate, seed=seed)
        .groupBy(*key)
        .agg((F.count(F.lit(1)) / F.lit(rate)).alias("_n"))
        .where(F.col("_n") > F.lit(hot_rows / 2))
        .select(*key, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("long").alias("_salts"))
    )
    listed = counts.limit(max_hot_keys + 1).collect()
    if not listed:
        return None
    if len(listed) <= max_hot_keys:
        return F.broadcast(df.sparkSession.createDataFrame(listed, counts.schema))
    return counts


def gathered(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """`df` with the rows of each `key` in one task, so that grouping by the key, alone or
    with other columns, moves no row again. Where a key is too large for that, `df` stays as
    it is, and grouping combines rows before it moves them."""
    return df.repartition(*key) if hot_keys(df, key) is None else df


def first_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    copies: str | None = "_copies",
    counted: DataFrame | None = None,
    hot_rows: int = HOT_ROWS,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """One row per `key` (NULL is a key value, as in grouping): the first by `order`,
    with `copies`, the number of rows the key has (left out when `copies` is None,
    which saves a second pass over each key).

    A window over the key sorts each key in one task: one shuffle and one sort. In a large
    table only rows that share their key with others go there (see `alone_and_met`). A key
    holding a third of all rows would
    fill one task, so keys estimated to hold many rows (see `hot_keys`) are split:
    each of their rows draws one of the key's `_salts` salts, every salted group keeps
    its first row and its row count, and a second window over those few rows per key
    picks the winner and adds the counts. The draw hashes the row's position in its
    input split, so identical copies spread too, and re-running a task draws the same.

    `counted`, when given, is a frame with the same key columns whose rows per key are
    at least those of `df` (the table `df` was filtered from, say); the hot keys are
    estimated on it, which skips the work that derives `df`.
    """
    key = list(key)
    order = list(order)
    hot = hot_keys(counted if counted is not None else df, key, hot_rows, max_hot_keys)
    if hot is None:
        parts = alone_and_met(df, key, counted)
        w = Window.partitionBy(*key)
        ranked = (df if parts is None else parts[1]).withColumn("_rn", F.row_number().over(w.orderBy(*order)))
        if copies is not None:
            ranked = ranked.withColumn(copies, F.count(F.lit(1)).over(w))
        firsts = ranked.where(_is_first("_rn")).drop("_rn")
        if parts is None:
            return firsts
        alone = parts[0] if copies is None else parts[0].withColumn(copies, F.lit(1).cast("long"))
        return alone.unionByName(firsts)
    counted_as = copies or "_copies"
    salted = join_null_safe(df, hot, key, "left").withColumn(
        "_salt",
        F.when(
            F.col("_salts").isNotNull(),
            F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("_salts")),
        ).otherwise(F.lit(0)),
    )
    w = Window.partitionBy(*key, "_salt")
    firsts = (
        salted.withColumn("_rn", F.row_number().over(w.orderBy(*order)))
        .withColumn(counted_as, F.count(F.lit(1)).over(w))
        .where(_is_first("_rn"))
        .drop("_rn")
    )
    cold = firsts.where(F.col("_salts").isNull())
    by_key = Window.partitionBy(*key)
    merged = (
        firsts.where(F.col("_salts").isNotNull())
        .withColumn("_rn", F.row_number().over(by_key.orderBy(*order)))
        .withColumn(counted_as, F.sum(counted_as).over(by_key))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
    out = cold.unionByName(merged).drop("_salt", "_salts")
    return out if copies is not None else out.drop(counted_as)
