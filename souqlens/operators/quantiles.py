"""Exact quantiles per group without sorting any group in one task.

A window over a whole group puts the group in one task, and Spark's exact `percentile`
keeps every distinct value of a group in one aggregation buffer. Instead:

1. Reduce to (group, value, count). A value repeated a billion times becomes one row.
2. Per group, `percentile_approx` over the distinct values gives `buckets - 1` splitters.
3. Every distinct value gets its bucket from the splitters; bucket totals (groups ×
   buckets rows) give each bucket's rank offset.
4. Only the buckets that hold a wanted rank are sorted, one task per (group, bucket),
   each holding about 1/buckets of the group's distinct values.

The result is exact; the approximation only decides how the work is split.

When the input is proven small (a bounded `limit(...).count()` finds at most
`small_rows` rows), every group fits in one aggregation buffer by that bound, and the
quantiles come from sorted value arrays in a single aggregation instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqlens.operators.joins import join_null_safe as _join_on


def _positions(n: Column, p: float, method: str) -> Column:
    """1-based fractional position of the p-quantile among n sorted values."""
    if method == "type5":
        # Hyndman-Fan type 5, the box-plot convention: h = n·p + 0.5 clamped to [1, n]
        h = n.cast("double") * F.lit(p) + F.lit(0.5)
    elif method == "type7":
        h = F.lit(1.0) + (n.cast("double") - F.lit(1.0)) * F.lit(p)
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    return F.least(F.greatest(h, F.lit(1.0)), n.cast("double"))


def _small_quantiles(src: DataFrame, grouped: list[str], value: str, probs: Sequence[float], method: str) -> DataFrame:
    """Quantiles from one sorted array per group; only for inputs of bounded size."""
    v = F.col(value)
    sorted_values = src.where(v.isNotNull()).groupBy(*grouped).agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), F.sort_array(F.collect_list(v)).alias("_xs")
    )
    cols = [*grouped, "n", "min", "max"]
    for i, p in enumerate(probs):
        h = _positions(F.col("n"), p, method)
        lo = F.floor(h).cast("int")
        hi = F.least(lo + F.lit(1), F.col("n").cast("int"))
        x_lo = F.element_at("_xs", lo).cast("double")
        x_hi = F.element_at("_xs", hi).cast("double")
        cols.append((x_lo + (h - F.floor(h)) * (x_hi - x_lo)).alias(f"q{i}"))
    return sorted_values.select(*cols)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    method: str = "type5",
    buckets: int = 64,
    accuracy: int = 10000,
    small_rows: int = 200_000,
    proven_small: bool | None = None,
) -> DataFrame:
    """Exact quantiles of `value` per group of `keys`.

    Returns the keys, `n` (count of non-null values), `min`, `max`, and one column
    `q0`, `q1`, ... per entry of `probs`, interpolated linearly between neighbours.
    NULL values are ignored; a group with no values has no row. Inputs of at most
    `small_rows` rows take the single-aggregation path; `small_rows=0` always takes
    the bucketed path. A caller that already bounded the input (say, by a bounded
    count of the table it came from, which is cheaper than counting a shuffled result)
    passes `proven_small` and no count is run here.
    """
    keys = list(keys)
    grouped = keys if keys else ["_all"]
    src = df if keys else df.withColumn("_all", F.lit(0))
    v = F.col(value)
    if proven_small is None:
        proven_small = small_rows > 0 and src.limit(small_rows + 1).count() <= small_rows
    if proven_small:
        out = _small_quantiles(src, grouped, value, probs, method)
        return out if keys else out.drop("_all")

    counts = src.where(v.isNotNull()).groupBy(*grouped, value).agg(F.count(F.lit(1)).alias("_c"))
    cut_probs = [i / buckets for i in range(1, buckets)]
    stats = counts.groupBy(*grouped).agg(
        F.sum("_c").alias("n"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.percentile_approx(value, cut_probs, accuracy).alias("_cuts"),
    )

    bucketed = _join_on(counts, stats.select(*grouped, "_cuts"), grouped).select(
        *grouped,
        value,
        "_c",
        F.size(F.filter(F.col("_cuts"), lambda x: x < v)).alias("_b"),
    )
    totals = bucketed.groupBy(*grouped, "_b").agg(F.sum("_c").alias("_bc"))
    running = Window.partitionBy(*grouped).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_bc").over(running), F.lit(0)))

    wanted = []
    for i, p in enumerate(probs):
        h = _positions(F.col("n"), p, method)
        lo = F.floor(h)
        hi = F.least(lo + F.lit(1), F.col("n"))
        wanted.append(F.struct(F.lit(i).alias("_i"), F.lit(0).alias("_side"), lo.cast("long").alias("_r")))
        wanted.append(F.struct(F.lit(i).alias("_i"), F.lit(1).alias("_side"), hi.cast("long").alias("_r")))
    targets = stats.select(*grouped, F.inline(F.array(*wanted)))
    located = _join_on(targets, totals, grouped).where(
        (F.col("_r") > F.col("_before")) & (F.col("_r") <= F.col("_before") + F.col("_bc"))
    ).select(*grouped, "_i", "_side", "_b", (F.col("_r") - F.col("_before")).alias("_rl"))

    in_order = Window.partitionBy(*grouped, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    candidates = (
        _join_on(bucketed, located.select(*grouped, "_b").distinct(), grouped + ["_b"], "left_semi")
        .withColumn("_cum", F.sum("_c").over(in_order))
    )
    picked = _join_on(candidates, located, grouped + ["_b"]).where(
        (F.col("_rl") > F.col("_cum") - F.col("_c")) & (F.col("_rl") <= F.col("_cum"))
    )
    sides = picked.groupBy(*grouped).agg(
        *[
            F.max(F.when((F.col("_i") == i) & (F.col("_side") == s), v)).alias(f"_q{i}_{s}")
            for i in range(len(probs))
            for s in (0, 1)
        ]
    )

    out = _join_on(stats, sides, grouped)
    cols = [*grouped, "n", "min", "max"]
    for i, p in enumerate(probs):
        h = _positions(F.col("n"), p, method)
        frac = h - F.floor(h)
        lo, hi = F.col(f"_q{i}_0"), F.col(f"_q{i}_1")
        cols.append((lo.cast("double") + frac * (hi.cast("double") - lo.cast("double"))).alias(f"q{i}"))
    out = out.select(*cols)
    return out if keys else out.drop("_all")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, **kwargs) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    return exact_quantiles(df, keys, value, [0.5], method="type5", **kwargs).withColumnRenamed("q0", "median")
