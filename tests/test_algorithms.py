"""Exact quantiles, exact sampling and dense numbering against brute force, on rows
built here with ties, a hot value, NULLs and tiny groups."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from souqlens.operators.quantiles import exact_quantiles


def type5(xs, p):
    xs = sorted(xs)
    n = len(xs)
    h = min(max(n * p + 0.5, 1.0), float(n))
    lo = math.floor(h)
    hi = min(lo + 1, n)
    return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])


def type7(xs, p):
    xs = sorted(xs)
    h = 1 + (len(xs) - 1) * p
    lo = math.floor(h)
    hi = min(lo + 1, len(xs))
    return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 5), ("d", 997), ("hot", 3000)]:
        for i in range(n):
            if g == "hot" and i % 3:
                rows.append((g, 42.0))  # one value holds two thirds of the group
            else:
                rows.append((g, float(rng.randint(0, 500)) / 4))
    rows.append(("d", None))
    rows.append((None, 1.0))
    return rows, spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("small_rows", [0, 1_000_000])
@pytest.mark.parametrize("method,ref", [("type5", type5), ("type7", type7)])
def test_exact_quantiles_match_brute_force(values, small_rows, method, ref):
    rows, df = values
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, method=method, buckets=8, small_rows=small_rows).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert got[g]["n"] == len(xs)
        assert got[g]["min"] == min(xs) and got[g]["max"] == max(xs)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(ref(xs, p)), (g, p)


def test_exact_quantiles_without_keys(values):
    rows, df = values
    xs = [v for _, v in rows if v is not None]
    got = exact_quantiles(df, [], "v", [0.5], small_rows=0).first()
    assert got["q0"] == pytest.approx(type5(xs, 0.5))


def test_salted_join_equals_plain_join(spark):
    from souqlens.operators.joins import salted_join

    big = spark.range(5000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c")], "k long, tag string")
    plain = sorted(map(tuple, big.join(small, ["k"]).select("k", "v", "tag").collect()))
    salted = sorted(map(tuple, salted_join(big, small, ["k"], ["v"], buckets=7).select("k", "v", "tag").collect()))
    assert salted == plain
