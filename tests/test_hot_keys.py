"""Keeping the first row per key and repeating rows, when one key holds most rows.

The rows are built here: one hot order id with distinct and identical copies, a NULL
key, and many small keys. Small `hot_rows` and `chunk` values force the split paths on
a few thousand rows; results must equal a brute-force answer in Python.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from souqlens.operators import meeting
from souqlens.operators.first_rows import first_rows, hot_keys
from souqlens.operators.inventory import latest_stock


def _rows():
    rng = random.Random(7)
    rows = []
    # the hot key: a third of the rows are one identical copy, the rest vary
    for _ in range(1500):
        rows.append(("HOT", 5, "b"))
    for _ in range(1500):
        rows.append(("HOT", rng.randint(1, 50), rng.choice(["a", "b", None])))
    for _ in range(300):
        rows.append((None, rng.randint(1, 50), rng.choice(["a", None])))
    for i in range(1200):
        rows.append((f"K{i % 400}", rng.randint(1, 50), rng.choice(["x", "y", None])))
    return rows


def _brute_first(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)

    def sort_key(r):
        # ascending, NULL first, on (v, s)
        return (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "")

    return {k: (min(g, key=sort_key), len(g)) for k, g in groups.items()}


def test_first_rows_split_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v int, s string").repartition(6)
    order = [F.col("v").asc_nulls_first(), F.col("s").asc_nulls_first()]
    assert hot_keys(df, ["k"], hot_rows=500, sampled_per_hot_key=500) is not None
    got = {
        r["k"]: ((r["k"], r["v"], r["s"]), r["_copies"])
        for r in first_rows(df, ["k"], order, hot_rows=500).collect()
    }
    assert got == _brute_first(rows)


def test_first_rows_without_hot_keys_matches_brute_force(spark):
    rows = [r for r in _rows() if r[0] != "HOT"]
    df = spark.createDataFrame(rows, "k string, v int, s string")
    order = [F.col("v").asc_nulls_first(), F.col("s").asc_nulls_first()]
    got = {r["k"]: ((r["k"], r["v"], r["s"]), r["_copies"]) for r in first_rows(df, ["k"], order).collect()}
    assert got == _brute_first(rows)


def test_latest_stock_picks_last_date_and_keeps_undated_pairs(spark):
    d = dt.date
    rows = [
        ("P1", "S1", d(2025, 12, 1), 5, 3, 2),
        ("P1", "S1", d(2025, 12, 3), None, 4, 2),
        ("P1", "S1", None, 9, 9, 9),
        ("P2", "S1", None, 7, 1, 1),
        (None, "S2", d(2025, 12, 2), 1, 1, 1),
    ]
    schema = "product_id string, store_id string, snapshot_date date, stock_on_hand int, reorder_point int, lead_time_days int"
    got = {(r["product_id"], r["store_id"]): tuple(r)[2:] for r in latest_stock(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("P1", "S1"): (d(2025, 12, 3), None, 4, 2),
        ("P2", "S1"): (None, 7, 1, 1),
        (None, "S2"): (d(2025, 12, 2), 1, 1, 1),
    }


def test_first_rows_moves_only_rows_that_share_their_key(spark, monkeypatch):
    monkeypatch.setattr(meeting, "LEAST_ROWS", 0)
    rows = [r for r in _rows() if r[0] != "HOT"] + [(f"ONCE{i}", i, None) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, s string")
    firsts = first_rows(df, ["k"], [F.col("v").asc_nulls_first(), F.col("s").asc_nulls_first()])
    assert "LeftAnti" in firsts._jdf.queryExecution().executedPlan().toString()
    assert {r["k"]: ((r["k"], r["v"], r["s"]), r["_copies"]) for r in firsts.collect()} == _brute_first(rows)
