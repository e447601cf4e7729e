"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from souqlens.functions.columns import parse_order_time
from souqlens.plans import catalog_jobs, common, dashboard_jobs


def test_approx_daily_orders_within_ten_percent(spark, sf001):
    got = {(r["day"], r["store_id"]): r["approx_orders"] for r in dashboard_jobs.approx_daily_orders(spark, sf001).collect()}
    raw = common.raw(spark, sf001, "sales_raw")
    ts = parse_order_time("order_time")
    exact = {
        (r["day"], r["store_id"]): r["n"]
        for r in raw.where(ts.isNotNull()).groupBy(F.to_date(ts).alias("day"), "store_id")
        .agg(F.count_distinct("order_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_approx_quartiles_are_near_ranks(spark, sf001):
    got = {r["category"]: r for r in catalog_jobs.approx_price_quartiles(spark, sf001).collect()}
    prices = {}
    for r in common.raw(spark, sf001, "product_catalog").where(F.col("category").isNotNull()).collect():
        prices.setdefault(r["category"], []).append(float(r["price_aed"]))
    for cat, xs in prices.items():
        xs.sort()
        n = len(xs)
        assert got[cat]["n"] == n
        for col, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            v = got[cat][col]
            assert v in xs
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert min(abs(r - n * p) for r in ranks) <= max(1.0, 0.01 * n) + 1


def test_heavy_hitters_exact_threshold(spark, sf001):
    got = {r["product_id"]: r["unit_share"] for r in dashboard_jobs.heavy_hitter_products(spark, sf001).collect()}
    sales = common.dashboard_sales(spark, sf001)
    total = sales.agg(F.sum("quantity")).first()[0]
    shares = {r["product_id"]: r["u"] / total for r in sales.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    assert {p for p, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[p] >= 0.009 and math.isclose(got[p], shares[p], rel_tol=0.05) for p in got)
