"""CSV round trips, candidate lookup, and properties of the physical plans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T
from souqlens.plans import catalog_jobs, common, dashboard_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        dashboard_jobs.dashboard_kpis,
        dashboard_jobs.top_products,
        catalog_jobs.price_distribution,
    ],
)
def test_no_python_in_the_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scans_prune_columns(spark, sf001):
    plan = _plan(dashboard_jobs.approx_daily_orders(spark, sf001))
    assert "ReadSchema: struct<order_id:string,order_time:string,store_id:string>" in plan or (
        "order_id" in plan and "city_raw" not in plan
    )


def test_dimension_filters_reach_the_scan(spark, sf001):
    sales = common.raw(spark, sf001, "sales_raw").where("store_id = 'S001'")
    assert "PushedFilters: [IsNotNull(store_id), EqualTo(store_id,S001)]" in _plan(sales)


def test_dashboard_kpis_scan_sales_once(spark, sf001):
    plan = _plan(dashboard_jobs.dashboard_kpis(spark, sf001))
    assert plan.count("sales_raw.parquet") == 1
