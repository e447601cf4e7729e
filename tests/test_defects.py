"""Each injected defect appears at its rate and touches nothing but its own column."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from souqlens.plans import generation_jobs
from souqlens.sources.tables import read_table

# The job, its table and column, what a defect looks like, and the share of rows that get one.
DEFECTS = [
    ("inject_missing_cost", "products", "unit_cost_aed", "unit_cost_aed is null", (0.005, 0.03)),
    ("inject_cost_above_price", "products", "unit_cost_aed", "unit_cost_aed > base_price_aed", (0.003, 0.03)),
    ("inject_missing_discount", "sales_raw", "discount_pct", "discount_pct is null", (0.01, 0.05)),
    ("inject_corrupt_timestamps", "sales_raw", "order_time", "order_time in ('not_a_time', '2024-13-45', '2023/99/99', '')", (0.003, 0.015)),
    ("inject_qty_outliers", "sales_raw", "qty", "qty between 20 and 30", (0.002, 0.008)),
    ("inject_price_outliers", "sales_raw", "selling_price_aed", "selling_price_aed <> round(selling_price_aed, 2)", (0.002, 0.008)),
    ("inject_payment_labels", "sales_raw", "payment_status", "payment_status in ('paid', 'PAID', 'unknown')", (0.001, 0.006)),
    ("inject_negative_stock", "inventory_snapshot", "stock_on_hand", "stock_on_hand < 0", (0.0005, 0.01)),
    ("inject_extreme_stock", "inventory_snapshot", "stock_on_hand", "stock_on_hand = 9999", (0.0005, 0.01)),
]


@pytest.mark.parametrize("job,table,column,defect,share", DEFECTS, ids=[d[0] for d in DEFECTS])
def test_defect_rate_and_untouched_columns(spark, sf001, job, table, column, defect, share):
    def facts(df):
        others = [c for c in df.columns if c != column]
        return df.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.expr(defect)).alias("bad"),
            F.sum(F.xxhash64(*others).cast("decimal(38,0)")).alias("others"),
        ).first()

    before = facts(read_table(spark, sf001, table))
    after = facts(getattr(generation_jobs, job)(spark, sf001))
    assert (after["n"], after["others"]) == (before["n"], before["others"])
    assert share[0] < (after["bad"] - before["bad"]) / before["n"] < share[1]
