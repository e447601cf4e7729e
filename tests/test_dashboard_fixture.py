"""The dashboard operators on a small hand-computed table.

The rows are made up for the test; they cover a repeated sale id, a shared product
name, a missing discount, the last second of a day, an unreadable date, a missing id
and store, an unknown product and a missing quantity.
"""

from __future__ import annotations

import datetime as dt

import pytest
from souqlens.operators import dashboard as dash
from souqlens.operators.dashboard import SalesFilter


def test_undated_rows_stay_only_when_nothing_is_dated(spark):
    undated = spark.createDataFrame([("X", None, 1.0)], "sale_id string, sale_date timestamp_ntz, revenue_aed double")
    assert dash.filter_sales(undated).count() == 1
    assert dash.filter_sales(undated, SalesFilter(start_date="2025-01-01")).count() == 0


def test_kpi_display_formats_with_separators(spark):
    row = spark.createDataFrame(
        [(1234567.805, -1234.5, 53667, None)],
        "revenue_aed double, gross_profit_aed double, orders bigint, avg_discount_pct double",
    )
    got = dash.kpi_display(row).first()
    assert got["revenue_text"] == "1,234,567.81"
    assert got["gross_profit_text"] == "-1,234.50"
    assert got["orders_text"] == "53,667"
    assert got["avg_discount_text"] is None
