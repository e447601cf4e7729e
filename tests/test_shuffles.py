"""Large tables are moved between tasks once, as long as no key fills a task."""

from __future__ import annotations

import pytest

from souqlens.operators import meeting
from souqlens.plans import generation_jobs

INJECTORS = [
    "inject_corrupt_timestamps",
    "inject_price_outliers",
    "inject_qty_outliers",
    "inject_payment_labels",
]


def moves(df) -> int:
    """How often the plan of `df` moves rows by a hash of some columns."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("job", INJECTORS)
def test_rows_are_moved_once_to_be_numbered(spark, sf0001, job):
    assert moves(getattr(generation_jobs, job)(spark, sf0001)) == 1


def test_late_copies_are_chosen_without_counting_whole_rows(spark, sf0001):
    plan = generation_jobs.inject_duplicate_orders(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "explode(sequence" not in plan


@pytest.mark.parametrize("job", ["inject_price_outliers", "inject_qty_outliers", "inject_duplicate_orders", "inject_payment_labels"])
def test_orders_that_come_once_stay_in_place(spark, sf0001, job, monkeypatch):
    run = getattr(generation_jobs, job)
    expected = sorted(map(tuple, run(spark, sf0001).collect()), key=repr)
    monkeypatch.setattr(meeting, "LEAST_ROWS", 0)
    large = run(spark, sf0001)
    assert "LeftAnti" in large._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, large.collect()), key=repr) == expected
