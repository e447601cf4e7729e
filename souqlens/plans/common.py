"""Shared building blocks of the jobs: raw tables and the clean and conformed frames
every job starts from. Each returns a lazy DataFrame; nothing runs until an action."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from souqlens.operators import cleaning, dashboard, inventory
from souqlens.operators.joins import broadcast_if, is_small
from souqlens.sources.tables import read_table


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean products, carrying a broadcast hint when the product master is proven
    small; their derivation through aggregations hides their size from the planner."""
    products = raw(spark, folder, "products")
    return broadcast_if(cleaning.clean_products(products), is_small(products))


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales(raw(spark, folder, "sales_raw"), raw(spark, folder, "products"))


def clean_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_inventory(raw(spark, folder, "inventory_snapshot"))


def latest_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.latest_stock(clean_inventory(spark, folder))


def products_are_small(spark: SparkSession, folder: str) -> bool:
    """Whether the product master is small enough to broadcast (a bounded count)."""
    return is_small(raw(spark, folder, "products"))


def dashboard_sales(spark: SparkSession, folder: str, statuses: Sequence[str] = ("Paid",)) -> DataFrame:
    """The dashboard sales rows: paid clean orders with store and product attributes.

    Every row carries a valid order time, so the dashboard's default date filter is
    the identity on these rows (see `dashboard.filter_sales(all_dated=True)`).
    """
    return dashboard.conform_sales(
        clean_sales(spark, folder),
        raw(spark, folder, "stores"),
        clean_products(spark, folder),
        raw(spark, folder, "product_catalog"),
        statuses,
        small_products=products_are_small(spark, folder),
    )


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.daily_demand(dashboard_sales(spark, folder))
