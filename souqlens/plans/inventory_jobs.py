"""Inventory jobs: latest stock positions, the inventory charts and stock risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souqlens.operators import inventory as inv
from souqlens.operators import outlook
from souqlens.plans import common


def latest_stock(spark: SparkSession, folder: str) -> DataFrame:
    """The latest clean stock count per product and store."""
    return common.latest_stock(spark, folder)


def on_hand_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Units on hand per store."""
    return inv.on_hand_by_store(common.latest_stock(spark, folder), common.raw(spark, folder, "stores"))


def on_hand_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Units on hand per category and its share."""
    return inv.on_hand_share_by_category(common.latest_stock(spark, folder), common.raw(spark, folder, "products"))


def dashboard_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard inventory table."""
    return inv.dashboard_inventory(
        common.latest_stock(spark, folder), common.raw(spark, folder, "stores"), common.raw(spark, folder, "products")
    )


def inventory_preview(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """The first rows of the dashboard inventory table."""
    return inv.inventory_preview(dashboard_inventory(spark, folder), n)


def stock_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Days of cover and stock risk per product and store."""
    return inv.stock_risk(common.latest_stock(spark, folder), common.daily_demand(spark, folder))


def stock_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold over mean stock per product and store."""
    return inv.stock_turnover(common.clean_sales(spark, folder), common.clean_inventory(spark, folder))


def stockout_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """When each product and store runs out of stock, with all planned campaigns."""
    return outlook.stockout_forecast(
        common.latest_stock(spark, folder),
        common.daily_demand(spark, folder),
        common.raw(spark, folder, "products"),
        common.raw(spark, folder, "stores"),
        common.raw(spark, folder, "campaign_plan"),
    )


def lost_sales(spark: SparkSession, folder: str) -> DataFrame:
    """What each product and store lost on days without stock."""
    sales = common.dashboard_sales(spark, folder)
    return inv.lost_sales(common.clean_inventory(spark, folder), sales, common.raw(spark, folder, "products"))
