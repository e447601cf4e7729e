"""Dashboard jobs: each takes a session and the folder of raw tables, plus the filter
where the dashboard has one, and returns the result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souqlens.operators import dashboard as dash
from souqlens.operators import revenue_changes, sales_mix
from souqlens.operators.dashboard import SalesFilter
from souqlens.plans import common


def _filtered(spark: SparkSession, folder: str, flt: SalesFilter | None) -> DataFrame:
    return dash.filter_sales(common.dashboard_sales(spark, folder), flt, all_dated=True)


def filter_sales(spark: SparkSession, folder: str, flt: SalesFilter | None = None) -> DataFrame:
    """Dashboard sales rows that pass the date range and the three choices."""
    return _filtered(spark, folder, flt)


def sale_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The default date filter: first and last sale day, dated row count."""
    return dash.sale_date_bounds(common.dashboard_sales(spark, folder))


def facet_options(spark: SparkSession, folder: str) -> DataFrame:
    """Choices of the store, category and channel filters."""
    return dash.facet_options(common.dashboard_sales(spark, folder))


def cascading_facet_options(spark: SparkSession, folder: str, flt: SalesFilter | None = None) -> DataFrame:
    """Choices that follow the earlier choices of the filter."""
    return dash.cascading_facet_options(common.dashboard_sales(spark, folder), flt, all_dated=True)


def dashboard_kpis(spark: SparkSession, folder: str, flt: SalesFilter | None = None) -> DataFrame:
    """Total revenue, gross profit, distinct orders and average discount percent."""
    return dash.kpis(_filtered(spark, folder, flt))


def kpi_display(spark: SparkSession, folder: str, flt: SalesFilter | None = None) -> DataFrame:
    """The four KPIs as display text."""
    return dash.kpi_display(dashboard_kpis(spark, folder, flt))


def daily_revenue(spark: SparkSession, folder: str, flt: SalesFilter | None = None) -> DataFrame:
    """Revenue per sale day of the filtered rows."""
    return dash.daily_revenue(_filtered(spark, folder, flt))


def daily_revenue_with_gaps(spark: SparkSession, folder: str, flt: SalesFilter | None = None) -> DataFrame:
    """Revenue and orders per day on a complete calendar."""
    return dash.daily_revenue_with_gaps(_filtered(spark, folder, flt))


def revenue_by_category(spark: SparkSession, folder: str, flt: SalesFilter | None = None) -> DataFrame:
    """Revenue per category of the filtered rows, largest first."""
    return dash.revenue_by_category(_filtered(spark, folder, flt))


def top_products(spark: SparkSession, folder: str, flt: SalesFilter | None = None, k: int = 10) -> DataFrame:
    """The k product names with the most revenue."""
    return dash.top_products(_filtered(spark, folder, flt), k)


def kpis_by_city_channel(spark: SparkSession, folder: str) -> DataFrame:
    """The four KPIs per city and channel."""
    return dash.kpis_by_city_channel(common.dashboard_sales(spark, folder))


def daily_revenue_by_city_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and units per day, city and channel."""
    return dash.daily_revenue_by_city_channel(common.dashboard_sales(spark, folder))


def gross_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, gross profit and margin per category over paid orders."""
    return dash.gross_margin_by_category(common.dashboard_sales(spark, folder))


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily units per product and store over the sales history."""
    return common.daily_demand(spark, folder)


def heavy_hitter_products(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least 1% of all units sold."""
    return sales_mix.heavy_hitter_products(common.dashboard_sales(spark, folder), min_share)


def discount_uplift_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, how units per order respond to discount depth."""
    return sales_mix.discount_uplift_model(common.dashboard_sales(spark, folder))


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clean orders returned per category, whatever the payment status."""
    return sales_mix.return_rate_by_category(common.clean_sales(spark, folder), common.clean_products(spark, folder))


def payment_outcomes_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and shares per channel and payment status."""
    return sales_mix.payment_outcomes_by_channel(common.clean_sales(spark, folder), common.raw(spark, folder, "stores"))


def approx_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct orders per day and store from the raw feed."""
    return sales_mix.approx_daily_orders(common.raw(spark, folder, "sales_raw"))


def return_rate_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clean orders returned per store."""
    return sales_mix.return_rate_by_store(common.clean_sales(spark, folder), common.raw(spark, folder, "stores"))


def revenue_by_discount_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per channel and discount depth."""
    return sales_mix.revenue_by_discount_depth(common.dashboard_sales(spark, folder))


def weekly_revenue_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What drives the change of revenue from week to week per store and category."""
    return revenue_changes.weekly_revenue_drivers(common.dashboard_sales(spark, folder), common.raw(spark, folder, "products"))
