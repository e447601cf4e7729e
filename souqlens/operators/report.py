"""The whole dashboard in one run: headline figures, charts, rankings and previews.

What is computed depends on the columns that the tables have. A chart without its columns
is left out and named; everything else still appears.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqlens.operators.catalog import price_distribution
from souqlens.operators.dashboard import SalesFilter, filter_sales, kpis, select_existing

FIGURES = "result string, label string, value double"
# The columns behind each chart: what it is grouped by, and what it adds up.
SALES_CHARTS = {"daily_revenue": ("sale_date", "revenue_aed"), "revenue_by_category": ("category", "revenue_aed"), "top_products": ("product", "revenue_aed")}
STOCK_CHARTS = {"on_hand_by_store": ("store_name", "on_hand_units"), "on_hand_by_category": ("category", "on_hand_units")}
PRICES = {"price_distribution": ("category", "price_aed")}
PREVIEW_ORDER = {"inventory": ["store_name", "product_id", "store_id"], "products": ["product_id"]}


@dataclass(frozen=True)
class DashboardReport:
    """`figures` has one row per figure: `result`, `label` and `value`. `left_out` names
    the columns that are absent for each result that could not be computed."""

    figures: DataFrame
    inventory_preview: DataFrame
    catalog_preview: DataFrame
    left_out: dict[str, list[str]]


def _absent(table: DataFrame, charts: dict[str, tuple[str, str]]) -> dict[str, list[str]]:
    missing = {name: [c for c in columns if c not in table.columns] for name, columns in charts.items()}
    return {name: columns for name, columns in missing.items() if columns}


def _figure(result: str, label: Column | str, value: Column) -> Column:
    text = F.lit(label) if isinstance(label, str) else label.cast("string")
    return F.struct(F.lit(result).alias("result"), text.alias("label"), value.cast("double").alias("value"))


def _sums(table: DataFrame, charts: dict[str, tuple[str, str]]) -> DataFrame:
    """The sums of several charts. Each row counts in all of them, so the table is read and
    shuffled once; sums are combined per task first."""
    known = {name: (F.to_date(by) if by == "sale_date" else F.col(by), F.col(value)) for name, (by, value) in charts.items() if {by, value} <= set(table.columns)}
    if not known:
        return table.sparkSession.createDataFrame([], FIGURES)
    rows = [F.when(label.isNotNull(), _figure(name, label, value)) for name, (label, value) in known.items()]
    return table.select(F.inline(F.array_compact(F.array(*rows)))).groupBy("result", "label").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))


def _preview(table: DataFrame, first: list[str], n: int) -> DataFrame:
    """The first rows of a table in a fixed order, whatever columns it has."""
    order = [*select_existing(table, first).columns, *[c for c in table.columns if c not in first]]
    return table.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order]).limit(n) if order else table


def dashboard_report(sales: DataFrame, inventory: DataFrame, products: DataFrame, flt: SalesFilter | None = None, k: int = 10) -> DashboardReport:
    """Every figure of the dashboard. The filter applies to sales; a choice whose column is
    absent does nothing, and a headline figure without its column is 0."""
    sales = filter_sales(sales, flt)
    headline = kpis(sales)
    figures = headline.select(F.inline(F.array(*[_figure("kpi", c, F.col(c)) for c in headline.columns])))
    charts = _sums(sales, SALES_CHARTS)
    top = charts.where("result = 'top_products'").orderBy(F.col("value").desc(), "label").limit(k)
    figures = figures.unionByName(charts.where("result != 'top_products'")).unionByName(top).unionByName(_sums(inventory, STOCK_CHARTS))
    if not _absent(products, PRICES):
        boxes = price_distribution(products)
        marks = [_figure("price_distribution", F.concat("category", F.lit(f"|{c}")), F.col(c)) for c in ("min", "q1", "median", "q3", "max")]
        figures = figures.unionByName(boxes.select(F.inline(F.array(*marks))))
    return DashboardReport(
        figures, _preview(inventory, PREVIEW_ORDER["inventory"], 30), _preview(products, PREVIEW_ORDER["products"], 50),
        {**_absent(sales, SALES_CHARTS), **_absent(inventory, STOCK_CHARTS), **_absent(products, PRICES)},
    )
