"""The dashboard: conformed sales rows, filters, filter options, KPIs and sales charts.

Every result is a function of the dashboard sales rows, so a filter is one predicate in
front of the same plan and Catalyst pushes it as far down as the columns allow.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqlens.functions.columns import date_spine, format_kpi
from souqlens.operators.joins import broadcast_if

ALL = "All"
FACETS = ("store_name", "category", "channel")

DASHBOARD_SALES_COLUMNS = [
    "sale_id",
    "sale_date",
    "product_id",
    "product",
    "brand",
    "item",
    "category",
    "store_id",
    "store_name",
    "city",
    "channel",
    "quantity",
    "unit_price",
    "discount_pct",
    "revenue_aed",
    "gross_profit_aed",
]


def store_names(stores: DataFrame) -> DataFrame:
    """Store_id, store_name (city, channel and fulfillment joined by single spaces),
    city and channel."""
    return stores.select(
        "store_id",
        F.concat_ws(" ", "city", "channel", "fulfillment_type").alias("store_name"),
        "city",
        "channel",
    )


def catalog_names(catalog: DataFrame) -> DataFrame:
    """One row per catalog product_id: the smallest item and the smallest display name."""
    return catalog.groupBy("product_id").agg(
        F.min("item").alias("_cat_item"), F.min("product").alias("_cat_product")
    )


def conform_sales(
    clean_sales: DataFrame,
    stores: DataFrame,
    clean_products: DataFrame,
    catalog: DataFrame,
    statuses: Sequence[str] = ("Paid",),
    small_products: bool = False,
) -> DataFrame:
    """The dashboard sales table, one row per kept order.

    Orders with a payment status in `statuses` are enriched with store and product
    attributes. revenue_aed = quantity × unit_price; gross_profit_aed uses the clean unit
    cost and is NULL for unknown products; discount_pct becomes a fraction.

    Catalog names are joined to the products first, so only names of known products
    meet the orders. All joins are left joins on their keys. The planner broadcasts a
    dimension while its size estimate is under the broadcast threshold and otherwise
    plans a sort-merge join, whose hot product partition adaptive execution splits.
    The clean products are derived through aggregations, which hides their size from
    the planner; `small_products` says the caller proved the product master small, and
    then they are broadcast.
    """
    sales = clean_sales.where(F.col("payment_status").isin(list(statuses)))
    products = clean_products.select(
        "product_id",
        F.col("category").alias("_category"),
        F.col("brand").alias("_brand"),
        F.col("unit_cost_aed").alias("_cost"),
        F.lit(True).alias("_known"),
    ).join(catalog_names(catalog), "product_id", "left")
    j = sales.join(store_names(stores), "store_id", "left").join(broadcast_if(products, small_products), "product_id", "left")
    known = F.col("_known").isNotNull()
    qty = F.col("qty")
    price = F.col("selling_price_aed")
    return j.select(
        F.col("order_id").alias("sale_id"),
        F.col("order_time").alias("sale_date"),
        "product_id",
        F.when(known, F.coalesce(F.col("_cat_product"), F.concat_ws(" ", F.col("_brand"), F.col("product_id")))).alias(
            "product"
        ),
        F.col("_brand").alias("brand"),
        F.when(known, F.col("_cat_item")).alias("item"),
        F.col("_category").alias("category"),
        "store_id",
        "store_name",
        "city",
        "channel",
        qty.alias("quantity"),
        price.alias("unit_price"),
        (F.col("discount_pct") / F.lit(100.0)).alias("discount_pct"),
        (qty * price).alias("revenue_aed"),
        (qty * (price - F.col("_cost").cast("double"))).alias("gross_profit_aed"),
    )


# ---------------------------------------------------------------- filters


@dataclass(frozen=True)
class SalesFilter:
    """The dashboard's filter: a date range and three exact-match choices.

    None or "All" disables a choice. Missing bounds default to the first and last sale
    day, which keeps every dated row.
    """

    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    store_name: str | None = None
    category: str | None = None
    channel: str | None = None
    city: str | None = None

    def choice(self, facet: str) -> str | None:
        value = getattr(self, facet)
        return None if value is None or value == ALL else value


def _as_date(value) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def date_predicate(sales: DataFrame, flt: SalesFilter, all_dated: bool = False) -> Column:
    """The date part of the filter.

    With a bound, undated rows drop. With both bounds at their defaults, undated rows
    stay only when no row is dated; that test is an EXISTS subquery, which stops at
    the first dated row. `all_dated` says every row is known to be dated (the clean
    sales keep only valid order times), and then the default filter keeps every row.
    """
    if "sale_date" not in sales.columns:
        return F.lit(True)
    day = F.to_date(F.col("sale_date"))
    if flt.start_date is None and flt.end_date is None:
        if all_dated or not sales.schema["sale_date"].nullable:
            return F.lit(True)
        any_dated = sales.where(F.col("sale_date").isNotNull()).select("sale_date").exists()
        return F.col("sale_date").isNotNull() | ~any_dated
    cond = F.col("sale_date").isNotNull()
    if flt.start_date is not None:
        cond = cond & (day >= _as_date(flt.start_date))
    if flt.end_date is not None:
        cond = cond & (day <= _as_date(flt.end_date))
    return cond


def facet_predicate(sales: DataFrame, flt: SalesFilter, facets: Sequence[str] = FACETS + ("city",)) -> Column:
    cond = F.lit(True)
    for facet in facets:
        value = flt.choice(facet)
        if value is not None and facet in sales.columns:
            cond = cond & (F.col(facet) == F.lit(value))
    return cond


def filter_sales(sales: DataFrame, flt: SalesFilter | None = None, all_dated: bool = False) -> DataFrame:
    """Rows within the date range that match every active choice exactly."""
    flt = flt or SalesFilter()
    return sales.where(date_predicate(sales, flt, all_dated) & facet_predicate(sales, flt))


def select_existing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The wanted columns that exist, in the wanted order."""
    return df.select(*[c for c in cols if c in df.columns])


def with_sale_day(sales: DataFrame) -> DataFrame:
    """Dated rows only, with `day`, the calendar date of sale_date."""
    return sales.where(F.col("sale_date").isNotNull()).withColumn("day", F.to_date("sale_date"))


def sale_date_bounds(sales: DataFrame) -> DataFrame:
    """First and last sale day, the number of dated rows and whether there is any."""
    return sales.agg(
        F.to_date(F.min("sale_date")).alias("first_day"),
        F.to_date(F.max("sale_date")).alias("last_day"),
        F.count("sale_date").alias("dated_rows"),
    ).withColumn("any_dated", F.col("dated_rows") > 0)


# ---------------------------------------------------------------- filter options


def _ranked_options(pairs: DataFrame, facets: Sequence[str]) -> DataFrame:
    """(facet, value) pairs to All at position 0, then the distinct values in code-point
    order. The window sees only distinct values of a facet, never sales rows."""
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("facet").orderBy("value")
    ranked = distinct.withColumn("position", F.row_number().over(w).cast("int"))
    sentinel = pairs.sparkSession.range(1).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("facet"), F.lit(ALL).alias("value"), F.lit(0).alias("position"))
                    for f in facets
                ]
            )
        )
    )
    return sentinel.unionByName(ranked)


def facet_options(sales: DataFrame) -> DataFrame:
    """The choices of the store, category and channel filters."""
    facets = [f for f in FACETS if f in sales.columns]
    pairs = sales.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets]))
    )
    return _ranked_options(pairs, facets)


def cascading_facet_options(sales: DataFrame, flt: SalesFilter | None = None, all_dated: bool = False) -> DataFrame:
    """Store options follow the dates; categories follow dates and store; channels
    follow dates, store and category. One scan emits each row's (facet, value) pairs
    under the filters that precede that facet."""
    flt = flt or SalesFilter()
    facets = [f for f in FACETS if f in sales.columns]
    dated = sales.where(date_predicate(sales, flt, all_dated))
    structs = []
    for i, facet in enumerate(facets):
        earlier = facet_predicate(sales, flt, facets[:i])
        structs.append(
            F.when(earlier, F.struct(F.lit(facet).alias("facet"), F.col(facet).cast("string").alias("value")))
        )
    pairs = dated.select(F.inline(F.array_compact(F.array(*structs))))
    return _ranked_options(pairs, facets)


# ---------------------------------------------------------------- KPIs and charts


def kpis(sales: DataFrame) -> DataFrame:
    """In one aggregation: revenue, gross profit, distinct orders and the average
    discount in percent (NULL when no discount is known)."""
    cols = sales.columns
    revenue = F.coalesce(F.sum("revenue_aed"), F.lit(0.0)) if "revenue_aed" in cols else F.lit(0.0)
    profit = F.coalesce(F.sum("gross_profit_aed"), F.lit(0.0)) if "gross_profit_aed" in cols else F.lit(0.0)
    orders = F.count_distinct("sale_id") if "sale_id" in cols else F.count(F.lit(1))
    if "discount_pct" in cols:
        avg_disc = F.try_divide(F.sum(F.col("discount_pct").cast("double")) * F.lit(100.0), F.count("discount_pct"))
    else:
        avg_disc = F.lit(0.0)
    return sales.agg(
        revenue.cast("double").alias("revenue_aed"),
        profit.cast("double").alias("gross_profit_aed"),
        orders.cast("long").alias("orders"),
        avg_disc.cast("double").alias("avg_discount_pct"),
    )


def total_revenue(sales: DataFrame) -> DataFrame:
    """Sum of revenue_aed, 0 when the column is absent or no row matches."""
    return kpis(sales).select("revenue_aed")


def total_gross_profit(sales: DataFrame) -> DataFrame:
    """Sum of gross_profit_aed, 0 when absent or empty."""
    return kpis(sales).select("gross_profit_aed")


def total_orders(sales: DataFrame) -> DataFrame:
    """Distinct non-null sale ids, or the row count without the column."""
    return kpis(sales).select("orders")


def avg_discount(sales: DataFrame) -> DataFrame:
    """100 × the unweighted mean discount fraction; NULL when none is known."""
    return kpis(sales).select("avg_discount_pct")


def kpi_display(kpi_row: DataFrame) -> DataFrame:
    """The four figures as text with thousands separators."""
    return kpi_row.select(
        format_kpi("revenue_aed", 2).alias("revenue_text"),
        format_kpi("gross_profit_aed", 2).alias("gross_profit_text"),
        F.format_number(F.col("orders"), 0).alias("orders_text"),
        format_kpi("avg_discount_pct", 2).alias("avg_discount_text"),
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per sale day; days without sales have no row."""
    return (
        with_sale_day(sales)
        .groupBy("day")
        .agg(F.coalesce(F.sum("revenue_aed"), F.lit(0.0)).alias("revenue_aed"))
    )


def daily_revenue_with_gaps(sales: DataFrame) -> DataFrame:
    """Daily revenue and distinct orders on a complete calendar from the first to the
    last sale day, with 0 for days without sales. The calendar has one row per day, so
    it grows with the date range, not with the data."""
    dated = sales.where(F.col("sale_date").isNotNull()).withColumn("day", F.to_date("sale_date"))
    daily = dated.groupBy("day").agg(
        F.sum("revenue_aed").alias("revenue_aed"), F.count_distinct("sale_id").alias("orders")
    )
    bounds = dated.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
    calendar = bounds.select(F.explode(date_spine("lo", "hi")).alias("day"))
    return calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce(F.col("revenue_aed"), F.lit(0.0)).alias("revenue_aed"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Revenue per non-null category, largest first."""
    return (
        sales.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.coalesce(F.sum("revenue_aed"), F.lit(0.0)).alias("revenue_aed"))
        .orderBy(F.col("revenue_aed").desc(), F.col("category"))
    )


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the highest revenue; ties by name.

    Partial sums per name, then a top-k that keeps only k rows per task
    (TakeOrderedAndProject); only k rows are ever numbered.
    """
    totals = (
        sales.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.coalesce(F.sum("revenue_aed"), F.lit(0.0)).alias("revenue_aed"))
    )
    top = totals.orderBy(F.col("revenue_aed").desc(), F.col("product")).limit(k)
    w = Window.orderBy(F.col("revenue_aed").desc(), F.col("product"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product", "revenue_aed")


def kpis_by_city_channel(sales: DataFrame) -> DataFrame:
    """The four KPIs per (city, channel); rows of unknown stores are left out."""
    return (
        sales.where(F.col("city").isNotNull() & F.col("channel").isNotNull())
        .groupBy("city", "channel")
        .agg(
            F.coalesce(F.sum("revenue_aed"), F.lit(0.0)).alias("revenue_aed"),
            F.coalesce(F.sum("gross_profit_aed"), F.lit(0.0)).alias("gross_profit_aed"),
            F.count_distinct("sale_id").alias("orders"),
            F.try_divide(F.sum("discount_pct") * F.lit(100.0), F.count("discount_pct")).alias("avg_discount_pct"),
        )
    )


def daily_revenue_by_city_channel(sales: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per (day, city, channel)."""
    return (
        sales.where(F.col("sale_date").isNotNull() & F.col("city").isNotNull() & F.col("channel").isNotNull())
        .groupBy(F.to_date("sale_date").alias("day"), "city", "channel")
        .agg(
            F.coalesce(F.sum("revenue_aed"), F.lit(0.0)).alias("revenue_aed"),
            F.count_distinct("sale_id").alias("orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        )
    )


def gross_margin_by_category(sales: DataFrame) -> DataFrame:
    """Revenue, gross profit and margin per category."""
    return (
        sales.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.coalesce(F.sum("revenue_aed"), F.lit(0.0)).alias("revenue_aed"),
            F.coalesce(F.sum("gross_profit_aed"), F.lit(0.0)).alias("gross_profit_aed"),
        )
        .withColumn(
            "gross_margin",
            F.when(F.col("revenue_aed") != 0, F.col("gross_profit_aed") / F.col("revenue_aed")),
        )
    )


def daily_demand(sales: DataFrame) -> DataFrame:
    """Mean daily units per (product_id, store_id) over the whole sales history.

    history_days spans the first to the last sale day of all rows; it comes from a
    one-row aggregate that is broadcast to every pair.
    """
    history = sales.agg(
        (F.date_diff(F.to_date(F.max("sale_date")), F.to_date(F.min("sale_date"))) + F.lit(1))
        .cast("int")
        .alias("history_days")
    )
    units = sales.groupBy("product_id", "store_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")
    )
    return units.crossJoin(F.broadcast(history)).select(
        "product_id",
        "store_id",
        "units",
        "history_days",
        (F.col("units") / F.col("history_days")).alias("mean_daily_units"),
    )
