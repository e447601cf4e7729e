"""Why revenue differs: between the raw feed and the dashboard, and from week to week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqlens.functions.columns import round_half_up
from souqlens.operators import cleaning

# Amounts are added up exactly and rounded once, so the parts always meet the whole.
EXACT = "decimal(28,10)"


def _amount(quantity: str | Column, price: str | Column) -> Column:
    of = lambda c: F.col(c) if isinstance(c, str) else c
    return (of(quantity) * of(price)).cast(EXACT)


def _total(amount: Column, name: str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,10)").alias(name)


def revenue_bridge(sales_raw: DataFrame, products: DataFrame, statuses: tuple[str, ...] = ("Paid",)) -> DataFrame:
    """How each kind of defect moves a store's revenue from the raw feed to the dashboard.

    One row per store of the feed: `raw_aed`, the signed change of each defect, and
    `dashboard_aed`, which the others add up to. Rows without a readable time and repeated
    orders count with their raw revenue; the copy that is kept counts with what its quantity
    and price repairs change, and with its clean revenue if it is not paid.

    The orders are shuffled once, to find the copies to keep. What repeated orders hold is
    the rest of the readable revenue, so the dropped copies need no pass of their own.
    """
    raw = _amount("qty", "selling_price_aed")
    unreadable = F.when(F.col("_ts").isNull(), raw)
    feed = cleaning.with_order_ts(sales_raw).groupBy("store_id").agg(_total(raw, "raw"), _total(unreadable, "unreadable"))

    clean = _amount("new_qty", "new_price")
    shown = F.coalesce(F.col("new_payment").isin(list(statuses)), F.lit(False))
    kept = cleaning.audited_sales(sales_raw, products).groupBy("store_id").agg(
        _total(raw, "kept"),
        _total(_amount(F.col("new_qty") - F.col("qty"), "selling_price_aed"), "qty_change"),
        _total(_amount("new_qty", F.col("new_price") - F.col("selling_price_aed")), "price_change"),
        _total(F.when(~shown, clean), "not_shown"), _total(F.when(shown, clean), "shown"),
    )
    part = lambda c: F.coalesce(F.col(c), F.lit(0))
    aed = lambda amount, name: round_half_up(amount, 2).cast("double").alias(f"{name}_aed")
    return feed.join(kept, "store_id", "left").select(
        "store_id", aed(F.col("raw"), "raw"), aed(-F.col("unreadable"), "bad_timestamp"),
        aed(part("kept") - F.col("raw") + F.col("unreadable"), "duplicate_order"), aed(part("qty_change"), "qty_outlier"),
        aed(part("price_change"), "price_outlier"), aed(-part("not_shown"), "not_paid"), aed(part("shown"), "dashboard"),
    )


def weekly_revenue_drivers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """How units, product mix and discounts explain the change of revenue from the week
    before, per store and category, for dashboard sales of known products.

    Weeks run from Monday to Sunday, and only those count that lie within the first and
    last sale day. Mix is what changes if every product sold at its list price; an effect
    that cannot be computed, as the week before sold nothing of worth, is NULL.
    """
    prices = products.select("product_id", F.col("base_price_aed").cast("double").alias("price"))
    bounds = sales.agg(F.to_date(F.min("sale_date")).alias("first_day"), F.to_date(F.max("sale_date")).alias("last_day"))
    week = F.to_date(F.date_trunc("week", "sale_date"))
    weeks = sales.join(prices, "product_id").groupBy("store_id", "category", week.alias("week_start")).agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price")).alias("worth"), F.sum("revenue_aed").alias("revenue"),
    )
    whole = (F.col("week_start") >= F.col("first_day")) & (F.date_add("week_start", 6) <= F.col("last_day"))
    weeks = weeks.crossJoin(F.broadcast(bounds)).where(whole)
    earlier = Window.partitionBy("store_id", "category").orderBy("week_start")
    before = F.lag(F.struct("week_start", "units", "worth", "revenue")).over(earlier)
    pairs = weeks.withColumn("before", before).where(F.date_add("before.week_start", 7) == F.col("week_start"))
    old = F.col("before.revenue")
    by_units = old * F.try_divide("units", "before.units")
    by_worth = old * F.try_divide("worth", "before.worth")
    aed = lambda amount, name: round_half_up(amount, 2).cast("double").alias(f"{name}_aed")
    return pairs.select(
        "store_id", "category", "week_start", aed(F.col("revenue"), "revenue"), aed(F.col("revenue") - old, "change"),
        aed(by_units - old, "volume"), aed(by_worth - by_units, "mix"), aed(F.col("revenue") - by_worth, "discount"),
    )
