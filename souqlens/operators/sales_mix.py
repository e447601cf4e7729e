"""Sales mix analytics over clean orders: returns, payment outcomes, discount response,
heavy hitters and approximate order counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqlens.functions.columns import parse_order_time
from souqlens.operators.dashboard import store_names


def return_rate_by_category(clean_sales: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Share of orders returned per category, over every payment status."""
    return (
        clean_sales.join(clean_products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("return_flag") == 1).alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("orders"))
    )


def return_rate_by_store(clean_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Share of clean orders returned per store, over every payment status; rows of
    unknown stores are left out."""
    return (
        clean_sales.join(store_names(stores), "store_id")
        .groupBy("store_id", "store_name", "city", "channel")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("return_flag") == 1).alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("orders"))
    )


def revenue_by_discount_depth(sales: DataFrame) -> DataFrame:
    """Orders, units and revenue per channel and discount depth (whole percent points)
    over the dashboard sales, with each depth's share of the channel's revenue: how
    much of the business runs on promotions. Rows without a channel or a discount are
    left out."""
    depth = F.round(F.col("discount_pct") * F.lit(100.0)).cast("int")
    per_depth = (
        sales.where(F.col("channel").isNotNull() & F.col("discount_pct").isNotNull())
        .groupBy("channel", depth.alias("discount_points"))
        .agg(
            F.count_distinct("sale_id").alias("orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
            F.coalesce(F.sum("revenue_aed"), F.lit(0.0)).alias("revenue_aed"),
        )
    )
    channel_total = F.sum("revenue_aed").over(Window.partitionBy("channel"))
    return per_depth.withColumn("revenue_share", F.when(channel_total != 0, F.col("revenue_aed") / channel_total))


def payment_outcomes_by_channel(clean_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders per (channel, payment status) and their share of the channel's orders.

    The share's denominator is a window over the aggregated rows of a channel (one per
    status), never over orders.
    """
    counts = (
        clean_sales.join(store_names(stores).select("store_id", "channel"), "store_id")
        .groupBy("channel", "payment_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy("channel")))


def discount_uplift_model(sales: DataFrame) -> DataFrame:
    """Per category, ordinary least squares of quantity on discount depth in points.

    One aggregation of moment sums (`regr_slope`, `regr_intercept`); the partial sums
    merge across tasks, so the fit is a single pass. When every discount of a category
    is the same the slope is undefined and the intercept is the mean quantity.
    uplift_per_5pp = 5 × slope / intercept.
    """
    rows = sales.where(F.col("category").isNotNull() & F.col("discount_pct").isNotNull()).select(
        "category",
        F.col("quantity").cast("double").alias("y"),
        (F.col("discount_pct") * F.lit(100.0)).alias("d"),
    )
    fit = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "d").alias("slope"),
        F.regr_intercept("y", "d").alias("_intercept"),
        F.avg("y").alias("_mean"),
        F.var_pop("d").alias("_var_d"),
    )
    slope = F.when(F.col("_var_d") > 0, F.col("slope"))
    intercept = F.when(F.col("_var_d") > 0, F.col("_intercept")).otherwise(F.col("_mean"))
    return fit.select(
        "category",
        "n",
        intercept.alias("intercept"),
        slope.alias("slope"),
        F.when(intercept != 0, F.lit(5.0) * slope / intercept).alias("uplift_per_5pp"),
    )


def heavy_hitter_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least `min_share` of all units sold.

    Unit sums per product are combined map-side before the shuffle, and the total is a
    one-row aggregate broadcast to every product; the shares are therefore exact, which
    satisfies any tolerance. A hot product costs one partial sum per task.
    """
    per_product = sales.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    total = sales.agg(F.sum("quantity").alias("_total"))
    return (
        per_product.crossJoin(F.broadcast(total))
        .select("product_id", (F.col("_units") / F.col("_total")).alias("unit_share"))
        .where(F.col("unit_share") >= F.lit(min_share))
    )


def approx_daily_orders(sales_raw: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Approximate distinct orders per (day, store) straight from the raw feed.

    HyperLogLog++ sketches (`approx_count_distinct`) are built per task and merged, so
    repeated copies of an order count once and no order ids are shuffled.
    """
    ts = parse_order_time("order_time")
    return (
        sales_raw.where(ts.isNotNull())
        .groupBy(F.to_date(ts).alias("day"), "store_id")
        .agg(F.approx_count_distinct("order_id", relative_sd).cast("double").alias("approx_orders"))
    )
