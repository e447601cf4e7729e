"""Stock positions: latest clean snapshot per product and store, the inventory charts
and the stock-risk view.

Stock is a level, not a flow: summing daily snapshots overstates it by the number of
days. Every inventory figure therefore starts from the latest snapshot per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqlens.operators.dashboard import store_names

LATEST_COLUMNS = ["product_id", "store_id", "snapshot_date", "stock_on_hand", "reorder_point", "lead_time_days"]


def latest_stock(clean_snapshot: DataFrame) -> DataFrame:
    """The row with the largest snapshot_date per (product_id, store_id).

    Clean snapshots hold one row per day and pair, so the date alone picks the row, and
    each value is a `max_by` on the date. All buffers are fixed-width, so this is a hash
    aggregation that keeps one row per pair and task before the shuffle: a pair with a
    long history, or with a third of all rows, never sorts in one task. A NULL date ranks
    below every date.
    """
    date = F.col("snapshot_date")
    rank = F.coalesce(F.unix_date(date).cast("long"), F.lit(-(2**63)).cast("long"))
    values = LATEST_COLUMNS[3:]
    return clean_snapshot.groupBy("product_id", "store_id").agg(
        F.max_by(date, rank).alias("snapshot_date"), *[F.max_by(c, rank).alias(c) for c in values]
    ).select(*LATEST_COLUMNS)


def on_hand_by_store(latest: DataFrame, stores: DataFrame) -> DataFrame:
    """Units on hand per store name from the latest positions, largest first."""
    return (
        latest.join(store_names(stores), "store_id")
        .groupBy("store_name")
        .agg(F.coalesce(F.sum("stock_on_hand"), F.lit(0)).cast("long").alias("on_hand_units"))
        .orderBy(F.col("on_hand_units").desc(), F.col("store_name"))
    )


def on_hand_share_by_category(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Units per category and each category's share of the non-negative total.

    The share's denominator is a window over the per-category totals, a handful of rows
    after the aggregation, never over stock rows.
    """
    per_category = (
        latest.join(products.select("product_id", "category").where(F.col("category").isNotNull()), "product_id")
        .groupBy("category")
        .agg(F.coalesce(F.sum("stock_on_hand"), F.lit(0)).cast("long").alias("on_hand_units"))
    )
    non_negative = F.when(F.col("on_hand_units") >= 0, F.col("on_hand_units"))
    total = F.sum(non_negative).over(Window.partitionBy())
    return per_category.select(
        "category",
        "on_hand_units",
        F.when((F.col("on_hand_units") >= 0) & (total != 0), F.col("on_hand_units") / total).alias("share"),
    ).orderBy(F.col("on_hand_units").desc(), F.col("category"))


def dashboard_inventory(latest: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """The dashboard inventory table: latest positions with store name and category."""
    return (
        latest.join(store_names(stores).select("store_id", "store_name"), "store_id", "left")
        .join(products.select("product_id", "category"), "product_id", "left")
        .select(
            "product_id",
            "store_id",
            "store_name",
            "category",
            "snapshot_date",
            F.col("stock_on_hand").cast("long").alias("on_hand_units"),
        )
    )


def inventory_preview(inventory: DataFrame, n: int = 30) -> DataFrame:
    """The first n dashboard inventory rows by store name, product and store."""
    return inventory.orderBy(
        F.col("store_name").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("store_id").asc_nulls_first(),
    ).limit(n)


def stock_risk(latest: DataFrame, demand: DataFrame) -> DataFrame:
    """Days of cover at mean daily demand and the first risk that holds.

    unknown_stock, out_of_stock, below_reorder_point (stock ≤ reorder point) or
    short_cover (cover shorter than the lead time); NULL when none holds.
    """
    j = latest.join(demand.select("product_id", "store_id", "mean_daily_units"), ["product_id", "store_id"], "left")
    mean = F.coalesce(F.col("mean_daily_units"), F.lit(0.0))
    stock = F.col("stock_on_hand")
    cover = F.when((mean != 0) & stock.isNotNull(), stock / mean)
    return j.select(
        *LATEST_COLUMNS,
        mean.alias("mean_daily_units"),
        cover.alias("days_of_cover"),
        F.when(stock.isNull(), F.lit("unknown_stock"))
        .when(stock == 0, F.lit("out_of_stock"))
        .when(stock <= F.col("reorder_point"), F.lit("below_reorder_point"))
        .when(cover < F.col("lead_time_days"), F.lit("short_cover"))
        .alias("risk"),
    )


def missing_snapshots(snapshot: DataFrame) -> DataFrame:
    """Grid cells (day × pair) with no snapshot row.

    The grid is every day from the first to the last snapshot_date crossed with every
    pair seen. Each pair's set of days (at most one entry per calendar day) is gathered
    with a partial aggregation; the table's date range is a one-row aggregate that is
    broadcast; the missing days of a pair are the calendar minus its set. Only missing
    cells are ever materialised.
    """
    bounds = snapshot.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    days = snapshot.groupBy("product_id", "store_id").agg(F.collect_set("snapshot_date").alias("_days"))
    missing = F.array_except(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY")), F.col("_days"))
    return (
        days.crossJoin(F.broadcast(bounds))
        .select("product_id", "store_id", F.explode(missing).alias("snapshot_date"))
        .select("snapshot_date", "product_id", "store_id")
    )


def stock_alerts(snapshot: DataFrame) -> DataFrame:
    """Daily counts at or below the reorder point; negatives count as 0 and the 9999
    placeholder never alerts. Identical repeats give one alert."""
    stock = F.greatest(F.col("stock_on_hand"), F.lit(0))
    return (
        snapshot.where((F.col("stock_on_hand") < 9999) & (stock <= F.col("reorder_point")))
        .select("snapshot_date", "product_id", "store_id", stock.alias("stock_on_hand"), "reorder_point")
        .dropDuplicates(["snapshot_date", "product_id", "store_id"])
    )


def stock_turnover(clean_sales: DataFrame, clean_snapshot: DataFrame, statuses: tuple[str, ...] = ("Paid",)) -> DataFrame:
    """Units sold over mean stock on hand, per product and store with stock snapshots.

    A high turnover means stock moves fast and needs frequent reorders; a low one means
    capital sits on the shelf. Units sold count clean orders of the given payment
    statuses over all days (0 when the pair sold nothing); the mean stock is over the
    pair's clean snapshots with a known count. Turnover is NULL when the mean stock is
    not positive. Both sides are aggregated per pair (map-side combined) before the
    join, so the join meets one row per pair on each side.
    """
    pair = ["product_id", "store_id"]
    sold = (
        clean_sales.where(F.col("payment_status").isin(list(statuses)))
        .groupBy(*pair)
        .agg(F.sum("qty").cast("long").alias("_sold"))
    )
    stock = clean_snapshot.groupBy(*pair).agg(
        F.count("stock_on_hand").alias("snapshot_days"), F.avg("stock_on_hand").alias("mean_stock")
    )
    units = F.coalesce(F.col("_sold"), F.lit(0).cast("long"))
    return stock.join(sold, pair, "left").select(
        *pair,
        "snapshot_days",
        "mean_stock",
        units.alias("units_sold"),
        F.when(F.col("mean_stock") > 0, units / F.col("mean_stock")).alias("turnover"),
    )


def lost_sales(clean_snapshot: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue lost on days without stock, per product and store that had any.

    A day counts if its stock is known. Each day out of stock loses what the pair sells on a
    mean day in stock, less what it sold that day all the same. Without a day in stock there
    is no mean and the loss is unknown (NULL), as is the revenue of an unknown product.
    """
    pair = ["product_id", "store_id"]
    sold = sales.groupBy(*pair, F.to_date("sale_date").alias("snapshot_date")).agg(F.sum("quantity").alias("_sold"))
    days = clean_snapshot.where(F.col("stock_on_hand").isNotNull()).join(sold, [*pair, "snapshot_date"], "left").select(
        *pair, (F.col("stock_on_hand") == 0).alias("_out"), F.coalesce("_sold", F.lit(0)).alias("_sold")
    )
    # A pair has at most one row a day, so its window stays small.
    mean = F.avg(F.when(~F.col("_out"), F.col("_sold"))).over(Window.partitionBy(*pair))
    lost = F.when(F.col("mean_units").isNotNull(), F.greatest(F.col("mean_units") - F.col("_sold"), F.lit(0.0)))
    per_pair = days.withColumn("mean_units", mean).where("_out").groupBy(*pair).agg(
        F.count(F.lit(1)).alias("out_days"), F.first("mean_units").alias("mean_units"), F.sum(lost).alias("lost_units")
    )
    return per_pair.join(products.select("product_id", "base_price_aed"), "product_id", "left").select(
        *pair, "out_days", "mean_units", "lost_units",
        (F.col("lost_units") * F.col("base_price_aed").cast("double")).alias("lost_revenue_aed"),
    )
