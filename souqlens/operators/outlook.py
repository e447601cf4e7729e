"""Views ahead: campaigns that overlap, and the day stock runs out.

A campaign changes the number of active ones on its first day and on the day after its
last. Running sums over these changes give every stretch of days with one number, so the
work grows with the campaigns and not with the days they last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqlens.operators.campaigns import ALL, store_keys
from souqlens.operators.joins import join_null_safe

# Demand has to exceed stock by more than this, so that rounding never decides.
LEAST_EXCESS = 0.000001


def _active_changes(campaigns: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """`change` of the number of active campaigns per `store_id`, `category` and `day`."""
    changes = (
        campaigns.where("end_date >= start_date").distinct()
        .select(
            F.col("city").alias("_city"), F.col("channel").alias("_channel"), F.col("category").alias("_category"),
            F.inline(F.array(
                F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change")),
                F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("change")),
            )),
        )
        .groupBy("_city", "_channel", "_category", "day").agg(F.sum("change").alias("change"))
    )
    categories = products.select("category").where(F.col("category") != ALL).distinct()
    categories = categories.select("category", F.explode(F.array("category", F.lit(ALL))).alias("_category"))
    covered = changes.join(store_keys(stores), ["_city", "_channel"]).join(categories, "_category")
    return covered.groupBy("store_id", "category", "day").agg(F.sum("change").alias("change"))


def campaign_overlap(campaigns: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """The number of active campaigns per store, category of `products` and day, for days
    with at least one. A campaign for All counts in each category."""
    in_order = Window.partitionBy("store_id", "category").orderBy("day")
    active = F.sum("change").over(in_order).alias("active_campaigns")
    stretches = _active_changes(campaigns, stores, products).select("store_id", "category", "day", active, F.lead("day").over(in_order).alias("next"))
    days = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day")
    return stretches.where("active_campaigns > 0").select("store_id", "category", days, "active_campaigns")


def _demand_stretches(starts: DataFrame, changes: DataFrame, last: DataFrame, uplift: float) -> DataFrame:
    """The days from after `snapshot_date` to the `last` one, per row of `starts`
    (`store_id`, `category`, `snapshot_date`): `stretches` of days with equal demand, in
    order, `promoted_days`, and `weight`, all days with promoted ones weighing more."""
    key = ["store_id", "category", "snapshot_date"]
    first = F.date_add("snapshot_date", 1)
    known = starts.crossJoin(F.broadcast(last)).where(first <= F.col("last"))
    planned = known.join(changes, ["store_id", "category"]).select(*key, "last", F.greatest("day", first).alias("day"), "change")
    events = known.select(*key, "last", first.alias("day"), F.lit(0).cast("long").alias("change")).unionByName(planned)
    events = events.where("day <= last").groupBy(*key, "last", "day").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy(*key).orderBy("day")
    days = F.date_diff(F.coalesce(F.lead("day").over(in_order), F.date_add("last", 1)), "day")
    stretches = events.select(*key, "day", days.alias("days"), (F.sum("change").over(in_order) > 0).alias("promoted"))
    each = F.when(F.col("promoted"), F.lit(1 + uplift)).otherwise(F.lit(1.0))
    stretches = stretches.withColumn("each", each).withColumn("so_far", F.sum(F.col("days") * F.col("each")).over(in_order))
    return stretches.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("day", "days", "each", "so_far"))).alias("stretches"),
        F.sum(F.when(F.col("promoted"), F.col("days")).otherwise(0)).alias("promoted_days"),
        F.max("so_far").alias("weight"),
    )


def stockout_forecast(latest: DataFrame, demand: DataFrame, products: DataFrame, stores: DataFrame, campaigns: DataFrame, uplift: float = 0.2) -> DataFrame:
    """The day on which each product and store runs out, one row per row of `latest`.

    Stock meets mean daily demand from the day after its count to the last planned campaign
    day; days with a campaign for the store and category have `uplift` more, however many
    campaigns there are. `stockout_date` is NULL if stock lasts. With an unknown stock it
    is NULL, as is `shortfall_units`. Products without a category have no promoted days.

    Days are never rows: the day is computed inside the stretch in which stock runs out.
    """
    last = campaigns.agg(F.max("end_date").alias("last"))
    rows = latest.select("product_id", "store_id", "snapshot_date", "stock_on_hand")
    rows = rows.join(products.select("product_id", "category"), "product_id", "left")
    starts = rows.select("store_id", "category", "snapshot_date").distinct()
    stretches = _demand_stretches(starts, _active_changes(campaigns, stores, products), last, uplift)
    rows = rows.join(demand.select("product_id", "store_id", "mean_daily_units"), ["product_id", "store_id"], "left")
    rows = join_null_safe(rows, stretches, ["store_id", "category", "snapshot_date"], "left")

    daily = F.coalesce("mean_daily_units", F.lit(0.0))
    limit = F.col("stock_on_hand") + F.lit(LEAST_EXCESS)
    rows = rows.withColumn("demand_units", F.coalesce(daily * F.col("weight"), F.lit(0.0)))
    rows = rows.withColumn("out", F.get(F.filter("stretches", lambda s: daily * s["so_far"] > limit), F.lit(0)))
    before = F.col("out.so_far") - F.col("out.days") * F.col("out.each")
    day = F.floor((F.try_divide(limit, daily) - before) / F.col("out.each"))
    day = F.greatest(F.lit(0), F.least(F.col("out.days") - 1, day)).cast("int")
    excess = F.col("demand_units") - F.col("stock_on_hand")
    return rows.select(
        "product_id", "store_id", "stock_on_hand", F.coalesce("promoted_days", F.lit(0)).cast("int").alias("promoted_days"), "demand_units",
        F.when(F.col("out").isNotNull(), F.date_add("out.day", day)).alias("stockout_date"),
        F.when(excess > LEAST_EXCESS, excess).when(excess.isNotNull(), 0.0).alias("shortfall_units"),
    )
