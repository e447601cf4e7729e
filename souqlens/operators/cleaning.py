"""Validation and cleaning of the raw tables (products, sales_raw, inventory_snapshot).

Each cleaner first builds an *audited* frame that carries every raw value next to its
repaired value and the predicate that fired. The clean tables and the issue log are both
projections of these frames, so a rule is written once and the log can never drift from
the fixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqlens.functions.columns import (
    WHITE_SPACE,
    canonical_city,
    canonical_payment,
    discounted_price,
    parse_order_time,
    round_half_up,
)
from souqlens.operators.first_rows import first_rows
from souqlens.operators.joins import join_null_safe
from souqlens.operators.quantiles import exact_median

SALES_RAW_COLUMNS = [
    "order_id",
    "order_time",
    "product_id",
    "store_id",
    "qty",
    "selling_price_aed",
    "discount_pct",
    "payment_status",
    "return_flag",
    "city_raw",
]
CLEAN_SALES_COLUMNS = [
    "order_id",
    "order_time",
    "product_id",
    "store_id",
    "qty",
    "selling_price_aed",
    "discount_pct",
    "payment_status",
    "return_flag",
    "customer_city",
]
MAX_QTY = 12
PRICE_OUTLIER_FACTOR = 1.5
STOCK_PLACEHOLDER = 9999


# ---------------------------------------------------------------- sales


def with_order_ts(sales_raw: DataFrame) -> DataFrame:
    """Adds `_ts`, the parsed order time, NULL when the text is not an exact time."""
    return sales_raw.withColumn("_ts", parse_order_time("order_time"))


def quarantine_reason() -> F.Column:
    """Why a row with no valid `_ts` is set aside: missing or unparseable."""
    blank = F.col("order_time").isNull() | (
        F.regexp_replace(F.col("order_time"), "^" + WHITE_SPACE + "+|" + WHITE_SPACE + "+$", "") == ""
    )
    return F.when(blank, F.lit("missing")).otherwise(F.lit("unparseable"))


def quarantined_sales(sales_raw: DataFrame) -> DataFrame:
    """Raw order rows set aside because their order time is missing or unreadable.

    Every raw column is kept unchanged, repeats included, plus `reason`.
    """
    return (
        with_order_ts(sales_raw)
        .where(F.col("_ts").isNull())
        .select(*SALES_RAW_COLUMNS, quarantine_reason().alias("reason"))
    )


def copy_order() -> list[F.Column]:
    """The order in which copies of an order are preferred."""
    return [F.col("_ts")] + [F.col(c).asc_nulls_first() for c in SALES_RAW_COLUMNS[1:]]


def kept_orders(sales_raw: DataFrame, with_copies: bool = True) -> DataFrame:
    """The kept copy of every order id, with `_ts` and (unless `with_copies` is False)
    `_copies`.

    Among the rows with a readable time, the earliest wins; ties go to the smallest row
    by the other raw columns in table order (NULL first). `_copies` counts the readable
    rows of the order, so `_copies - 1` rows are dropped as repeats. One shuffle on
    order_id; an order id with very many rows is split over tasks (see `first_rows`).
    """
    readable = with_order_ts(sales_raw).where(F.col("_ts").isNotNull())
    copies = "_copies" if with_copies else None
    kept = first_rows(readable, ["order_id"], copy_order(), copies=copies, counted=sales_raw.select("order_id"))
    return kept.select(*SALES_RAW_COLUMNS, "_ts", *([copies] if copies else []))


def audit_kept(kept: DataFrame, products: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Kept orders (copy 1, with `_ts`) with raw values and repairs side by side.

    Columns: the raw columns, `_ts`, those in `also`, `_known_product`, the flags
    `_qty_fix`, `_price_fix`, `_discount_fix` and the repaired `new_*` values.
    """
    base = products.select("product_id", F.col("base_price_aed").alias("_base"))
    j = kept.join(base, "product_id", "left")

    known = F.col("_base").isNotNull()
    price = F.col("selling_price_aed")
    disc = F.col("discount_pct")
    price_fix = known & (price > F.col("_base") * F.lit(PRICE_OUTLIER_FACTOR))
    reset_price = discounted_price(F.col("_base"), F.coalesce(disc, F.lit(0.0))).cast("double")
    implied_disc = F.floor(
        F.lit(100.0) * (F.lit(1.0) - price / F.col("_base").cast("double")) + F.lit(0.5)
    ).cast("double")
    discount_fix = known & disc.isNull()

    return j.select(
        *SALES_RAW_COLUMNS,
        "_ts",
        *also,
        known.alias("_known_product"),
        (F.col("qty") > F.lit(MAX_QTY)).alias("_qty_fix"),
        price_fix.alias("_price_fix"),
        discount_fix.alias("_discount_fix"),
        F.when(F.col("qty") > F.lit(MAX_QTY), F.lit(MAX_QTY)).otherwise(F.col("qty")).alias("new_qty"),
        F.when(price_fix, reset_price).otherwise(price).alias("new_price"),
        F.when(discount_fix, F.when(price_fix, F.lit(0.0)).otherwise(implied_disc)).otherwise(disc).alias(
            "new_discount"
        ),
        canonical_payment("payment_status").alias("new_payment"),
        canonical_city("city_raw").alias("new_city"),
    )


def audited_sales(sales_raw: DataFrame, products: DataFrame) -> DataFrame:
    """The kept copy of every order with its repairs (see `audit_kept`)."""
    return audit_kept(kept_orders(sales_raw, with_copies=False), products)


def clean_sales_from_audit(audited: DataFrame) -> DataFrame:
    return audited.select(
        "order_id",
        F.col("_ts").alias("order_time"),
        "product_id",
        "store_id",
        F.col("new_qty").alias("qty"),
        F.col("new_price").alias("selling_price_aed"),
        F.col("new_discount").alias("discount_pct"),
        F.col("new_payment").alias("payment_status"),
        "return_flag",
        F.col("new_city").alias("customer_city"),
    )


def clean_sales(sales_raw: DataFrame, products: DataFrame) -> DataFrame:
    """One clean row per order_id.

    Unreadable times are set aside (see `quarantined_sales`); of the rest the earliest
    copy of each order is kept; quantity is capped at 12; a price above 1.5 × the base
    price is reset to the discounted base price; a missing discount is recovered from
    price ÷ base (0 when the price was reset); payment and city labels are normalised.
    Products that are unknown keep their price and discount.
    """
    return clean_sales_from_audit(audited_sales(sales_raw, products))


# ---------------------------------------------------------------- products


def audited_products(products: DataFrame) -> DataFrame:
    """Products with `_cost_fix` (missing, or above the price) and `new_cost`.

    The replacement is price × the median valid cost ratio of the category, or of all
    valid rows when the category has none, rounded half up to cents.
    """
    cost, price = F.col("unit_cost_aed"), F.col("base_price_aed")
    valid = cost.isNotNull() & (cost <= price)
    ratios = products.where(valid).select(
        "category", (cost.cast("double") / price.cast("double")).alias("_ratio")
    )
    # one pass computes the medians per category and over all valid rows (`_overall`)
    keyed = ratios.select(F.lit(False).alias("_overall"), "category", "_ratio").unionByName(
        ratios.select(F.lit(True).alias("_overall"), F.lit(None).cast("string").alias("category"), "_ratio")
    )
    medians = exact_median(keyed, ["_overall", "category"], "_ratio")
    by_category = medians.where(~F.col("_overall")).select("category", F.col("median").alias("_cat_ratio"))
    overall = medians.where(F.col("_overall")).select(F.col("median").alias("_all_ratio"))
    # `overall` has at most one row (none when no cost is valid), so it is broadcast
    j = products.join(by_category, "category", "left").join(F.broadcast(overall), F.lit(True), "left")
    ratio = F.coalesce(F.col("_cat_ratio"), F.col("_all_ratio"))
    replacement = round_half_up(price.cast("double") * ratio, 2).cast("decimal(12,2)")
    return j.select(
        *products.columns,
        (~valid).alias("_cost_fix"),
        F.when(cost.isNull(), F.lit("missing_cost")).when(~valid, F.lit("cost_above_price")).alias("_cost_issue"),
        F.when(valid, cost).otherwise(replacement).alias("new_cost"),
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Repair a missing or above-price unit cost; everything else is unchanged."""
    audited = audited_products(products)
    return audited.select(
        *[F.col("new_cost").alias(c) if c == "unit_cost_aed" else F.col(c) for c in products.columns]
    )


# ---------------------------------------------------------------- inventory

INVENTORY_KEY = ["snapshot_date", "product_id", "store_id"]


def audited_inventory(snapshot: DataFrame) -> DataFrame:
    """One row per (snapshot_date, product_id, store_id) with `_copies`, `_stock_issue`
    and `new_stock`.

    The copies of a key reduce to the one with the smallest stock, then reorder point,
    then lead time (`first_rows`). The median of a pair's valid stock is a grouped exact
    median: its buffer holds one count per distinct value, and valid stock has fewer
    than 9999 values, so even a pair with a third of all rows has a small buffer, and it
    combines map-side. Only rows that hold the placeholder are joined to the medians.
    """
    order = [F.col(c).asc_nulls_first() for c in ("stock_on_hand", "reorder_point", "lead_time_days")]
    days = first_rows(snapshot, INVENTORY_KEY, order)
    stock = F.col("stock_on_hand")
    valid = (stock >= 0) & (stock < F.lit(STOCK_PLACEHOLDER))
    placeholder = stock >= F.lit(STOCK_PLACEHOLDER)
    pair = ["product_id", "store_id"]
    medians = days.where(valid).groupBy(*pair).agg(F.median("stock_on_hand").alias("_median"))
    repaired = join_null_safe(days.where(placeholder), medians, pair, "left")
    unchanged = days.where(stock.isNull() | ~placeholder).withColumn("_median", F.lit(None).cast("double"))
    return repaired.unionByName(unchanged).select(
        *snapshot.columns,
        "_copies",
        F.when(stock < 0, F.lit("negative_stock"))
        .when(placeholder, F.lit("extreme_stock"))
        .alias("_stock_issue"),
        F.when(stock < 0, F.lit(0))
        .when(placeholder, F.floor(F.col("_median")).cast("int"))
        .otherwise(stock)
        .alias("new_stock"),
    )


def clean_inventory(snapshot: DataFrame) -> DataFrame:
    """One row per day, product and store; negative stock becomes 0 and the 9999
    placeholder becomes the floor of the pair's median valid stock (NULL if none)."""
    return audited_inventory(snapshot).select(
        *[F.col("new_stock").alias(c) if c == "stock_on_hand" else F.col(c) for c in snapshot.columns]
    )
