"""The product catalog: previews, price distributions and outliers, and feed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqlens.operators.quantiles import exact_quantiles

WHISKER = 1.5


def catalog_preview(catalog: DataFrame, n: int = 50) -> DataFrame:
    """The first n catalog rows ordered by product_id, then every other column."""
    return catalog.orderBy(*[F.col(c).asc_nulls_first() for c in catalog.columns]).limit(n)


def price_distribution(catalog: DataFrame, by: str = "category", value: str = "price_aed") -> DataFrame:
    """Box statistics per group with type-5 quartiles (the box-plot convention).

    Whiskers are the furthest values within 1.5 IQR of the quartiles. Quartiles are
    exact (see `exact_quantiles`); the whisker pass is one aggregation over the
    (group, distinct value) rows joined to the per-group fences.
    """
    values = catalog.where(F.col(by).isNotNull()).select(by, F.col(value).cast("double").alias("_v"))
    q = exact_quantiles(values, [by], "_v", [0.25, 0.5, 0.75], method="type5").select(
        by,
        "n",
        F.col("min"),
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        F.col("max"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(
        by, (F.col("q1") - F.lit(WHISKER) * iqr).alias("_lo"), (F.col("q3") + F.lit(WHISKER) * iqr).alias("_hi")
    )
    whiskers = (
        values.select(by, "_v")
        .distinct()
        .join(fences, by)
        .groupBy(by)
        .agg(
            F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
            F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
        )
    )
    return q.join(whiskers, by).select(
        by, "n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker"
    )


def price_outliers(catalog: DataFrame, by: str = "category", value: str = "price_aed") -> DataFrame:
    """Catalog rows priced beyond the 1.5 IQR fences of their group."""
    stats = price_distribution(catalog, by, value)
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select(
        by, (F.col("q1") - F.lit(WHISKER) * iqr).alias("_lo"), (F.col("q3") + F.lit(WHISKER) * iqr).alias("_hi")
    )
    price = F.col(value).cast("double")
    return (
        catalog.join(fences, by)
        .where((price < F.col("_lo")) | (price > F.col("_hi")))
        .select(
            "product_id",
            by,
            "product",
            price.alias(value),
            F.when(price < F.col("_lo"), F.lit("low")).otherwise(F.lit("high")).alias("side"),
        )
    )


def approx_price_quartiles(
    catalog: DataFrame, by: str = "category", value: str = "price_aed", accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles per group in one pass with a bounded-memory sketch.

    `percentile_approx` returns actual values whose rank error is at most n/accuracy,
    merged from per-task sketches, so no group is ever sorted.
    """
    return (
        catalog.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count(value).alias("n"),
            F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            by,
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def validate_barcodes(catalog: DataFrame) -> DataFrame:
    """Restore lost leading zeros to 13 digits and verify the EAN-13 check digit.

    The weighted sum runs over the 12 payload digits with weights 1, 3, 1, 3, ... from
    the left, as array expressions inside the generated code.
    """
    pairs = catalog.select("product_id", "barcode").distinct()
    code = F.col("barcode")
    is_digits = code.rlike(r"^[0-9]{1,13}\z")
    padded = F.when(is_digits, F.lpad(code, 13, "0"))
    digits = F.transform(F.split(F.substring(padded, 1, 12), ""), lambda d: d.cast("int"))
    weighted = F.aggregate(
        F.transform(digits, lambda d, i: d * F.when(i % 2 == 0, F.lit(1)).otherwise(F.lit(3))),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    check = (F.lit(10) - weighted % 10) % 10
    return pairs.select(
        "product_id",
        "barcode",
        padded.alias("barcode13"),
        (padded.isNotNull() & (F.length(code) < 13)).alias("lost_zeros"),
        F.coalesce(padded.isNotNull() & (F.substring(padded, 13, 1).cast("int") == check), F.lit(False)).alias(
            "check_ok"
        ),
    )


def duplicate_product_names(catalog: DataFrame) -> DataFrame:
    """Display names carried by two or more distinct product ids, with the sorted ids.

    Ids are deduplicated per name with a partial aggregation before the list is built,
    so a name's list holds each id once.
    """
    ids = catalog.where(F.col("product").isNotNull() & F.col("product_id").isNotNull()).select(
        "product", "product_id"
    ).distinct()
    return (
        ids.groupBy("product")
        .agg(F.count(F.lit(1)).alias("n_products"), F.sort_array(F.collect_list("product_id")).alias("product_ids"))
        .where(F.col("n_products") >= 2)
    )


def catalog_price_mismatch(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct catalog prices that differ from the master's base price."""
    pairs = catalog.select("product_id", "price_aed").distinct()
    j = pairs.join(products.select("product_id", "base_price_aed"), "product_id")
    return j.where(F.col("price_aed") != F.col("base_price_aed")).select(
        "product_id",
        "price_aed",
        "base_price_aed",
        (
            F.lit(100.0)
            * (F.col("price_aed").cast("double") - F.col("base_price_aed").cast("double"))
            / F.col("base_price_aed").cast("double")
        ).alias("diff_pct"),
    )


def catalog_duplicate_ids(catalog: DataFrame) -> DataFrame:
    """Product ids the catalog sends more than once, with distinct-row and price counts."""
    whole = F.struct(*[F.col(c) for c in catalog.columns])
    return (
        catalog.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(whole).alias("n_distinct_rows"),
            F.count_distinct("price_aed").alias("n_prices"),
        )
        .where(F.col("n_rows") >= 2)
    )
