"""Generator and defect jobs over the given tables.

The injectors take the given raw table as input and dirty it; the generators size
their output from the given tables, so the work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqlens.operators import defects, generate
from souqlens.operators.issues import table_counts
from souqlens.operators.sampling import sample_exact
from souqlens.plans import common
from souqlens.session import new_work_dir
from souqlens.sources.files import write_tables


def sample_products_exact(spark: SparkSession, folder: str, n: int | None = None, seed: int = 42, tag: str = "inventory") -> DataFrame:
    """Exactly n seeded products (half by default), independent of partitioning."""
    products = common.raw(spark, folder, "products").select("product_id")
    return sample_exact(products, "product_id", n, seed, tag).select("product_id", "u")


def inject_missing_cost(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return defects.inject_missing_cost(common.raw(spark, folder, "products"), seed)


def inject_cost_above_price(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return defects.inject_cost_above_price(common.raw(spark, folder, "products"), seed)


def inject_city_variants(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return defects.inject_city_variants(common.raw(spark, folder, "sales_raw"), seed)


def inject_missing_discount(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return defects.inject_missing_discount(common.raw(spark, folder, "sales_raw"), seed)


def inject_duplicate_orders(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return defects.inject_duplicate_orders(common.raw(spark, folder, "sales_raw"), seed)


def inject_corrupt_timestamps(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return defects.inject_corrupt_timestamps(common.raw(spark, folder, "sales_raw"), seed)


def inject_qty_outliers(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return defects.inject_qty_outliers(common.raw(spark, folder, "sales_raw"), seed)


def inject_price_outliers(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return defects.inject_price_outliers(common.raw(spark, folder, "sales_raw"), seed)


def inject_payment_labels(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return defects.inject_payment_labels(common.raw(spark, folder, "sales_raw"), seed)


def inject_negative_stock(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return defects.inject_negative_stock(common.raw(spark, folder, "inventory_snapshot"), seed)


def inject_extreme_stock(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return defects.inject_extreme_stock(common.raw(spark, folder, "inventory_snapshot"), seed)


def _order_count(spark: SparkSession, folder: str) -> int:
    return common.raw(spark, folder, "sales_raw").select("order_id").distinct().count()


def generate_sales_raw(spark: SparkSession, folder: str, n_orders: int = 30000, seed: int = 42) -> DataFrame:
    """Defect-free orders over the given products and stores."""
    return generate.generate_sales_raw(common.raw(spark, folder, "products"), common.raw(spark, folder, "stores"), n_orders, seed)


def generate_inventory_snapshot(spark: SparkSession, folder: str, days: int = 30, seed: int = 42) -> DataFrame:
    """Daily stock for the seeded half of the given products in every given store."""
    return generate.generate_inventory_snapshot(
        common.raw(spark, folder, "products"), common.raw(spark, folder, "stores"), days, seed
    )


def build_raw_dataset(
    spark: SparkSession,
    n_products: int,
    n_orders: int,
    n_campaigns: int,
    days: int = 30,
    seed: int = 42,
    id_width: int = 4,
) -> dict[str, DataFrame]:
    """The five raw tables with every defect injected, as lazy frames. The clean orders are
    stored first, because the defects look at them several times."""
    products_clean = generate.generate_products(spark, n_products, seed, id_width)
    stores = generate.generate_stores(spark)
    stage = write_tables({"orders": generate.generate_sales_raw(products_clean, stores, n_orders, seed)}, new_work_dir(spark, "clean-orders"), "parquet")
    sales = spark.read.parquet(stage["orders"])
    snapshot = generate.generate_inventory_snapshot(products_clean, stores, days, seed)
    return {
        "products": defects.dirty_products(products_clean, seed),
        "stores": stores,
        "sales_raw": defects.dirty_sales(sales, seed),
        "inventory_snapshot": defects.dirty_inventory(snapshot, seed),
        "campaign_plan": generate.generate_campaign_plan(spark, n_campaigns, seed),
    }


def write_raw_dataset(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the raw tables, one folder each, replacing earlier output."""
    return write_tables(tables, out_dir, fmt)


def generate_raw_dataset(
    spark: SparkSession, folder: str, out_dir: str | None = None, seed: int = 42, fmt: str = "parquet"
) -> DataFrame:
    """Whole generator run sized like the given tables; returns rows per written table."""
    out = out_dir or new_work_dir(spark, "generated")
    n_products = common.raw(spark, folder, "products").count()
    n_campaigns = common.raw(spark, folder, "campaign_plan").count()
    tables = build_raw_dataset(spark, n_products, _order_count(spark, folder), n_campaigns, 30, seed, 9)
    paths = write_raw_dataset(tables, out, fmt)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return table_counts({name: reader.load(path) for name, path in paths.items()}).select(
        "table_name", F.col("rows").cast("long").alias("rows")
    )
