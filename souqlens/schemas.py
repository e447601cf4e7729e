"""Declared schemas of the raw, clean and dashboard tables.

Reading with a declared schema skips inference and keeps ids as text, so barcodes keep
their leading zeros and ids compare exactly.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("base_price_aed", MONEY),
        T.StructField("unit_cost_aed", MONEY),
        T.StructField("tax_rate", T.DoubleType()),
        T.StructField("launch_flag", T.StringType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("fulfillment_type", T.StringType()),
    ]
)

SALES_RAW = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_time", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("selling_price_aed", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("return_flag", T.IntegerType()),
        T.StructField("city_raw", T.StringType()),
    ]
)

INVENTORY_SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("stock_on_hand", T.IntegerType()),
        T.StructField("reorder_point", T.IntegerType()),
        T.StructField("lead_time_days", T.IntegerType()),
    ]
)

CAMPAIGN_PLAN = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("discount_pct", T.IntegerType()),
        T.StructField("promo_budget_aed", T.IntegerType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("barcode", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price_aed", MONEY),
        T.StructField("unit_cost_aed", MONEY),
        T.StructField("tax_rate", T.DoubleType()),
        T.StructField("launch_flag", T.StringType()),
    ]
)

RAW_TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "stores": STORES,
    "sales_raw": SALES_RAW,
    "inventory_snapshot": INVENTORY_SNAPSHOT,
    "campaign_plan": CAMPAIGN_PLAN,
    "product_catalog": PRODUCT_CATALOG,
}

CLEAN_SALES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("selling_price_aed", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("return_flag", T.IntegerType()),
        T.StructField("customer_city", T.StringType()),
    ]
)

DASHBOARD_SALES = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("revenue_aed", T.DoubleType()),
        T.StructField("gross_profit_aed", T.DoubleType()),
    ]
)

DASHBOARD_INVENTORY = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("on_hand_units", T.LongType()),
    ]
)

ISSUE_LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("issue_type", T.StringType()),
        T.StructField("old_value", T.StringType()),
        T.StructField("new_value", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)
