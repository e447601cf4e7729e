"""Catalog jobs: previews, price statistics and feed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souqlens.operators import catalog as cat
from souqlens.plans import common


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return common.raw(spark, folder, "product_catalog")


def catalog_preview(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The first catalog rows in a fixed order."""
    return cat.catalog_preview(_catalog(spark, folder), n)


def price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of catalog prices per category."""
    return cat.price_distribution(_catalog(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows beyond the whiskers of their category."""
    return cat.price_outliers(_catalog(spark, folder))


def approx_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based quartiles of catalog prices per category."""
    return cat.approx_price_quartiles(_catalog(spark, folder))


def validate_catalog_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Padded barcodes and their EAN-13 check."""
    return cat.validate_barcodes(_catalog(spark, folder))


def duplicate_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names shared by several product ids."""
    return cat.duplicate_product_names(_catalog(spark, folder))


def catalog_price_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog prices that differ from the base price."""
    return cat.catalog_price_mismatch(_catalog(spark, folder), common.raw(spark, folder, "products"))


def catalog_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids the catalog sends more than once."""
    return cat.catalog_duplicate_ids(_catalog(spark, folder))
