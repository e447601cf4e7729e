"""Parquet tables of the retailer, one file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souqlens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The declared schema keeps ids as case-sensitive text and money as decimal(12,2);
    Parquet column pruning and filter pushdown still apply to everything built on it.
    """
    schema = schemas.RAW_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read several raw tables at once, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}
