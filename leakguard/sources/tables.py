"""Readers for the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leakguard import schemas

TABLE_NAMES = ("customers", "products", "shop_orders", "order_items", "order_files", "new_accounts", "line_feed")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared column order.

    Column selection keeps the scan's ReadSchema to what downstream operators use;
    Catalyst prunes further when only some columns are needed.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*schemas.columns(name))


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customers")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_items")


def order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_files")


def new_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "new_accounts")


def line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "line_feed")
