"""Load the shop's CSV exports into typed tables with the declared schemas.

Dialect: comma separator, fields optionally enclosed in double quotes with
doubled inner quotes, ``\\N`` for NULL, one header row; fields bind by position.
Every field is read as text and then cast, because the CSV reader's own boolean
parsing rejects the ``1``/``0`` the exports use. Quoted fields may contain line
breaks, which needs ``multiLine`` (a file is then read by one task), so it is on wherever
a table has text, and off for order lines, which hold numbers alone. Large files of orders
known to have no line breaks can be split among tasks with ``load_orders(..., multi_line=False)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leakguard import schemas

# A value that no export holds: the reader gives NULL for it and for bare empty fields, which are empty text.
READ_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "\u0001", "mode": "PERMISSIVE"}


def read_text_csv(spark: SparkSession, path: str, table: str, multi_line: bool) -> DataFrame:
    """Every field as text, with ``\\N`` as NULL and empty fields as empty text."""
    as_text = StructType([StructField(f.name, StringType()) for f in schemas.SCHEMAS[table].fields])
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).schema(as_text).csv(path)
    return raw.select(*[F.nullif(F.coalesce(F.col(f"`{c}`"), F.lit("")), F.lit("\\N")).alias(c) for c in raw.columns])


def read_typed_csv(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """Read CSV at ``path`` (a file, folder or glob) as the declared schema of ``table``.

    A value that does not fit its column is NULL; ``unparseable_values`` lists them.
    """
    raw = read_text_csv(spark, path, table, multi_line)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.SCHEMAS[table].fields])


def unparseable_values(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """Each value that does not fit its declared column and how often it occurs: column_name, value, n."""
    raw = read_text_csv(spark, path, table, multi_line)
    bad = [
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("value")))
        for f in schemas.SCHEMAS[table].fields
    ]
    return raw.select(F.inline(F.array_compact(F.array(*bad)))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def load_customers(spark: SparkSession, path: str) -> DataFrame:
    return read_typed_csv(spark, path, "customers", multi_line=True)


def load_products(spark: SparkSession, path: str) -> DataFrame:
    return read_typed_csv(spark, path, "products", multi_line=True)


def load_orders(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Without ``multi_line``, files are split, and a row whose text holds a line break is read as two broken ones."""
    return read_typed_csv(spark, path, "shop_orders", multi_line)


def load_order_items(spark: SparkSession, path: str) -> DataFrame:
    return read_typed_csv(spark, path, "order_items")
