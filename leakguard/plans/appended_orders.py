"""Appending delivered orders to a stored table, without repeating a key that it has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import schemas
from leakguard.session import ensure_checkpoint_dir
from leakguard.sources import store

PLACE = ["received_at", "file_name", "line_no"]
FIELDS = schemas.columns("shop_orders")


def create(orders: DataFrame, path: str, buckets: int = store.DEFAULT_BUCKETS) -> None:
    """Store orders, and an index that holds each of their keys once."""
    spark = orders.sparkSession
    store.write_all(orders.select(*FIELDS), f"{path}/orders", "order_id", buckets)
    keys = store.read(spark, f"{path}/orders", ["order_id"]).where("order_id IS NOT NULL").distinct().select(
        "order_id", F.lit(False).alias("delivered"), *(F.lit(None).cast(schemas.ORDER_FILES[c].dataType).alias(c) for c in PLACE)
    )
    version = str(store.manifest(spark, f"{path}/orders").version)
    store.write_all(keys, f"{path}/keys", "order_id", buckets, {"orders_version": version})


def exists(spark: SparkSession, path: str) -> bool:
    return store.exists(spark, f"{path}/keys")


def orders(spark: SparkSession, path: str) -> DataFrame:
    """The stored orders with all rows appended so far."""
    version = int(store.manifest(spark, f"{path}/keys").notes["orders_version"])
    return store.read(spark, f"{path}/orders", version=version)


def append_new(spark: SparkSession, path: str, good_rows: DataFrame) -> DataFrame:
    """Append the delivered rows whose key is new; returns the refused ones and where their key was first seen.

    Deliveries count in order of arrival, then of file name, and their rows in order of line number.
    ``first_seen`` is ``orders``, ``earlier_delivery`` or ``same_delivery``. Only the index is read, in
    the buckets that the delivered keys fall into, never the stored orders. The index remembers the row
    that brought each key, so giving deliveries again appends nothing and repeats their verdicts. A
    delivery that is handed in after a later one finds the keys of that one taken.

    The version of the index names that of the orders. Both therefore take effect at once, and a run that
    stops in between can be repeated.
    """
    ensure_checkpoint_dir(spark)
    good = good_rows.select(*PLACE, *FIELDS).checkpoint()
    firsts = good.groupBy("order_id").agg(F.min(F.struct(*PLACE, *(c for c in FIELDS if c != "order_id"))).alias("row"))
    index = f"{path}/keys"
    buckets = store.touched_buckets(spark, index, good)
    known = store.read(spark, index, numbers=buckets)
    new = firsts.join(known, "order_id", "left_anti").select("order_id", "row.*").checkpoint()
    if not new.isEmpty():
        before = int(store.manifest(spark, index).notes["orders_version"])
        version = store.append(new, f"{path}/orders", to_version=before)
        store.append(new.withColumn("delivered", F.lit(True)), index, notes={"orders_version": str(version)})
    first = store.read(spark, index, numbers=buckets).select("order_id", "delivered", F.struct(*PLACE).alias("first"))
    row = F.struct(*PLACE)
    same_delivery = F.col("first.received_at").eqNullSafe(F.col("received_at")) & F.col("first.file_name").eqNullSafe(F.col("file_name"))
    seen = F.when(~F.col("delivered"), "orders").when(same_delivery, "same_delivery").otherwise("earlier_delivery")
    return good.join(first, "order_id").where(~F.col("delivered") | ~row.eqNullSafe(F.col("first"))).select(
        "file_name", "received_at", "line_no", "order_id", seen.alias("first_seen")
    )
