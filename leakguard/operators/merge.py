"""Merging delivered order rows into the stored orders table.

The newest delivered row of an order wins: latest ``received_at``, then the
greatest file name, then the greatest line number. A winner replaces every
stored row of its order id; ids never delivered keep all their rows, repeats
included. The stored table remembers, per order, which delivered row it came
from, so a late-arriving older delivery never overrides a newer one: merging is
order-independent and idempotent, in batch and in streaming alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import schemas
from leakguard.session import ensure_checkpoint_dir
from leakguard.sources import store

FIELDS = schemas.columns("shop_orders")
ORIGIN = ["_src_received_at", "_src_file_name", "_src_line_no"]
STORED = [*FIELDS, *ORIGIN]


def _origin_key(prefix: str = "_src_"):
    return F.struct(F.col(f"{prefix}received_at"), F.col(f"{prefix}file_name"), F.col(f"{prefix}line_no"))


def latest_delivered(good_rows: DataFrame) -> DataFrame:
    """One winning delivered row per order id, with its origin columns."""
    best = good_rows.groupBy("order_id").agg(
        F.max(F.struct("received_at", "file_name", "line_no", *[c for c in FIELDS if c != "order_id"])).alias("w")
    )
    return best.select(
        "order_id",
        *[F.col(f"w.{c}").alias(c) for c in FIELDS if c != "order_id"],
        F.col("w.received_at").alias("_src_received_at"),
        F.col("w.file_name").alias("_src_file_name"),
        F.col("w.line_no").alias("_src_line_no"),
    ).select(*STORED)


def as_stored(orders: DataFrame) -> DataFrame:
    """Orders as loaded, in the stored layout (no delivery origin)."""
    return orders.select(
        *FIELDS,
        F.lit(None).cast("timestamp_ntz").alias("_src_received_at"),
        F.lit(None).cast("string").alias("_src_file_name"),
        F.lit(None).cast("int").alias("_src_line_no"),
    )


def merge_rows(current: DataFrame, winners: DataFrame) -> DataFrame:
    """The merge as a DataFrame: rows of ``current`` after applying ``winners``.

    A winner applies when its order id has no delivered origin yet or an older one.
    """
    applied = changed_orders(current, winners)
    kept = current.join(applied.select("order_id"), "order_id", "left_anti")
    return kept.select(*STORED).unionByName(applied)


def upsert_orders(orders: DataFrame, good_rows: DataFrame) -> DataFrame:
    """The orders table after merging the good delivered rows (pure DataFrame form)."""
    return merge_rows(as_stored(orders), latest_delivered(good_rows)).select(*FIELDS)


def changed_orders(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Winners that would change the stored table (new or newer than what is stored)."""
    origin = current.filter(F.col("_src_received_at").isNotNull()).groupBy("order_id").agg(
        F.max(_origin_key()).alias("_have")
    )
    return winners.join(origin, "order_id", "left").filter(
        F.col("_have").isNull() | (_origin_key() > F.col("_have"))
    ).select(*STORED)


def merge_into_store(spark: SparkSession, path: str, good_rows: DataFrame) -> int:
    """Merge delivered rows into the stored orders table at ``path``; returns the buckets rewritten.

    The deliveries are read once, and only buckets that hold delivered order ids are read.
    """
    ensure_checkpoint_dir(spark)
    winners = latest_delivered(good_rows).checkpoint()
    delivered = store.read(spark, path, STORED, store.touched_buckets(spark, path, winners))
    applied = changed_orders(delivered, winners).checkpoint()
    touched = store.touched_buckets(spark, path, applied)
    if touched:
        affected = store.read(spark, path, STORED, touched)
        store.replace_buckets(affected.join(applied.select("order_id"), "order_id", "left_anti").unionByName(applied), path, touched)
    return len(touched)
