"""Metrics over delivered order files: lateness and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_lag_by_file(good_rows: DataFrame) -> DataFrame:
    """Per delivery (file_name, received_at): good rows, order-time span, and lag of the oldest order.

    ``max_lag_seconds`` is whole seconds from the earliest order time to arrival,
    rounded down (NULL when no order time is known).
    """
    per = good_rows.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("good_rows"),
        F.min("order_time").alias("min_order_time"),
        F.max("order_time").alias("max_order_time"),
    )
    micros = F.expr("timestampdiff(MICROSECOND, min_order_time, received_at)")
    return per.select(
        "file_name",
        "received_at",
        "good_rows",
        "min_order_time",
        "max_order_time",
        F.floor(micros / F.lit(1000000)).cast("bigint").alias("max_lag_seconds"),
    )


def file_redeliveries(order_files: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether every delivery carried the same lines.

    Deliveries are identical exactly when every (line_no, line) pair of the file
    appears in all of its deliveries; that is checked by counting, per pair, the
    deliveries holding it, without gathering any file's lines in one place.
    """
    deliveries = order_files.groupBy("file_name").agg(
        F.countDistinct("received_at").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).filter(F.col("deliveries") >= 2)
    pairs = (
        order_files.join(deliveries.select("file_name"), "file_name", "left_semi")
        .groupBy("file_name", "line_no", "line")
        .agg(F.countDistinct("received_at").alias("_holding"))
    )
    coverage = pairs.join(deliveries.select("file_name", "deliveries"), "file_name").groupBy("file_name").agg(
        F.min(F.col("_holding") == F.col("deliveries")).alias("identical")
    )
    return deliveries.join(coverage, "file_name", "left").select(
        "file_name",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "first_received_at",
        "last_received_at",
        F.coalesce(F.col("identical"), F.lit(True)).alias("identical"),
    )
