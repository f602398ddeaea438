"""Orders that one customer places in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakguard.functions.money import r2
from leakguard.operators.gold import order_discount_value
from leakguard.operators.silver import discount_diff


def discounted_order_bursts(orders: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Bursts of two or more discounted orders of a customer, with their discount and leakage.

    A new burst begins where ``gap_hours`` or more have passed since the order before. Orders within
    one clock hour always belong together, so only hours are put in order: a customer with very many
    orders takes a row for each hour in one task, and the orders themselves stay spread out.
    """
    discounted = orders.where((F.col("discount_pct") > 0) & F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "order_time", F.date_trunc("hour", "order_time").alias("hour"), order_discount_value().alias("discount"), discount_diff().alias("leak")
    )
    in_time = Window.partitionBy("customer_id").orderBy("hour")
    hours = discounted.groupBy("customer_id", "hour").agg(F.min("order_time").alias("first"), F.max("order_time").alias("last"))
    since = F.lag("last").over(in_time)
    begins = since.isNull() | (F.col("first") >= since + F.expr(f"INTERVAL {gap_hours} HOURS"))
    burst = F.last(F.when(F.col("begins"), F.col("first")), ignorenulls=True).over(in_time)
    numbered = hours.withColumn("begins", begins).select("customer_id", "hour", burst.alias("burst_start"))
    totals = discounted.join(numbered, ["customer_id", "hour"]).groupBy("customer_id", "burst_start").agg(
        F.max("order_time").alias("burst_end"),
        F.count_distinct("order_id").alias("discounted_orders"),
        r2(F.sum("discount")).alias("total_discount_usd"),
        r2(F.sum("leak")).alias("discount_leakage_usd"),
    )
    return totals.where("discounted_orders >= 2")
