"""Distinct customers of any range of days, told from a stored sketch for each day and channel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakguard.session import ensure_checkpoint_dir
from leakguard.sources import store

#: 2^14 registers: a standard error of 0.8 %, at 8 to 16 kB for a busy day and a few bytes for a quiet one.
LOG_REGISTERS = 14


def daily_sketches(orders: DataFrame) -> DataFrame:
    """A HyperLogLog sketch of the customers of each day and channel; orders without a time have no day."""
    return orders.where("order_time IS NOT NULL").groupBy(F.to_date("order_time").alias("day"), "source").agg(
        F.hll_sketch_agg("customer_id", LOG_REGISTERS).alias("customers")
    )


def add_orders(spark: SparkSession, path: str, orders: DataFrame) -> None:
    """Add orders to the stored sketches. Those of other days stay as they are; orders added before change nothing."""
    ensure_checkpoint_dir(spark)
    new = daily_sketches(orders)
    if not store.exists(spark, path):
        store.write_all(new, path, "day")
        return
    new = new.checkpoint()
    buckets = store.touched_buckets(spark, path, new)
    stored, days = store.read(spark, path, numbers=buckets), new.select("day").distinct()
    changed = stored.join(days, "day", "left_semi").unionByName(new).groupBy("day", "source").agg(F.hll_union_agg("customers").alias("customers"))
    store.replace_buckets(stored.join(days, "day", "left_anti").unionByName(changed), path, buckets)


def customers_between(sketches: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """About how many customers ordered through each channel from one day to another, both included."""
    return sketches.where(F.col("day").between(first_day, last_day)).groupBy("source").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers")
    ).select(F.lit(first_day).alias("first_day"), F.lit(last_day).alias("last_day"), "source", "approx_customers")


def customers_by_month_range(sketches: DataFrame) -> DataFrame:
    """The same for every range of whole months between the first and the last day stored.

    For each first month, the sketches of the months from there on are merged one after another, so a
    range costs one merge, however long it is.
    """
    span = sketches.agg(F.min(F.trunc("day", "month")).alias("low"), F.max(F.trunc("day", "month")).alias("high")).first()
    month, step = F.col("month"), F.expr("INTERVAL 1 MONTH")
    monthly = sketches.groupBy(F.trunc("day", "month").alias("month"), "source").agg(F.hll_union_agg("customers").alias("customers"))
    begun = monthly.withColumn("first_day", F.explode(F.sequence(F.lit(span["low"]).cast("date"), month, step)))
    onward = Window.partitionBy("first_day", "source").orderBy("month")
    counted = begun.select(
        "first_day", "source", "month",
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(onward.rowsBetween(Window.unboundedPreceding, 0))).cast("double").alias("approx_customers"),
        # The count holds until the channel's next month with orders.
        F.coalesce(F.add_months(F.lead("month").over(onward), -1), F.lit(span["high"]).cast("date")).alias("until"),
    )
    return counted.withColumn("last_month", F.explode(F.sequence(month, F.col("until"), step))).select(
        "first_day", F.last_day("last_month").alias("last_day"), "source", "approx_customers"
    )
