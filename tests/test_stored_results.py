"""Results in order, stored deliveries and loads, and samples that only the seed decides."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from leakguard.operators import deliveries, estimates, reports
from leakguard.plans import audit
from leakguard.sources import order_files
from leakguard.sources import tables as src


def test_customers_with_the_largest_leakage_come_first(spark):
    rows = [(i, Decimal(i * 37 % 101), Decimal(1000 + i), "High" if i % 4 else "Low") for i in range(100)]
    table = spark.createDataFrame(rows, "customer_id long, leak decimal(38,2), total_revenue decimal(38,2), risk_category string").repartition(7)
    ranked = table.select("*", F.col("leak").alias("total_leakage"), F.lit(0.0).alias("leakage_percentile"))
    wanted = sorted((r[1] for r in rows if r[3] == "High"), reverse=True)
    assert [r["total_dis_leakage"] for r in reports.high_risk_customers(table.withColumnRenamed("leak", "total_dis_leakage")).collect()] == wanted
    above = sorted((r[1] for r in rows if r[3] == "High" and r[0] > 49), reverse=True)
    assert [r["total_leakage"] for r in reports.high_revenue_high_risk(ranked).collect()] == above


def test_delivery_lag(spark):
    time = dt.datetime.fromisoformat
    rows = [("a", "2025-01-02", "2025-01-01 23:59:58.5"), ("a", "2025-01-02", None), ("a", "2025-01-02", "2025-01-05"), ("a", "2025-01-03", None), ("b", "2025-01-02", "2025-01-02 00:00:00.5")]
    table = spark.createDataFrame(rows, "file_name string, received_at string, order_time string")
    table = table.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("received_at", "order_time")})
    assert sorted(map(tuple, deliveries.delivery_lag_by_file(table).collect())) == [
        ("a", time("2025-01-02"), 3, time("2025-01-01 23:59:58.5"), time("2025-01-05"), 1),
        ("a", time("2025-01-03"), 1, None, None, None),
        ("b", time("2025-01-02"), 1, time("2025-01-02 00:00:00.5"), time("2025-01-02 00:00:00.5"), -1),
    ]


def test_a_second_strict_load_replaces_the_first(spark, small_dir):
    orders = src.orders(spark, small_dir).dropDuplicates(["order_id"]).where("length(source) <= 30")
    namespace = "strict_twice"
    for part in (orders.where("order_id % 2 = 0"), orders):
        stored = audit.strict_load(spark, part, "shop_orders", namespace)
        assert stored.count() == spark.table(f"{namespace}.bronze_orders").count() == part.count()


def test_samples_do_not_depend_on_how_files_are_split(spark, small_dir):
    path = src.table_path(small_dir, "order_items")
    samples = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            samples.append(sorted(map(str, estimates.sample_lines(spark.read.parquet(path), 0.1, 3).collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    lines = spark.read.parquet(path).count()
    assert samples[0] == samples[1] and abs(len(samples[0]) - 0.1 * lines) < 4 * (0.09 * lines) ** 0.5
