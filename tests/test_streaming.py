"""Streaming jobs equal their batch definitions, including across a stop and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leakguard.functions.money import r2
from leakguard.operators import merge
from leakguard.operators.silver import silver_orders
from leakguard.sources import order_files, store
from leakguard.sources import tables as src
from leakguard.streaming import pipelines
from tests.compare import normalize


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files, one sub-folder each, so each can be a micro-batch."""
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/p={i:03d}")


@pytest.fixture(scope="module")
def orders(spark, small_dir):
    return src.orders(spark, small_dir)


def test_hourly_and_customer_totals_survive_restart(spark, orders, tmp_path):
    landing = str(tmp_path / "landing")
    _land(orders, landing, 4)
    pattern = landing + "/*/*.parquet"
    hourly_res, hourly_ck = str(tmp_path / "h"), str(tmp_path / "hc")
    cust_res, cust_ck = str(tmp_path / "c"), str(tmp_path / "cc")
    # First run sees only part of the landing folder, the second resumes from the checkpoint.
    first = landing + "/p=00[01]/*.parquet"
    pipelines.stream_leakage_by_source_hourly(spark, first, hourly_res, hourly_ck)
    pipelines.stream_running_customer_leakage(spark, first, cust_res, cust_ck)
    hourly = pipelines.stream_leakage_by_source_hourly(spark, pattern, hourly_res, hourly_ck)
    cust = pipelines.stream_running_customer_leakage(spark, pattern, cust_res, cust_ck)

    audited = silver_orders(orders)
    want_hourly = audited.groupBy(F.window("order_time", "1 hour").alias("w"), "source").agg(
        F.count(F.lit(1)).alias("n"), r2(F.sum("discount_diff_usd")).alias("l")
    ).select("w.start", "w.end", "source", "n", "l")
    assert normalize(hourly.collect()) == normalize(want_hourly.collect())
    want_cust = audited.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)), r2(F.sum("total_usd")), r2(F.sum("discount_diff_usd")), F.max("order_time")
    )
    assert normalize(cust.collect()) == normalize(want_cust.collect())


def test_order_files_stream_equals_batch_merge(spark, odd_dir, tmp_path):
    files = src.order_files(spark, odd_dir)
    landing = str(tmp_path / "files")
    keys = files.select("file_name", "received_at").distinct().orderBy(F.desc("received_at")).collect()
    for i, k in enumerate(keys):  # deliveries land newest first: arrival order must not matter
        files.filter((F.col("file_name") == k[0]) & (F.col("received_at") == k[1])).coalesce(1).write.parquet(
            f"{landing}/d={i:05d}")
    orders = src.orders(spark, odd_dir)
    path = str(tmp_path / "orders")
    store.write_all(merge.as_stored(orders), path, "order_id")
    result = pipelines.stream_order_files(
        spark, landing + "/*/*.parquet", path, str(tmp_path / "q"), str(tmp_path / "ck"), files_per_batch=2
    )
    good = order_files.good_order_rows(order_files.parse_order_lines(files))
    want = merge.upsert_orders(orders, good)
    assert normalize(result.collect()) == normalize(want.collect())
    quality = pipelines.stream_delivery_quality(
        spark, landing + "/*/*.parquet", str(tmp_path / "dq"), str(tmp_path / "dqc"), files_per_batch=3
    )
    parsed = order_files.parse_order_lines(files)
    total_bad = parsed.filter(F.col("reason").isNotNull()).count()
    assert quality.agg(F.sum("bad_rows")).first()[0] == total_bad
    assert quality.agg(F.sum("data_rows")).first()[0] == parsed.count()
    assert quality.count() == len(keys)


def test_waiting_deliveries_do_not_need_a_batch_each(spark, odd_dir, tmp_path):
    files = src.order_files(spark, odd_dir)
    _land(files, f"{tmp_path}/files", 6)
    store.write_all(merge.as_stored(src.orders(spark, odd_dir)), f"{tmp_path}/orders", "order_id")
    landing = f"{tmp_path}/files/*/*.parquet"
    merged = pipelines.stream_order_files(spark, landing, f"{tmp_path}/orders", f"{tmp_path}/bad", f"{tmp_path}/orders-progress")
    quality = pipelines.stream_delivery_quality(spark, landing, f"{tmp_path}/quality", f"{tmp_path}/quality-progress")
    parsed = order_files.parse_order_lines(files)
    assert normalize(merged.collect()) == normalize(merge.upsert_orders(src.orders(spark, odd_dir), order_files.good_order_rows(parsed)).collect())
    assert quality.agg(F.sum("data_rows"), F.sum("bad_rows")).first() == (parsed.count(), parsed.where("reason is not null").count())
    for name in ("orders", "quality"):
        assert len([p for p in (tmp_path / f"{name}-progress" / "commits").iterdir() if p.name.isdigit()]) == 1
