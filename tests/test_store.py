"""Merges into stored tables: nothing is lost, whatever the settings or the moment of a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leakguard.operators import estimates, merge, reports
from leakguard.operators.gold import gold_customer_risk_profile
from leakguard.operators.silver import silver_order_items, silver_orders
from leakguard.plans import audit
from leakguard.session import fresh_dir
from leakguard.sources import csv_files, order_files, store
from leakguard.sources import tables as src
from leakguard.streaming.pipelines import upsert_by_key


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_upserts_without_success_markers(spark):
    setting = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set(setting, "false")
    try:
        path = fresh_dir(spark, "store")
        for i in range(3):
            upsert_by_key(spark, spark.createDataFrame([(i, i)], "k long, v long"), path, ["k"], "k")
        assert rows_of(store.read(spark, path)) == [(0, 0), (1, 1), (2, 2)]
    finally:
        conf.unset(setting)


def test_stop_before_the_switch_changes_nothing(spark, monkeypatch):
    path = fresh_dir(spark, "store")
    store.write_all(spark.range(100).toDF("k"), path, "k", buckets=64)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(store, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            store.replace_buckets(spark.range(0).toDF("k"), path, list(range(64)))
    assert store.read(spark, path).count() == 100


def test_bucket_count_is_kept_and_buckets_can_become_empty(spark):
    path = fresh_dir(spark, "store")
    store.write_all(spark.range(100).toDF("k"), path, "k", buckets=64)
    numbers = store.touched_buckets(spark, path, spark.range(50).toDF("k"))
    inside = store.read(spark, path, numbers=numbers)
    store.replace_buckets(inside.where("k >= 50"), path, numbers)
    assert rows_of(store.read(spark, path)) == [(k,) for k in range(50, 100)]
    store.replace_buckets(inside.limit(0), path, list(range(64)))
    assert store.read(spark, path).isEmpty()
    assert store.read(spark, path, version=1).count() == 100


def test_refresh_after_another_merge_equals_a_full_recompute(spark, small_dir):
    orders, customers = src.orders(spark, small_dir), src.customers(spark, small_dir)
    good = order_files.good_order_rows(order_files.parse_order_lines(src.order_files(spark, small_dir)))
    early, late = good.where("line_no % 2 = 0"), good.where("line_no % 2 = 1")
    base = fresh_dir(spark, "refresh")
    store.write_all(merge.as_stored(orders), f"{base}/orders", "order_id")
    audit.refresh_customer_risk(spark, f"{base}/orders", f"{base}/profiles", early.limit(0), customers)
    merge.merge_into_store(spark, f"{base}/orders", early)
    stored = audit.refresh_customer_risk(spark, f"{base}/orders", f"{base}/profiles", late, customers)
    whole = gold_customer_risk_profile(silver_orders(merge.upsert_orders(orders, good)), customers)
    assert rows_of(stored.fillna("-").fillna(0)) == rows_of(whole.fillna("-").fillna(0))


def test_long_fields_and_second_sixty_are_quarantined(spark):
    fields = '7,1,2025-03-04 03:04:{},card,1.00,5.00,5.00,France,app,"{}"'
    lines = [fields.format("05", "a,b"), fields.format("60", "a"), fields.format("05", "x," * 60_000), "," * 9, fields.format("05", 'a"b')]
    rows = [("f", i + 2, line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "file_name string, line_no int, line string").withColumn(
        "received_at", F.lit("2025-05-01").cast("timestamp_ntz")
    )
    found = {r["line_no"]: r["reason"] for r in order_files.parse_order_lines(table).select("line_no", "reason").collect()}
    assert found == {2: None, 3: "bad_order_time", 4: "too_long_source", 5: "null_order_id", 6: "bad_quoting"}


def test_orders_with_line_breaks_in_text(spark):
    path = fresh_dir(spark, "csv")
    # Made-up orders for the test.
    head = "order_id,customer_id,order_time,payment_method,discount_pct,subtotal_usd,total_usd,country,device,source\n"
    rows = '1,7,2025-01-02 03:04:05,card,10.00,100.00,90.00,US,web,"two\nlines"\n2,7,2025-01-02 03:04:05,"a\r\nb",10.00,100.00,90.00,US,"c\rd",email\n'
    spark.createDataFrame([((head + rows).rstrip("\n"),)], "value string").coalesce(1).write.text(path)
    first, second = csv_files.load_orders(spark, path).orderBy("order_id").collect()
    assert (first["order_id"], first["source"], first["device"]) == (1, "two\nlines", "web")
    assert (second["payment_method"], second["device"], second["source"]) == ("a\r\nb", "c\rd", "email")


def test_csv_with_bare_empty_text_and_bad_values(spark):
    path = fresh_dir(spark, "csv")
    lines = ["customer_id,name,email,country,age,signup_date,marketing_opt_in", '1,,"a\nb, ""c""",\\N,5,2025-01-02,1', "2,x,,France,old,\\N,0"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(path)
    first, second = csv_files.load_customers(spark, path).orderBy("customer_id").collect()
    assert (first["name"], first["email"], first["country"], first["age"], first["marketing_opt_in"]) == ("", 'a\nb, "c"', None, 5, True)
    assert (second["email"], second["age"], second["signup_date"]) == ("", None, None)
    bad = csv_files.unparseable_values(spark, path, "customers", multi_line=True)
    assert rows_of(bad) == [("age", "old", 1)]


def test_intervals_hold_the_exact_sums(spark, small_dir):
    items = silver_order_items(src.order_items(spark, small_dir)).select("expected_linetotal_usd", "line_total_usd").persist()
    e, r = (F.coalesce(F.col(c), F.lit(0)) for c in items.columns)
    exact = items.agg(F.sum(e).alias("expected_revenue"), F.sum(r).alias("realized_revenue"), F.sum(e - r).alias("revenue_diff")).first()
    hits = dict.fromkeys(exact.asDict(), 0)
    for seed in range(200):
        for row in estimates.sampled_revenue_leakage_estimate(items, seed=seed).collect():
            hits[row["measure"]] += row["ci_low"] <= float(exact[row["measure"]]) <= row["ci_high"]
    items.unpersist()
    assert min(hits.values()) >= 180, hits


def test_pareto_rows_come_in_order(spark):
    rows = [(i, f"p{i}", "c", float(i)) for i in range(1, 300)]
    table = spark.createDataFrame(rows, "product_id long, product_name string, product_category string, leak double").select(
        "product_id", "product_name", "product_category", F.col("leak").cast("decimal(38,2)").alias("revenue_leakage")
    )
    ids = [r["product_id"] for r in reports.leakage_pareto_products(table.repartition(7)).collect()]
    assert ids == sorted(ids, reverse=True) and ids[0] == 299
