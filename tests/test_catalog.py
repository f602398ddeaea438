"""Bronze storage, SQL views over it, strict loads and the end-to-end audit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leakguard.plans import audit, jobs
from leakguard.sources import catalog
from leakguard.sources import tables as src
from tests.compare import normalize

VIEWS_TO_JOBS = [
    "silver_order_items", "silver_orders", "silver_products", "silver_customers",
    "gold_product_revenue_leakage", "gold_discount_abuse_analysis", "gold_customer_risk_profile",
    "gold_margin_performance", "gold_customer_leakage_ranked",
]


def test_views_equal_jobs_and_follow_replaced_tables(spark, small_dir, odd_dir):
    stored = {r.table_name: r.row_count for r in jobs.store_bronze_tables(spark, small_dir).collect()}
    assert stored["bronze_orders"] == src.orders(spark, small_dir).count()
    catalog.register_audit_views(spark).collect()
    for name in VIEWS_TO_JOBS:
        assert normalize(catalog.scan(spark.newSession(), name).collect()) == normalize(getattr(jobs, name)(spark, small_dir).collect()), name
    # Replace the bronze tables: the views must read the new rows without being redefined.
    jobs.store_bronze_tables(spark, odd_dir).collect()
    assert catalog.scan(spark, "silver_orders").count() == src.orders(spark, odd_dir).count()
    got = normalize(spark.sql(f"SELECT * FROM {catalog.views_namespace()}.gold_customer_risk_profile").collect())
    assert got == normalize(jobs.gold_customer_risk_profile(spark, odd_dir).collect())


def test_strict_load_refuses_and_keeps_old_table(spark, small_dir):
    clean = src.orders(spark, small_dir).dropDuplicates(["order_id"]).filter(F.length("source") <= 30)
    stored = audit.strict_load(spark, clean, "shop_orders")
    assert stored.count() == clean.count()
    with pytest.raises(audit.StrictLoadError) as err:
        audit.strict_load(spark, src.orders(spark, small_dir), "shop_orders")
    assert set(err.value.counts) <= {"null_key", "repeated_key", "too_long"} and err.value.counts
    assert spark.table(f"{catalog.DEFAULT_NAMESPACE}.bronze_orders").count() == clean.count()


def test_audit_stores_thirty_tables_and_reruns(spark, small_dir):
    first = {r.result_name: r.row_count for r in jobs.revenue_leakage_audit(spark, small_dir).collect()}
    assert len(first) == 30
    second = {r.result_name: r.row_count for r in jobs.revenue_leakage_audit(spark, small_dir).collect()}
    assert first == second
    assert first["gold_customer_risk_profile"] == jobs.gold_customer_risk_profile(spark, small_dir).count()


def test_incremental_refresh_equals_full_recompute(spark, odd_dir):
    from leakguard.operators import gold, merge, silver
    from leakguard.sources import order_files

    first = normalize(jobs.incremental_customer_risk_refresh(spark, odd_dir).collect())
    again = normalize(jobs.incremental_customer_risk_refresh(spark, odd_dir).collect())
    assert first == again
    good = order_files.good_order_rows(order_files.parse_order_lines(src.order_files(spark, odd_dir)))
    merged = merge.upsert_orders(src.orders(spark, odd_dir), good)
    full = gold.gold_customer_risk_profile(silver.silver_orders(merged), src.customers(spark, odd_dir))
    assert first == normalize(full.collect())


def test_refresh_rewrites_only_touched_customers(spark, odd_dir, tmp_path):
    from leakguard.operators import gold, merge, silver
    from leakguard.sources import order_files, store

    orders, customers = src.orders(spark, odd_dir), src.customers(spark, odd_dir)
    good = order_files.good_order_rows(order_files.parse_order_lines(src.order_files(spark, odd_dir)))
    cut = good.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    orders_path, profiles_path = str(tmp_path / "orders"), str(tmp_path / "profiles")
    store.write_all(merge.as_stored(orders), orders_path, "order_id")
    audit.refresh_customer_risk(spark, orders_path, profiles_path, good.filter(F.col("received_at") <= cut), customers)
    refreshed = audit.refresh_customer_risk(spark, orders_path, profiles_path, good, customers)
    full = gold.gold_customer_risk_profile(silver.silver_orders(merge.upsert_orders(orders, good)), customers)
    assert normalize(refreshed.collect()) == normalize(full.collect())
