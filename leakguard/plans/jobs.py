"""Runnable audit jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as Parquet datasets named
``customers``, ``products``, ``shop_orders``, ``order_items`` and ``order_files``
(see ``leakguard.sources.tables``). Every job reads the whole tables; nothing is
sampled or capped unless sampling or a top-n is the job's purpose.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from leakguard.operators import (
    analytics,
    bursts,
    corrections,
    deliveries,
    estimates,
    gold,
    identity,
    lookalikes,
    merge,
    model,
    quality,
    reports,
    silver,
)
from leakguard.plans import appended_orders, audit, customer_counts, history
from leakguard.session import work_dir
from leakguard.sources import catalog, files, order_files, store
from leakguard.sources import tables as src


# --- silver -----------------------------------------------------------------

def silver_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line totals recomputed and flagged."""
    return silver.silver_order_items(src.order_items(spark, tables_dir))


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounted order totals recomputed and flagged."""
    return silver.silver_orders(src.orders(spark, tables_dir))


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product margins recomputed and flagged."""
    return silver.silver_products(src.products(spark, tables_dir))


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer master, unchanged."""
    return silver.silver_customers(src.customers(spark, tables_dir))


# --- gold -------------------------------------------------------------------

def gold_revenue_leakage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_revenue_leakage_summary(silver_order_items(spark, tables_dir))


def gold_product_revenue_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_product_revenue_leakage(silver_order_items(spark, tables_dir), src.products(spark, tables_dir))


def gold_discount_abuse_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_discount_abuse_analysis(silver_orders(spark, tables_dir))


def gold_customer_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_customer_risk_profile(silver_orders(spark, tables_dir), src.customers(spark, tables_dir))


def gold_margin_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_margin_performance(src.order_items(spark, tables_dir), src.products(spark, tables_dir))


def gold_customer_leakage_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.gold_customer_leakage_ranked(silver_orders(spark, tables_dir), src.customers(spark, tables_dir))


def gold_customer_leakage_ranked_worst_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The within-country ranking with the percentile turned so the largest leakers are 'High'."""
    return gold.gold_customer_leakage_ranked(
        silver_orders(spark, tables_dir), src.customers(spark, tables_dir), worst_is_high=True
    )


def gold_customer_leakage_ranked_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The within-country ranking with countries compared without regard to case or accents."""
    return gold.gold_customer_leakage_ranked(silver_orders(spark, tables_dir), src.customers(spark, tables_dir), fold_countries=True)


def leakage_by_payment_method_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.leakage_by_payment_method_monthly(silver_orders(spark, tables_dir))


def category_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.category_leakage(silver_order_items(spark, tables_dir), src.products(spark, tables_dir))


# --- reports ----------------------------------------------------------------

def high_risk_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.high_risk_customers(gold_customer_risk_profile(spark, tables_dir))


def loss_making_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.loss_making_products(gold_margin_performance(spark, tables_dir))


def low_margin_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.low_margin_products(gold_margin_performance(spark, tables_dir))


def margin_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.margin_distribution(gold_margin_performance(spark, tables_dir))


def top_profit_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_profit_products(gold_margin_performance(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_reconciliation(gold_margin_performance(spark, tables_dir), silver_order_items(spark, tables_dir))


def high_risk_ranked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.high_risk_ranked_customers(gold_customer_leakage_ranked(spark, tables_dir))


def risk_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_by_country(gold_customer_leakage_ranked(spark, tables_dir))


def high_revenue_high_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, customers = silver_orders(spark, tables_dir), src.customers(spark, tables_dir)
    return reports.high_revenue_high_risk(
        gold.gold_customer_leakage_ranked(orders, customers), gold.customer_leakage_totals(orders, customers)
    )


def percentile_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.percentile_range(gold_customer_leakage_ranked(spark, tables_dir))


def top_leaking_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_leaking_customers(gold_customer_risk_profile(spark, tables_dir))


def leakage_pareto_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.leakage_pareto_products(gold_product_revenue_leakage(spark, tables_dir))


# --- bronze quality checks --------------------------------------------------

def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_order_ids(src.orders(spark, tables_dir))


def duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_customer_ids(src.customers(spark, tables_dir))


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_product_ids(src.products(spark, tables_dir))


def orders_without_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orders_without_customer(src.orders(spark, tables_dir), src.customers(spark, tables_dir))


def items_without_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.items_without_order(src.order_items(spark, tables_dir), src.orders(spark, tables_dir))


def items_without_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.items_without_product(src.order_items(spark, tables_dir), src.products(spark, tables_dir))


def unknown_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_customer_ids(src.orders(spark, tables_dir), src.customers(spark, tables_dir))


def nonpositive_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.nonpositive_items(src.order_items(spark, tables_dir))


def nonpositive_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.nonpositive_orders(src.orders(spark, tables_dir))


def out_of_range_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.out_of_range_discounts(src.orders(spark, tables_dir))


def orders_without_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orders_without_items(src.orders(spark, tables_dir), src.order_items(spark, tables_dir))


def duplicate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_order_lines(src.order_items(spark, tables_dir))


def duplicate_customer_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_customer_emails(src.customers(spark, tables_dir))


def country_mismatch_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.country_mismatch_orders(src.orders(spark, tables_dir), src.customers(spark, tables_dir))


def normalized_value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.normalized_value_variants(src.orders(spark, tables_dir))


def load_violations_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_violations(src.orders(spark, tables_dir), "shop_orders")


def load_violations_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_violations(src.customers(spark, tables_dir), "customers")


def load_violations_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_violations(src.products(spark, tables_dir), "products")


def bronze_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offending-row counts of the ten bronze checks."""
    return quality.bronze_quality_report(
        src.orders(spark, tables_dir),
        src.order_items(spark, tables_dir),
        src.products(spark, tables_dir),
        src.customers(spark, tables_dir),
    )


# --- analytics --------------------------------------------------------------

def monthly_leakage_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_leakage_trend(silver_orders(spark, tables_dir))


def leakage_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.leakage_cube(silver_orders(spark, tables_dir))


def signup_cohort_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.signup_cohort_leakage(silver_orders(spark, tables_dir), src.customers(spark, tables_dir))


def customer_leakage_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.customer_leakage_timeline(silver_orders(spark, tables_dir))


def silver_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.silver_status_summary(
        silver_order_items(spark, tables_dir), silver_orders(spark, tables_dir), silver_products(spark, tables_dir)
    )


def discount_abuse_by_source_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.discount_abuse_by_source_folded(silver_orders(spark, tables_dir))


def order_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.order_line_reconciliation(src.orders(spark, tables_dir), src.order_items(spark, tables_dir))


def catalog_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.catalog_price_drift(src.order_items(spark, tables_dir), src.products(spark, tables_dir))


def monthly_leakage_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_leakage_forecast(silver_orders(spark, tables_dir))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.customer_identity_clusters(src.customers(spark, tables_dir))


def discount_mismatch_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.discount_mismatch_classifier(silver_orders(spark, tables_dir))


# --- estimates --------------------------------------------------------------

def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_customers_by_country(src.orders(spark, tables_dir))


def approx_customers_by_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated customers per channel for every range of months, from stored sketches of each day."""
    path = _stored_for(spark, tables_dir, "customer_counts", "shop_orders")
    if not store.exists(spark, path):
        customer_counts.add_orders(spark, path, src.orders(spark, tables_dir))
    return customer_counts.customers_by_month_range(store.read(spark, path))


def approx_order_leakage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_order_leakage_quantiles(silver_orders(spark, tables_dir))


def sampled_revenue_leakage_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = estimates.sample_lines(spark.read.parquet(src.table_path(tables_dir, "order_items")))
    return estimates.sampled_revenue_leakage_estimate(silver.silver_order_items(lines), drawn=True)


def approx_top_products_by_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_top_products_by_lines(src.order_items(spark, tables_dir))


# --- deliveries, merges and stored results ------------------------------------

def _parsed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_files.parse_order_lines(src.order_files(spark, tables_dir))


def _dataset_key(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def ingest_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every delivered order line; store good rows as a typed table and bad ones in a quarantine.

    Returns the stored good rows. Both tables are replaced on each run.
    """
    path = work_dir(spark, "leakguard", "ingest", _dataset_key(tables_dir))
    return audit.ingest_deliveries(spark, _parsed_deliveries(spark, tables_dir), path)


def delivery_lag_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.delivery_lag_by_file(order_files.good_order_rows(_parsed_deliveries(spark, tables_dir)))


def file_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.file_redeliveries(src.order_files(spark, tables_dir))


def _stored_for(spark: SparkSession, tables_dir: str, kind: str, *inputs: str) -> str:
    """Where what is derived from the input tables is stored; a reloaded table gets a new place."""
    state = files.state_of(spark, *(src.table_path(tables_dir, name) for name in inputs))
    return work_dir(spark, "leakguard", kind, f"{_dataset_key(tables_dir)}-{state}")


def ensure_orders_store(spark: SparkSession, tables_dir: str) -> str:
    """The stored, bucketed orders table for this dataset, created from shop_orders when absent."""
    path = _stored_for(spark, tables_dir, "orders", "shop_orders")
    if not store.exists(spark, path):
        store.write_all(merge.as_stored(src.orders(spark, tables_dir)), path, "order_id")
    return path


def upsert_orders_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the good delivered rows into the stored orders table in place; return the table."""
    path = ensure_orders_store(spark, tables_dir)
    good = order_files.good_order_rows(_parsed_deliveries(spark, tables_dir))
    merge.merge_into_store(spark, path, good)
    return store.read(spark, path, merge.FIELDS)


def store_bronze_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the four raw tables as bronze tables in the audit namespace; row count per table."""
    tables = {name: src.read_table(spark, tables_dir, name) for name in catalog.BRONZE}
    return catalog.store_bronze_tables(spark, tables)


def register_audit_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store bronze tables, then define the ten audit views over them; row count per view."""
    store_bronze_tables(spark, tables_dir).collect()
    return catalog.register_audit_views(spark)


def scan(spark: SparkSession, tables_dir: str, name: str = "gold_product_revenue_leakage") -> DataFrame:
    """Store the bronze tables, define the audit views, and read one by name from a session of its own."""
    register_audit_views(spark, tables_dir).collect()
    return catalog.scan(spark.newSession(), name)


def strict_load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store shop_orders as the bronze orders table only if no row breaks the key and length rules."""
    return audit.strict_load(spark, src.orders(spark, tables_dir), "shop_orders")


def revenue_leakage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole audit and store each of the 30 results as a table; row count per result."""
    tables = {name: src.read_table(spark, tables_dir, name) for name in ("customers", "products", "shop_orders", "order_items")}
    return audit.revenue_leakage_audit(spark, tables)


def incremental_customer_risk_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge deliveries and refresh the stored customer risk profiles of the customers they touch."""
    path = ensure_orders_store(spark, tables_dir)
    profiles = _stored_for(spark, tables_dir, "risk_profiles", "shop_orders", "customers")
    good = order_files.good_order_rows(_parsed_deliveries(spark, tables_dir))
    return audit.refresh_customer_risk(spark, path, profiles, good, src.customers(spark, tables_dir))


def customer_risk_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extend the stored history of risk tiers by all deliveries it has not seen; return it whole."""
    base = _stored_for(spark, tables_dir, "risk_history", "shop_orders", "customers")
    if not store.exists(spark, f"{base}/orders"):
        store.write_all(merge.as_stored(src.orders(spark, tables_dir)), f"{base}/orders", "order_id")
    good = order_files.good_order_rows(_parsed_deliveries(spark, tables_dir))
    return history.refresh_risk_history(spark, f"{base}/orders", f"{base}/tiers", good, src.customers(spark, tables_dir))


def delivery_leakage_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much leakage each order delivery corrects, and how much its new orders add."""
    good = order_files.good_order_rows(_parsed_deliveries(spark, tables_dir))
    return corrections.delivery_leakage_corrections(src.orders(spark, tables_dir), good)


def appended_order_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append delivered orders with new keys to the stored orders; list those whose key was there before."""
    path = _stored_for(spark, tables_dir, "appended_orders", "shop_orders")
    if not appended_orders.exists(spark, path):
        appended_orders.create(src.orders(spark, tables_dir), path)
    return appended_orders.append_new(spark, path, order_files.good_order_rows(_parsed_deliveries(spark, tables_dir)))


def clean_bronze_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the rows of the raw tables that are fit for the audit, and the others apart; rows per outcome."""
    tables = {name: src.read_table(spark, tables_dir, name) for name in ("customers", "products", "shop_orders", "order_items")}
    return audit.clean_tables(spark, tables, work_dir(spark, "leakguard", "clean", _dataset_key(tables_dir)))


# --- accounts and habits of one person ------------------------------------------

def likely_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts, old or new, whose names and addresses differ by a typing error at most."""
    accounts = src.customers(spark, tables_dir).unionByName(src.new_accounts(spark, tables_dir))
    return lookalikes.likely_duplicate_customers(accounts)


def discounted_order_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounted orders that a customer placed in quick succession."""
    return bursts.discounted_order_bursts(src.orders(spark, tables_dir))
