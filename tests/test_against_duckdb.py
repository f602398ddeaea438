"""Every batch job against its independent DuckDB statement, on clean and dirty tables."""

from __future__ import annotations

import pytest

from leakguard.operators import duckdb_sql as sql
from leakguard.plans import jobs
from tests.compare import assert_matches

CASES = {
    "silver_order_items": sql.SILVER_ORDER_ITEMS,
    "silver_orders": sql.SILVER_ORDERS,
    "silver_products": sql.SILVER_PRODUCTS,
    "silver_customers": sql.SILVER_CUSTOMERS,
    "gold_product_revenue_leakage": sql.GOLD_PRODUCT_REVENUE_LEAKAGE,
    "gold_discount_abuse_analysis": sql.GOLD_DISCOUNT_ABUSE_ANALYSIS,
    "gold_customer_risk_profile": sql.GOLD_CUSTOMER_RISK_PROFILE,
    "gold_margin_performance": sql.GOLD_MARGIN_PERFORMANCE,
    "gold_customer_leakage_ranked": sql.GOLD_CUSTOMER_LEAKAGE_RANKED,
    "gold_customer_leakage_ranked_worst_high": sql.GOLD_CUSTOMER_LEAKAGE_RANKED_WORST_HIGH,
    "category_leakage": sql.CATEGORY_LEAKAGE,
    "high_risk_customers": sql.HIGH_RISK_CUSTOMERS,
    "loss_making_products": sql.LOSS_MAKING_PRODUCTS,
    "low_margin_products": sql.LOW_MARGIN_PRODUCTS,
    "margin_distribution": sql.MARGIN_DISTRIBUTION,
    "top_profit_products": sql.TOP_PROFIT_PRODUCTS,
    "revenue_reconciliation": sql.REVENUE_RECONCILIATION,
    "high_risk_ranked_customers": sql.HIGH_RISK_RANKED_CUSTOMERS,
    "risk_by_country": sql.RISK_BY_COUNTRY,
    "high_revenue_high_risk": sql.HIGH_REVENUE_HIGH_RISK,
    "percentile_range": sql.PERCENTILE_RANGE,
    "top_leaking_customers": sql.TOP_LEAKING_CUSTOMERS,
    "leakage_pareto_products": sql.LEAKAGE_PARETO_PRODUCTS,
    "duplicate_order_ids": sql.DUPLICATE_ORDER_IDS,
    "duplicate_customer_ids": sql.DUPLICATE_CUSTOMER_IDS,
    "duplicate_product_ids": sql.DUPLICATE_PRODUCT_IDS,
    "orders_without_customer": sql.ORDERS_WITHOUT_CUSTOMER,
    "items_without_order": sql.ITEMS_WITHOUT_ORDER,
    "items_without_product": sql.ITEMS_WITHOUT_PRODUCT,
    "unknown_customer_ids": sql.UNKNOWN_CUSTOMER_IDS,
    "nonpositive_items": sql.NONPOSITIVE_ITEMS,
    "nonpositive_orders": sql.NONPOSITIVE_ORDERS,
    "out_of_range_discounts": sql.OUT_OF_RANGE_DISCOUNTS,
    "orders_without_items": sql.ORDERS_WITHOUT_ITEMS,
    "duplicate_order_lines": sql.DUPLICATE_ORDER_LINES,
    "duplicate_customer_emails": sql.DUPLICATE_CUSTOMER_EMAILS,
    "country_mismatch_orders": sql.COUNTRY_MISMATCH_ORDERS,
    "normalized_value_variants": sql.NORMALIZED_VALUE_VARIANTS,
    "load_violations_orders": sql.LOAD_VIOLATIONS_ORDERS,
    "load_violations_customers": sql.LOAD_VIOLATIONS_CUSTOMERS,
    "load_violations_products": sql.LOAD_VIOLATIONS_PRODUCTS,
    "bronze_quality_report": sql.BRONZE_QUALITY_REPORT,
    "monthly_leakage_trend": sql.MONTHLY_LEAKAGE_TREND,
    "leakage_cube": sql.LEAKAGE_CUBE,
    "signup_cohort_leakage": sql.SIGNUP_COHORT_LEAKAGE,
    "customer_leakage_timeline": sql.CUSTOMER_LEAKAGE_TIMELINE,
    "silver_status_summary": sql.SILVER_STATUS_SUMMARY,
    "discount_abuse_by_source_folded": sql.DISCOUNT_ABUSE_BY_SOURCE_FOLDED,
    "order_line_reconciliation": sql.ORDER_LINE_RECONCILIATION,
    "catalog_price_drift": sql.CATALOG_PRICE_DRIFT,
    "clean_bronze_tables": sql.CLEAN_BRONZE_TABLES,
    "discounted_order_bursts": sql.DISCOUNTED_ORDER_BURSTS,
}

ORDERED = {"high_risk_customers", "low_margin_products", "top_profit_products", "risk_by_country"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    assert_matches(getattr(jobs, name)(spark, small_dir), CASES[name], small_dir)


# Tied rows of one customer may be numbered in either order; tests/test_analytics.py checks the timeline there.
TIE_ORDER_FREE = {"customer_leakage_timeline"}


@pytest.mark.parametrize("name", sorted(set(CASES) - TIE_ORDER_FREE))
def test_odd_tables(spark, odd_dir, name):
    assert_matches(getattr(jobs, name)(spark, odd_dir), CASES[name], odd_dir)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_order_is_kept(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_matches(df, CASES[name], small_dir, ordered=name in {"top_profit_products", "risk_by_country"})
