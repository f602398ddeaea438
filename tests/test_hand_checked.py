"""Small hand-checked tables covering every status, tier, threshold and NULL rule.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from leakguard import schemas
from leakguard.operators import gold, quality, reports, silver

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def fixture(spark):
    products = spark.createDataFrame(
        [
            (10, "Tools", "Atlas", D("20.00"), D("12.00"), D("8.00")),
            (11, "Toys", "Kite", D("10.00"), D("11.00"), D("0.00")),
            (12, "Toys", "Yoyo", D("5.00"), D("4.75"), D("0.27")),
            (13, "Home", "Lamp", D("30.00"), D("10.00"), D("19.99")),
        ],
        schemas.PRODUCTS,
    )
    items = spark.createDataFrame(
        [
            (100, 10, D("20.00"), 2, D("40.00")),
            (100, 11, D("10.00"), 3, D("29.99")),
            (101, 10, D("20.00"), 1, D("15.00")),
            (102, 12, D("5.00"), 4, D("20.02")),
            (103, 13, D("30.00"), 0, D("0.00")),
            (999, 99, D("7.00"), 1, D("7.00")),
        ],
        schemas.ORDER_ITEMS,
    )
    orders = spark.createDataFrame(
        [
            (100, 1, T0, "card", D("10"), D("100.00"), D("90.00"), "US", "web", "email"),
            (101, 1, T0, "card", D("0"), D("1000.00"), D("400.00"), "US", "web", "email"),
            (102, 2, T0, "card", D("80"), D("500.00"), D("0.00"), "US", "web", "paid"),
            (103, 3, T0, "card", D("85"), D("200.00"), D("30.00"), "US", "web", "paid"),
            (104, 3, T0, "card", D("10"), D("100.00"), D("95.00"), "US", "web", "organic"),
            (105, 4, T0, "card", None, D("50.00"), D("50.00"), "DE", "web", "organic"),
            (106, 9, T0, "card", D("120"), D("10.00"), D("1.00"), "FR", "web", "social"),
        ],
        schemas.ORDERS,
    )
    customers = spark.createDataFrame(
        [(i, f"c{i}", f"c{i}@x.test", c, 30, dt.date(2024, 1, 1), True) for i, c in [(1, "US"), (2, "US"), (3, "US"), (4, "DE"), (5, "DE")]],
        schemas.CUSTOMERS,
    )
    return products, items, orders, customers


def test_silver_statuses(fixture):
    products, items, orders, _ = fixture
    assert [r.margin_status for r in silver.silver_products(products).orderBy("product_id").collect()] == [
        "OK", "NEGATIVE_MARGIN", "MARGIN_MISMATCH", "OK"]
    assert [r.price_status for r in silver.silver_order_items(items).collect()] == [
        "Ok", "Ok", "Price Mismatch", "Price Mismatch", "Ok", "Ok"]
    got = {r.order_id: (r.discount_diff_usd, r.discount_status) for r in silver.silver_orders(orders).collect()}
    assert got[100] == (D("0"), "Ok")
    assert got[101] == (D("600"), "Discount Mismatch")
    assert got[103][1] == "Invalid_Discount"
    assert got[104] == (D("-5"), "Ok")
    assert got[105] == (None, "Ok")


def test_gold_and_reports(spark, fixture):
    products, items, orders, customers = fixture
    s_items = silver.silver_order_items(items)
    g1 = gold.gold_revenue_leakage_summary(s_items, as_of=dt.date(2025, 1, 31)).first()
    assert (g1.total_expected_revenue, g1.total_realized_revenue, g1.revenue_diff, g1.revenue_leakage_pct) == (
        D("117.00"), D("112.01"), D("4.99"), D("4.45"))
    g2 = {r.product_id: r for r in gold.gold_product_revenue_leakage(s_items, products).collect()}
    assert g2[10].revenue_leakage_pct == D("8.33") and g2[12].revenue_leakage_pct == D("-0.10")
    assert g2[13].revenue_leakage_pct is None
    g5 = gold.gold_margin_performance(items, products)
    assert [r.product_id for r in reports.loss_making_products(g5).collect()] == [11]
    assert [r.product_name for r in reports.low_margin_products(g5).collect()] == ["Kite", "Yoyo"]
    dist = reports.margin_distribution(g5).first()
    assert (dist.min_margin, dist.max_margin, dist.avg_margin) == (D("-10.04"), D("34.55"), D("9.87"))
    assert [r.product_name for r in reports.top_profit_products(g5).collect()] == ["Atlas", "Yoyo", "Lamp", "Kite"]
    rec = reports.revenue_reconciliation(g5, s_items).first()
    assert (rec.gold_revenue, rec.silver_revenue) == (D("105.01"), D("112.01"))

    s_orders = silver.silver_orders(orders)
    g3 = {r.source: r for r in gold.gold_discount_abuse_analysis(s_orders).collect()}
    assert g3["email"].discount_abuse_flag == "No" and g3["paid"].discount_abuse_flag == "Yes"
    assert g3["paid"].avg_discount_pct == D("82.50") and g3["social"].discount_abuse_flag == "Yes"
    g4 = {r.customer_id: r for r in gold.gold_customer_risk_profile(s_orders, customers).collect()}
    assert g4[1].risk_category == "Low" and g4[1].leakage_pct_of_revenue == D("122.45")  # above 500, too few orders
    assert g4[2].risk_category == "Medium" and g4[2].leakage_pct_of_revenue is None
    assert g4[4].total_dis_leakage is None and 9 not in g4
    g6 = {r.customer_id: r for r in gold.gold_customer_leakage_ranked(s_orders, customers).collect()}
    assert [(g6[i].leakage_rank_in_country, g6[i].leakage_percentile, g6[i].risk_category) for i in (1, 2, 3, 4)] == [
        (1, 0.0, "Low"), (2, 50.0, "Low"), (3, 100.0, "High"), (1, 0.0, "Low")]
    ranked = gold.gold_customer_leakage_ranked(s_orders, customers)
    assert [tuple(r) for r in reports.risk_by_country(ranked).collect()] == [("DE", "Low", 1), ("US", "High", 1), ("US", "Low", 2)]
    assert reports.high_revenue_high_risk(ranked).count() == 0
    worst = {r.customer_id: r.risk_category for r in gold.gold_customer_leakage_ranked(s_orders, customers, worst_is_high=True).collect()}
    assert worst[1] == "High" and worst[3] == "Low"


def test_quality_checks(fixture):
    products, items, orders, customers = fixture
    assert [tuple(r) for r in quality.orders_without_customer(orders, customers).collect()] == [(106, 9)]
    assert [r.order_id for r in quality.items_without_order(items, orders).collect()] == [999]
    assert [r.product_id for r in quality.items_without_product(items, products).collect()] == [99]
    assert [r.order_id for r in quality.nonpositive_items(items).collect()] == [103]
    assert [r.order_id for r in quality.nonpositive_orders(orders).collect()] == [102]
    assert [r.order_id for r in quality.out_of_range_discounts(orders).collect()] == [106]


def test_tiers_at_thresholds(spark):
    rows = []
    for cust, leak_per_order, n in [(1, D("100.00"), 5), (2, D("100.002"), 5), (3, D("83.335"), 6), (4, D("99.996"), 1)]:
        for k in range(n):
            rows.append((cust * 100 + k, cust, T0, "x", D("0"), leak_per_order, D("0"), "US", "d", "s"))
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_time timestamp_ntz, payment_method string, "
                                   "discount_pct decimal(5,2), subtotal_usd decimal(10,3), total_usd decimal(10,2), "
                                   "country string, device string, source string")
    customers = spark.createDataFrame([(i, "n", "e", "US", 1, dt.date(2024, 1, 1), True) for i in (1, 2, 3, 4)], schemas.CUSTOMERS)
    g4 = {r.customer_id: r for r in gold.gold_customer_risk_profile(silver.silver_orders(orders), customers).collect()}
    assert g4[1].risk_category == "Medium"      # exactly 500
    assert g4[2].risk_category == "Low"         # 500.01 with five orders
    assert g4[3].risk_category == "High"        # 500.01 with six orders
    assert g4[4].total_dis_leakage == D("100.00") and g4[4].risk_category == "Low"  # 99.996 shown as 100.00


def test_ranks_ties_nulls_and_big_country(spark):
    leaks = [D("5.001"), D("5.004"), D("1"), None] + [D(str(i)) for i in range(10, 17)]
    rows = [(i + 1, i + 1, T0, "x", D("0"), v, D("0"), "US", "d", "s") for i, v in enumerate(leaks)]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_time timestamp_ntz, payment_method string, "
                                   "discount_pct decimal(5,2), subtotal_usd decimal(10,3), total_usd decimal(10,2), "
                                   "country string, device string, source string")
    customers = spark.createDataFrame([(i + 1, "n", "e", "US", 1, dt.date(2024, 1, 1), True) for i in range(len(leaks))], schemas.CUSTOMERS)
    g6 = {r.customer_id: r for r in gold.gold_customer_leakage_ranked(silver.silver_orders(orders), customers).collect()}
    assert g6[1].leakage_rank_in_country == g6[2].leakage_rank_in_country == 8  # 5.00 tie
    assert g6[3].leakage_rank_in_country == 10                                  # gap after the tie
    assert g6[4].leakage_rank_in_country == 11 and g6[4].risk_category == "High"  # NULL ranks last
