"""Gold layer: rollups of the silver audits by company, product, channel and customer.

Sums are exact decimals and are rounded once, at the end, to two places (``r2``).
Thresholds are tested on the unrounded sums, except the within-country ranking,
which orders customers by their rounded leakage.

Every join between order lines (or orders) and a dimension aggregates the fact
side by the join key first. The result is the same as aggregating the joined
pairs, because a dimension row with key k pairs with all facts of key k; but the
join then sees one row per key instead of millions, so the hot keys of this data
(the shipping product on a tenth of all lines, the guest customer on 3% of
orders) never skew a join partition, and the map-side partial aggregation does
the heavy lifting before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.functions.money import RESULT, dec, exact_mean, pct, r2, ratio_percentile
from leakguard.functions.text import folded
from leakguard.operators.ranking import rank_in_group
from leakguard.operators.silver import ORDER_OK


def order_discount_value():
    """Discount granted on an order: subtotal x discount / 100, exact (decimal(20,8))."""
    return F.col("subtotal_usd") * F.col("discount_pct") / dec(100)


def gold_revenue_leakage_summary(silver_items: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Company-wide expected against realized line revenue; always exactly one row.

    E and R are the sums of expected and charged line totals over all lines,
    repeats and orphans included. ``revenue_diff`` is r2(E - R) and
    ``revenue_leakage_pct`` is r2(100 (E - R) / R): the percentage is over
    *realized* revenue.
    """
    date_col = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    sums = silver_items.agg(
        F.sum("expected_linetotal_usd").alias("_e"),
        F.sum("line_total_usd").alias("_r"),
    )
    e, r = F.col("_e"), F.col("_r")
    return sums.select(
        date_col.alias("analysis_date"),
        r2(e).alias("total_expected_revenue"),
        r2(r).alias("total_realized_revenue"),
        r2(e - r).alias("revenue_diff"),
        pct(e - r, r, scale=2).alias("revenue_leakage_pct"),
    )


def _line_sums_by_product(silver_items: DataFrame) -> DataFrame:
    """Per product_id: units, expected and realized revenue of its lines (NULL keys dropped)."""
    return (
        silver_items.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("_units"),
            F.sum("expected_linetotal_usd").alias("_e"),
            F.sum("line_total_usd").alias("_r"),
        )
    )


def gold_product_revenue_leakage(silver_items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue leakage per sold product, over expected revenue.

    Each line pairs with every products row of its product_id (a key on k rows
    counts its lines k times); lines of NULL or unknown products drop out. One
    row per (product_id, name, category).
    """
    per_product = _line_sums_by_product(silver_items)
    joined = per_product.join(products.select("product_id", "name", "category"), "product_id", "inner")
    sums = joined.groupBy(
        "product_id", F.col("name").alias("product_name"), F.col("category").alias("product_category")
    ).agg(F.sum("_units").alias("_units"), F.sum("_e").alias("_e"), F.sum("_r").alias("_r"))
    e, r = F.col("_e"), F.col("_r")
    return sums.select(
        "product_id",
        "product_name",
        "product_category",
        F.col("_units").cast("bigint").alias("total_unit_sold"),
        r2(e).alias("expected_revenue"),
        r2(r).alias("realized_revenue"),
        r2(e - r).alias("revenue_leakage"),
        pct(e - r, e, scale=2).alias("revenue_leakage_pct"),
    )


def category_leakage(silver_items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue leakage per product category (as stored), paired like the product rollup."""
    per_product = _line_sums_by_product(silver_items)
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    sums = joined.groupBy(F.col("category").alias("product_category")).agg(
        F.sum("_units").alias("_units"), F.sum("_e").alias("_e"), F.sum("_r").alias("_r")
    )
    e, r = F.col("_e"), F.col("_r")
    return sums.select(
        "product_category",
        F.col("_units").cast("bigint").alias("total_unit_sold"),
        r2(e).alias("expected_revenue"),
        r2(r).alias("realized_revenue"),
        r2(e - r).alias("revenue_leakage"),
        pct(e - r, e, scale=2).alias("revenue_leakage_pct"),
    )


def discount_abuse(silver_orders: DataFrame, group_col, max_avg: Decimal, max_leak: Decimal) -> DataFrame:
    """Channel-level discount measures for any grouping expression of the source."""
    sums = silver_orders.groupBy(group_col.alias("source")).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("discount_pct").alias("_dsum"),
        F.count("discount_pct").alias("_dn"),
        F.sum(order_discount_value()).alias("_d"),
        F.sum("discount_diff_usd").alias("_l"),
    )
    return discount_abuse_measures(sums, max_avg, max_leak)


def discount_abuse_measures(sums: DataFrame, max_avg: Decimal, max_leak: Decimal) -> DataFrame:
    """Turn per-channel sums (_dsum, _dn, _d, _l, total_orders) into the channel measures.

    The flag tests the exact mean (sum > max_avg x count) and the unrounded leakage.
    """
    flag = F.when(
        (F.col("_dsum") > F.lit(max_avg) * F.col("_dn")) | (F.col("_l") > F.lit(max_leak)), "Yes"
    ).otherwise("No")
    return sums.select(
        "source",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        exact_mean(F.col("_dsum"), F.col("_dn"), scale=2).alias("avg_discount_pct"),
        r2(F.col("_d")).alias("total_discount_value_usd"),
        r2(F.col("_l")).alias("discount_leakage_usd"),
        flag.alias("discount_abuse_flag"),
    )


def gold_discount_abuse_analysis(
    silver_orders: DataFrame, max_avg: Decimal = Decimal("40"), max_leak: Decimal = Decimal("1000")
) -> DataFrame:
    """Discount use and leakage per acquisition channel, exactly as stored (NULL is one channel).

    ``discount_abuse_flag`` is 'Yes' when the mean discount exceeds ``max_avg`` or the
    net leakage exceeds ``max_leak``; exactly the threshold is 'No'. The grouping has
    only a handful of keys, so partial aggregation absorbs the skew.
    """
    return discount_abuse(silver_orders, F.col("source"), max_avg, max_leak)


def order_sums_by_customer(silver_orders: DataFrame) -> DataFrame:
    """Per customer_id (NULL dropped): order count, revenue, discount value, leakage, non-Ok orders."""
    return (
        silver_orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("_orders"),
            F.sum("total_usd").alias("_t"),
            F.sum(order_discount_value()).alias("_d"),
            F.sum("discount_diff_usd").alias("_l"),
            F.count(F.when(F.col("discount_status") != ORDER_OK, F.col("order_id"))).alias("_mismatch"),
        )
    )


def customer_order_sums(silver_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order sums per (customer_id, customer country), over order x customer-row pairs.

    NULL and unknown customers drop out; a customer key on k rows counts its
    orders k times, split by the country of each row.
    """
    per_customer = order_sums_by_customer(silver_orders)
    joined = per_customer.join(customers.select("customer_id", "country"), "customer_id", "inner")
    return joined.groupBy("customer_id", "country").agg(
        F.sum("_orders").alias("_orders"),
        F.sum("_t").alias("_t"),
        F.sum("_d").alias("_d"),
        F.sum("_l").alias("_l"),
        F.sum("_mismatch").alias("_mismatch"),
    )


def risk_tier(
    leak: Column, orders: Column, medium: Decimal = Decimal("100"), high: Decimal = Decimal("500"), min_orders: int = 5
) -> Column:
    """The absolute risk tier for an unrounded leakage and a number of orders."""
    return (
        F.when((leak > F.lit(high)) & (orders > F.lit(min_orders)), "High")
        .when(leak.between(F.lit(medium), F.lit(high)), "Medium")
        .otherwise("Low")
    )


def gold_customer_risk_profile(
    silver_orders: DataFrame,
    customers: DataFrame,
    medium: Decimal = Decimal("100"),
    high: Decimal = Decimal("500"),
    min_orders: int = 5,
) -> DataFrame:
    """Revenue, discounts, leakage and an absolute risk tier per ordering customer.

    ``risk_category`` on the unrounded leakage L: 'High' when L > ``high`` and there
    are more than ``min_orders`` orders; 'Medium' when ``medium`` <= L <= ``high``;
    else 'Low'. So a leakage above ``high`` with few orders is 'Low' by design of the tiers.
    ``discount_mismatch_count`` counts every order whose status is not 'Ok',
    invalid discounts included.
    """
    sums = customer_order_sums(silver_orders, customers)
    leak, orders = F.col("_l"), F.col("_orders")
    return sums.select(
        "customer_id",
        "country",
        orders.cast("bigint").alias("total_orders"),
        r2(F.col("_t")).alias("total_revenue"),
        r2(F.col("_d")).alias("total_discount_received"),
        F.col("_mismatch").cast("bigint").alias("discount_mismatch_count"),
        r2(leak).alias("total_dis_leakage"),
        pct(leak, F.col("_t"), scale=8).alias("leakage_pct_of_revenue"),
        risk_tier(leak, orders, medium, high, min_orders).alias("risk_category"),
    )


def gold_margin_performance(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and gross margin per sold product.

    Cost is the paired catalog row's ``cost_usd`` x quantity; per product row that
    equals cost x (sum of the product's quantities), so lines are summed per
    product_id before the join.
    """
    per_product = (
        items.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_units"), F.sum("line_total_usd").alias("_r"))
    )
    joined = per_product.join(products.select("product_id", "name", "category", "cost_usd"), "product_id", "inner")
    sums = joined.groupBy(
        "product_id", F.col("name").alias("product_name"), F.col("category").alias("product_category")
    ).agg(
        F.sum("_units").alias("_units"),
        F.sum("_r").alias("_r"),
        F.sum(F.col("cost_usd") * F.col("_units")).alias("_c"),
    )
    r, c = F.col("_r"), F.col("_c")
    return sums.select(
        "product_id",
        "product_name",
        "product_category",
        F.col("_units").cast("bigint").alias("total_units_sold"),
        r2(r).alias("total_revenue"),
        r2(c).alias("total_cost"),
        r2(r - c).alias("gross_profit"),
        pct(r - c, r, scale=2).alias("gross_margin_pct"),
    )


def customer_leakage_totals(silver_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer, country): order count, rounded revenue and rounded leakage; the rows that get ranked."""
    return _ranked_columns(customer_order_sums(silver_orders, customers))


def _ranked_columns(sums: DataFrame) -> DataFrame:
    return sums.select(
        "customer_id",
        "country",
        F.col("_orders").cast("bigint").alias("total_orders"),
        r2(F.col("_t")).alias("total_revenue"),
        r2(F.col("_l")).alias("total_leakage"),
    )


def customer_leakage_totals_folded(silver_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """As ``customer_leakage_totals``, with spellings of a country that differ in case or accents taken as one.

    Only the distinct spellings are folded; each customer's sums are then added up.
    """
    sums = customer_order_sums(silver_orders, customers)
    spellings = customers.select(F.col("country").alias("_spelling")).distinct().withColumn("_folded", folded(F.col("_spelling")))
    joined = sums.join(spellings, F.col("country").eqNullSafe(F.col("_spelling")))
    return _ranked_columns(
        joined.groupBy("customer_id", F.col("_folded").alias("country")).agg(*[F.sum(c).alias(c) for c in ("_orders", "_t", "_l")])
    )


def gold_customer_leakage_ranked(
    silver_orders: DataFrame,
    customers: DataFrame,
    high: Decimal = Decimal("0.90"),
    medium: Decimal = Decimal("0.70"),
    worst_is_high: bool = False,
    fold_countries: bool = False,
) -> DataFrame:
    """Rank ordering customers by leakage within their country, with a percentile and a relative tier.

    Customers are ranked by their *rounded* total leakage, descending, NULL last;
    ties share a rank. p = (rank - 1) / (rows in country - 1), 0 for a lone row;
    'High' when p >= ``high``, 'Medium' when p >= ``medium``, else 'Low'.

    By default this keeps the established orientation, in which the largest leaker
    of a country gets p = 0 and therefore 'Low'. With ``worst_is_high=True`` p is
    computed from the ascending position instead (NULL leakage counting as the
    smallest), so the largest leaker gets p = 1 and 'High'; the rank is unchanged.

    With ``fold_countries=True`` countries are compared without regard to case or accents.

    Ranks are computed by ``rank_in_group``, which never sorts a whole country in
    one task.
    """
    totals = customer_leakage_totals_folded if fold_countries else customer_leakage_totals
    ranked = rank_in_group(totals(silver_orders, customers), ["country"], "total_leakage")
    position = (F.col("rank_asc") if worst_is_high else F.col("rank_desc")) - 1
    span = F.col("group_rows") - 1
    pos_dec, span_dec = position.cast("decimal(20,0)"), span.cast("decimal(20,0)")
    lone = span == 0  # a lone row has p = 0

    def at_least(threshold: Decimal):
        return F.when(lone, F.lit(threshold <= 0)).otherwise(pos_dec >= F.lit(threshold) * span_dec)

    risk = F.when(at_least(high), "High").when(at_least(medium), "Medium").otherwise("Low")
    return ranked.select(
        "customer_id",
        "country",
        "total_orders",
        "total_revenue",
        "total_leakage",
        F.col("rank_desc").cast("int").alias("leakage_rank_in_country"),
        ratio_percentile(position, span).alias("leakage_percentile"),
        risk.alias("risk_category"),
    )


__all__ = [
    "RESULT",
    "category_leakage",
    "customer_leakage_totals",
    "customer_leakage_totals_folded",
    "customer_order_sums",
    "discount_abuse",
    "discount_abuse_measures",
    "gold_customer_leakage_ranked",
    "gold_customer_risk_profile",
    "gold_discount_abuse_analysis",
    "gold_margin_performance",
    "gold_product_revenue_leakage",
    "gold_revenue_leakage_summary",
    "order_discount_value",
    "order_sums_by_customer",
]
