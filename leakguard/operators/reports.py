"""Reports over the gold rollups.

Filters are applied after ranking, never before. Global means that a report
compares rows against are computed by scalar subqueries (``DataFrame.scalar``):
Spark evaluates them once as a separate job and feeds one value into the filter,
so nothing is collected to the driver and no cross join is planned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakguard.functions.money import RESULT, exact_mean, r2
from leakguard.operators.ranking import prefix_sums


def high_risk_customers(risk_profile: DataFrame) -> DataFrame:
    """Customers with the absolute 'High' tier, largest leakage first."""
    return risk_profile.filter(F.col("risk_category") == "High").orderBy(F.col("total_dis_leakage").desc())


def loss_making_products(margins: DataFrame) -> DataFrame:
    """Sold products whose gross profit is negative (NULL and zero are not listed)."""
    return margins.filter(F.col("gross_profit") < 0)


def low_margin_products(margins: DataFrame, below: Decimal = Decimal("10")) -> DataFrame:
    """Products with a rounded gross margin under ``below`` percent, thinnest first."""
    return (
        margins.filter(F.col("gross_margin_pct") < F.lit(below))
        .select("product_name", "product_category", "total_revenue", "gross_margin_pct")
        .orderBy(F.col("gross_margin_pct").asc())
    )


def margin_distribution(margins: DataFrame) -> DataFrame:
    """Lowest, highest and mean of the rounded product margins; one row (NULLs when empty).

    The mean is the exact mean of the already rounded percentages, rounded once.
    """
    m = F.col("gross_margin_pct")
    return margins.agg(
        F.min(m).cast(RESULT).alias("min_margin"),
        F.max(m).cast(RESULT).alias("max_margin"),
        exact_mean(F.sum(m), F.count(m), scale=2).alias("avg_margin"),
    )


def top_profit_products(margins: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest gross profit; ties broken by product key, name, category."""
    return (
        margins.orderBy(
            F.col("gross_profit").desc_nulls_last(),
            F.col("product_id").asc(),
            F.col("product_name").asc(),
            F.col("product_category").asc(),
        )
        .limit(n)
        .select("product_name", "gross_profit")
    )


def revenue_reconciliation(margins: DataFrame, silver_items: DataFrame) -> DataFrame:
    """Revenue summed over per-product margins beside all line revenue; one row.

    The two differ when lines name unknown or NULL products (dropped by the
    product join) or products whose key repeats (counted more than once).
    """
    silver_revenue = silver_items.agg(r2(F.sum("line_total_usd"))).scalar()
    return margins.agg(
        r2(F.sum("total_revenue")).alias("gold_revenue"),
        silver_revenue.alias("silver_revenue"),
    )


def high_risk_ranked_customers(ranked: DataFrame) -> DataFrame:
    """Customers whose within-country percentile puts them in the relative 'High' tier."""
    return ranked.filter(F.col("risk_category") == "High")


def risk_by_country(ranked: DataFrame) -> DataFrame:
    """How relative risk tiers spread over countries, sorted by country then tier."""
    return (
        ranked.groupBy("country", "risk_category")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.col("country").asc_nulls_first(), F.col("risk_category").asc())
    )


def high_revenue_high_risk(ranked: DataFrame, unranked: DataFrame | None = None) -> DataFrame:
    """'High' tier customers whose revenue exceeds the exact mean revenue of all ranked rows.

    revenue > sum / count is tested as revenue x count > sum, so the mean is never
    rounded; both come from one scalar subquery. The mean does not depend on the
    ranks, so a caller holding the rows before ranking (``unranked``, the same rows)
    can pass them and spare the subquery a second ranking.
    """
    stats = (unranked if unranked is not None else ranked).agg(
        F.struct(F.sum("total_revenue").alias("total"), F.count("total_revenue").alias("n")).alias("s")
    ).scalar()
    above = F.col("total_revenue") * stats.getField("n") > stats.getField("total")
    return (
        ranked.filter((F.col("risk_category") == "High") & above)
        .select("customer_id", "total_revenue", "total_leakage", "leakage_percentile", "risk_category")
        .orderBy(F.col("total_leakage").desc())
    )


def percentile_range(ranked: DataFrame) -> DataFrame:
    """Smallest and largest leakage percentile over all ranked customers; one row."""
    return ranked.agg(
        F.min("leakage_percentile").alias("min_percentile"),
        F.max("leakage_percentile").alias("max_percentile"),
    )


def top_leaking_customers(risk_profile: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customer profiles with the largest rounded leakage, numbered 1..n.

    Order: leakage descending (NULL last), customer_id, country (NULL first). The
    top-n is a TakeOrderedAndProject (n rows per partition, merged), so only n rows
    are ever numbered.
    """
    order = [
        F.col("total_dis_leakage").desc_nulls_last(),
        F.col("customer_id").asc(),
        F.col("country").asc_nulls_first(),
    ]
    top = risk_profile.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "customer_id",
        "country",
        "total_orders",
        "total_dis_leakage",
        "risk_category",
    )


def leakage_pareto_products(product_leakage: DataFrame, share: Decimal = Decimal("0.8")) -> DataFrame:
    """The fewest products that together hold ``share`` of all positive product leakage.

    Products with positive leakage are ordered by leakage descending, then key,
    name and category; rows are kept up to and including the first whose
    cumulative share reaches ``share``. The running sum is a distributed prefix
    sum (``prefix_sums``), not a single-partition window.
    """
    positive = product_leakage.filter(F.col("revenue_leakage") > 0).select(
        "product_id", "product_name", "product_category", "revenue_leakage"
    )
    total = positive.agg(F.sum("revenue_leakage")).scalar()
    order = [
        F.col("revenue_leakage").desc(),
        F.col("product_id").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(),
        F.col("product_category").asc_nulls_first(),
    ]
    running = prefix_sums(positive, [], order, {"cumulative_leakage": F.col("revenue_leakage")})
    before = F.col("cumulative_leakage") - F.col("revenue_leakage")
    return running.filter(before < F.lit(share) * total).orderBy(*order).select(
        "product_id",
        "product_name",
        "product_category",
        "revenue_leakage",
        F.col("cumulative_leakage").cast(RESULT).alias("cumulative_leakage"),
        (F.col("cumulative_leakage").cast("double") / total.cast("double")).alias("cumulative_share"),
    )
