"""Bronze tables in a catalog namespace, and the audit views over them.

``store_bronze_tables`` writes the four raw tables unchanged as Parquet tables
``bronze_customers``, ``bronze_products``, ``bronze_orders`` and
``bronze_order_items`` in a namespace whose files live under the shared folder.

``register_audit_views`` defines the four silver and six gold views by SQL text.
A view defined from a DataFrame keeps the file listing it was analysed with and
breaks when the table is replaced; a view defined by SQL text is resolved again
on every use, so it always reads the current bronze rows. The SQL states the
same rules as the DataFrame operators, and the tests check that they agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.session import work_dir

DEFAULT_NAMESPACE = "revenue_audit"
BRONZE = {
    "customers": "bronze_customers",
    "products": "bronze_products",
    "shop_orders": "bronze_orders",
    "order_items": "bronze_order_items",
}


def ensure_namespace(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> str:
    location = work_dir(spark, "leakguard", "catalog", f"{namespace}.ns")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    return namespace


def save_table(spark: SparkSession, df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Write ``df`` as table ``namespace.name`` (Parquet files under the shared folder), replacing it.

    Tables are external, with their files at a fixed path: the catalog entry can be
    recreated by any later session, and a rerun overwrites the same folder.
    """
    location = work_dir(spark, "leakguard", "catalog", f"{namespace}.db", name)
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(f"{namespace}.{name}")
    return spark.table(f"{namespace}.{name}")


def store_bronze_tables(spark: SparkSession, tables: dict[str, DataFrame], namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Store the raw tables as bronze tables (replacing earlier runs); one row per table with its row count."""
    ensure_namespace(spark, namespace)
    for source, target in BRONZE.items():
        save_table(spark, tables[source], namespace, target)
    counts = [
        spark.table(f"{namespace}.{t}").agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in BRONZE.values()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def scan(spark: SparkSession, name: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """A whole bronze table (``bronze_*``) or audit view by name, from any session on the same catalog."""
    return spark.table(f"{namespace if name in BRONZE.values() else views_namespace(namespace)}.{name}")


def views_namespace(namespace: str = DEFAULT_NAMESPACE) -> str:
    """Where the audit views lie, apart from stored results of the same names."""
    return f"{namespace}_views"


# --- Spark SQL texts of the audit views ---------------------------------------


def _int(expr: str, scale: int) -> str:
    return f"CAST(CAST(({expr}) AS DECIMAL(38,{scale})) * {10 ** scale} AS DECIMAL(38,0))"


def _ratio(num: str, den: str, factor: int, scale: int) -> str:
    n, d = _int(num, scale), _int(den, scale)
    q = f"((abs({n}) * {200 * factor} + abs({d})) div (2 * abs({d})))"
    return (
        f"CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN CAST(NULL AS DECIMAL(38,2)) ELSE CAST(CAST("
        f"CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END"
    )


def _r2(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(38,2))"


def view_sql(namespace: str = DEFAULT_NAMESPACE) -> dict[str, str]:
    """Name -> SQL text of the ten audit views, in dependency order."""
    views = views_namespace(namespace)
    ns = namespace
    customer_sums = f"""
        SELECT c.customer_id, c.country, sum(o.n) AS n, sum(o.t) AS t, sum(o.d) AS d, sum(o.l) AS l,
               sum(o.mismatches) AS mismatches
        FROM (SELECT customer_id, count(order_id) AS n, sum(total_usd) AS t,
                     sum(subtotal_usd * discount_pct / 100) AS d, sum(discount_diff_usd) AS l,
                     count(CASE WHEN discount_status <> 'Ok' THEN order_id END) AS mismatches
              FROM {views}.silver_orders GROUP BY customer_id) o
        JOIN {views}.silver_customers c ON o.customer_id = c.customer_id
        GROUP BY c.customer_id, c.country"""
    product_sums = f"""
        SELECT p.product_id, p.name AS product_name, p.category AS product_category, sum(i.units) AS units,
               sum(i.e) AS e, sum(i.r) AS r, sum(p.cost_usd * i.units) AS c
        FROM (SELECT product_id, sum(quantity) AS units, sum(expected_linetotal_usd) AS e, sum(line_total_usd) AS r
              FROM {views}.silver_order_items GROUP BY product_id) i
        JOIN {views}.silver_products p ON i.product_id = p.product_id
        GROUP BY p.product_id, p.name, p.category"""
    return {
        "silver_order_items": f"""
            SELECT order_id, product_id, unit_price_usd, quantity, line_total_usd,
                   unit_price_usd * quantity AS expected_linetotal_usd,
                   unit_price_usd * quantity - line_total_usd AS line_total_diff_usd,
                   CASE WHEN abs(unit_price_usd * quantity - line_total_usd) > 0.01 THEN 'Price Mismatch' ELSE 'Ok' END
                     AS price_status
            FROM {ns}.bronze_order_items""",
        "silver_orders": f"""
            SELECT order_id, customer_id, order_time, payment_method, discount_pct, subtotal_usd, total_usd,
                   country, device, source,
                   subtotal_usd * (1 - discount_pct / 100) AS expected_tota_usd,
                   subtotal_usd * (1 - discount_pct / 100) - total_usd AS discount_diff_usd,
                   CASE WHEN discount_pct < 0 OR discount_pct > 80 THEN 'Invalid_Discount'
                        WHEN subtotal_usd * (1 - discount_pct / 100) - total_usd > 0.01 THEN 'Discount Mismatch'
                        ELSE 'Ok' END AS discount_status
            FROM {ns}.bronze_orders""",
        "silver_products": f"""
            SELECT product_id, category, name, price_usd, cost_usd, margin_usd,
                   price_usd - cost_usd AS expected_margin,
                   price_usd - cost_usd - margin_usd AS margin_diff_usd,
                   CASE WHEN cost_usd > price_usd THEN 'NEGATIVE_MARGIN'
                        WHEN abs(price_usd - cost_usd - margin_usd) > 0.01 THEN 'MARGIN_MISMATCH'
                        ELSE 'OK' END AS margin_status
            FROM {ns}.bronze_products""",
        "silver_customers": f"""
            SELECT customer_id, name, email, country, age, signup_date, marketing_opt_in FROM {ns}.bronze_customers""",
        "gold_revenue_leakage_summary": f"""
            SELECT current_date() AS analysis_date, {_r2('e')} AS total_expected_revenue,
                   {_r2('r')} AS total_realized_revenue, {_r2('e - r')} AS revenue_diff,
                   {_ratio('e - r', 'r', 100, 2)} AS revenue_leakage_pct
            FROM (SELECT sum(expected_linetotal_usd) AS e, sum(line_total_usd) AS r FROM {views}.silver_order_items)""",
        "gold_product_revenue_leakage": f"""
            SELECT product_id, product_name, product_category, CAST(units AS BIGINT) AS total_unit_sold,
                   {_r2('e')} AS expected_revenue, {_r2('r')} AS realized_revenue, {_r2('e - r')} AS revenue_leakage,
                   {_ratio('e - r', 'e', 100, 2)} AS revenue_leakage_pct
            FROM ({product_sums})""",
        "gold_discount_abuse_analysis": f"""
            SELECT source, count(order_id) AS total_orders,
                   {_ratio('sum(discount_pct)', 'count(discount_pct)', 1, 2)} AS avg_discount_pct,
                   {_r2('sum(subtotal_usd * discount_pct / 100)')} AS total_discount_value_usd,
                   {_r2('sum(discount_diff_usd)')} AS discount_leakage_usd,
                   CASE WHEN sum(discount_pct) > 40 * count(discount_pct) OR sum(discount_diff_usd) > 1000
                        THEN 'Yes' ELSE 'No' END AS discount_abuse_flag
            FROM {views}.silver_orders GROUP BY source""",
        "gold_customer_risk_profile": f"""
            SELECT customer_id, country, n AS total_orders, {_r2('t')} AS total_revenue,
                   {_r2('d')} AS total_discount_received, mismatches AS discount_mismatch_count,
                   {_r2('l')} AS total_dis_leakage, {_ratio('l', 't', 100, 8)} AS leakage_pct_of_revenue,
                   CASE WHEN l > 500 AND n > 5 THEN 'High' WHEN l BETWEEN 100 AND 500 THEN 'Medium' ELSE 'Low' END
                     AS risk_category
            FROM ({customer_sums})""",
        "gold_margin_performance": f"""
            SELECT product_id, product_name, product_category, CAST(units AS BIGINT) AS total_units_sold,
                   {_r2('r')} AS total_revenue, {_r2('c')} AS total_cost, {_r2('r - c')} AS gross_profit,
                   {_ratio('r - c', 'r', 100, 2)} AS gross_margin_pct
            FROM ({product_sums})""",
        # Customers are ranked by whole dollars within the country, then within each dollar.
        "gold_customer_leakage_ranked": f"""
            WITH totals AS (
                SELECT customer_id, country, n AS total_orders, {_r2('t')} AS total_revenue, {_r2('l')} AS total_leakage
                FROM ({customer_sums})),
            counted AS (
                SELECT country, total_leakage, floor(total_leakage) AS dollar, count(*) AS n
                FROM totals GROUP BY country, total_leakage),
            dollars AS (
                SELECT country, dollar, sum(sum(n)) OVER (PARTITION BY country) AS rows_in_country,
                       coalesce(sum(sum(n)) OVER (PARTITION BY country ORDER BY dollar DESC NULLS LAST
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
                FROM counted GROUP BY country, dollar),
            ranks AS (
                SELECT c.country, c.total_leakage, d.rows_in_country,
                       1 + d.above + coalesce(sum(c.n) OVER (PARTITION BY c.country, c.dollar ORDER BY c.total_leakage DESC
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rk
                FROM counted c JOIN dollars d ON c.country <=> d.country AND c.dollar <=> d.dollar)
            SELECT customer_id, country, total_orders, total_revenue, total_leakage,
                   CAST(rk AS INT) AS leakage_rank_in_country,
                   CASE WHEN rows_in_country = 1 THEN 0.0
                        ELSE CAST(((rk - 1) * 20000 + (rows_in_country - 1)) div (2 * (rows_in_country - 1)) AS DOUBLE) / 100
                   END AS leakage_percentile,
                   CASE WHEN rows_in_country > 1 AND (rk - 1) * 10 >= 9 * (rows_in_country - 1) THEN 'High'
                        WHEN rows_in_country > 1 AND (rk - 1) * 10 >= 7 * (rows_in_country - 1) THEN 'Medium'
                        ELSE 'Low' END AS risk_category
            FROM (SELECT t.*, r.rk, r.rows_in_country
                  FROM totals t JOIN ranks r ON t.country <=> r.country AND t.total_leakage <=> r.total_leakage)""",
    }


def register_audit_views(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Define (or replace) the ten audit views by name; one row per view with its row count."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {views_namespace(namespace)}")
    for name, text in view_sql(namespace).items():
        spark.sql(f"CREATE OR REPLACE VIEW {views_namespace(namespace)}.{name} AS {text}")
    counts = [
        scan(spark, name, namespace).agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
        for name in view_sql(namespace)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
