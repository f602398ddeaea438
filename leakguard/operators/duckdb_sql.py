"""DuckDB statements stating what each audit returns, over the raw input tables.

Each constant is a self-contained query over views named ``customers``,
``products``, ``shop_orders``, ``order_items`` and ``order_files``. They are an
independent, single-machine restatement of the audit rules, used by the tests to
check the Spark jobs on small tables. They avoid decimal division (DuckDB turns
it into a double) and round percentages with exact integer arithmetic, the same
rule the Spark helpers use.
"""

from __future__ import annotations


def _as_int(expr: str, scale: int) -> str:
    return f"CAST(({expr}) * {10 ** scale} AS HUGEINT)"


def _ratio(num: str, den: str, factor: int, scale: int) -> str:
    """r2(factor * num / den), exact, NULL when den is 0 or NULL."""
    n, d = _as_int(num, scale), _as_int(den, scale)
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE CAST(CAST("
        f"sign({n}) * sign({d}) * ((abs({n}) * {200 * factor} + abs({d})) // (2 * abs({d})))"
        f" AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) END"
    )


def _pct(num: str, den: str, scale: int = 8) -> str:
    return _ratio(num, den, 100, scale)


def _mean(total: str, count: str, scale: int = 2) -> str:
    return _ratio(total, count, 1, scale)


def _r2(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(38,2))"


# --- silver ------------------------------------------------------------------

SILVER_ORDER_ITEMS = """
SELECT order_id, product_id, unit_price_usd, quantity, line_total_usd,
       CAST(unit_price_usd * quantity AS DECIMAL(21,2)) AS expected_linetotal_usd,
       CAST(unit_price_usd * quantity - line_total_usd AS DECIMAL(22,2)) AS line_total_diff_usd,
       CASE WHEN abs(unit_price_usd * quantity - line_total_usd) > 0.01 THEN 'Price Mismatch' ELSE 'Ok' END AS price_status
FROM order_items
"""

SILVER_ORDERS = """
SELECT order_id, customer_id, order_time, payment_method, discount_pct, subtotal_usd, total_usd,
       country, device, source,
       CAST(subtotal_usd * (1 - discount_pct * 0.01) AS DECIMAL(21,8)) AS expected_tota_usd,
       CAST(subtotal_usd * (1 - discount_pct * 0.01) - total_usd AS DECIMAL(22,8)) AS discount_diff_usd,
       CASE WHEN discount_pct < 0 OR discount_pct > 80 THEN 'Invalid_Discount'
            WHEN subtotal_usd * (1 - discount_pct * 0.01) - total_usd > 0.01 THEN 'Discount Mismatch'
            ELSE 'Ok' END AS discount_status
FROM shop_orders
"""

SILVER_PRODUCTS = """
SELECT product_id, category, name, price_usd, cost_usd, margin_usd,
       CAST(price_usd - cost_usd AS DECIMAL(11,2)) AS expected_margin,
       CAST(price_usd - cost_usd - margin_usd AS DECIMAL(12,2)) AS margin_diff_usd,
       CASE WHEN cost_usd > price_usd THEN 'NEGATIVE_MARGIN'
            WHEN abs(price_usd - cost_usd - margin_usd) > 0.01 THEN 'MARGIN_MISMATCH'
            ELSE 'OK' END AS margin_status
FROM products
"""

SILVER_CUSTOMERS = """
SELECT customer_id, name, email, country, age, signup_date, marketing_opt_in FROM customers
"""

# --- gold --------------------------------------------------------------------

GOLD_REVENUE_LEAKAGE_SUMMARY = f"""
WITH s AS (SELECT sum(expected_linetotal_usd) AS e, sum(line_total_usd) AS r FROM ({SILVER_ORDER_ITEMS}))
SELECT current_date AS analysis_date, {_r2('e')} AS total_expected_revenue, {_r2('r')} AS total_realized_revenue,
       {_r2('e - r')} AS revenue_diff, {_pct('e - r', 'r', 2)} AS revenue_leakage_pct
FROM s
"""

_PRODUCT_PAIRS = f"""
SELECT p.product_id, p.name AS product_name, p.category AS product_category, p.cost_usd,
       i.quantity, i.expected_linetotal_usd, i.line_total_usd
FROM ({SILVER_ORDER_ITEMS}) i JOIN products p ON i.product_id = p.product_id
"""

GOLD_PRODUCT_REVENUE_LEAKAGE = f"""
WITH s AS (
  SELECT product_id, product_name, product_category, sum(quantity) AS units,
         sum(expected_linetotal_usd) AS e, sum(line_total_usd) AS r
  FROM ({_PRODUCT_PAIRS}) GROUP BY ALL)
SELECT product_id, product_name, product_category, CAST(units AS BIGINT) AS total_unit_sold,
       {_r2('e')} AS expected_revenue, {_r2('r')} AS realized_revenue, {_r2('e - r')} AS revenue_leakage,
       {_pct('e - r', 'e', 2)} AS revenue_leakage_pct
FROM s
"""

CATEGORY_LEAKAGE = f"""
WITH s AS (
  SELECT product_category, sum(quantity) AS units, sum(expected_linetotal_usd) AS e, sum(line_total_usd) AS r
  FROM ({_PRODUCT_PAIRS}) GROUP BY ALL)
SELECT product_category, CAST(units AS BIGINT) AS total_unit_sold,
       {_r2('e')} AS expected_revenue, {_r2('r')} AS realized_revenue, {_r2('e - r')} AS revenue_leakage,
       {_pct('e - r', 'e', 2)} AS revenue_leakage_pct
FROM s
"""

_DISCOUNT_ABUSE_BODY = f"""
SELECT source, CAST(count(order_id) AS BIGINT) AS total_orders,
       {_mean('sum(discount_pct)', 'count(discount_pct)', 2)} AS avg_discount_pct,
       {_r2('sum(subtotal_usd * discount_pct * 0.01)')} AS total_discount_value_usd,
       {_r2('sum(discount_diff_usd)')} AS discount_leakage_usd,
       CASE WHEN sum(discount_pct) > 40 * count(discount_pct) OR sum(discount_diff_usd) > 1000 THEN 'Yes' ELSE 'No' END
         AS discount_abuse_flag
"""

GOLD_DISCOUNT_ABUSE_ANALYSIS = f"""
{_DISCOUNT_ABUSE_BODY}
FROM ({SILVER_ORDERS}) GROUP BY source
"""

DISCOUNT_ABUSE_BY_SOURCE_FOLDED = f"""
{_DISCOUNT_ABUSE_BODY}
FROM (SELECT * REPLACE (strip_accents(lower(source)) AS source) FROM ({SILVER_ORDERS})) GROUP BY source
"""

_CUSTOMER_SUMS = f"""
SELECT c.customer_id, c.country, count(o.order_id) AS n, sum(o.total_usd) AS t,
       sum(o.subtotal_usd * o.discount_pct * 0.01) AS d, sum(o.discount_diff_usd) AS l,
       count(CASE WHEN o.discount_status <> 'Ok' THEN o.order_id END) AS mismatches
FROM ({SILVER_ORDERS}) o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.country
"""

GOLD_CUSTOMER_RISK_PROFILE = f"""
SELECT customer_id, country, CAST(n AS BIGINT) AS total_orders, {_r2('t')} AS total_revenue,
       {_r2('d')} AS total_discount_received, CAST(mismatches AS BIGINT) AS discount_mismatch_count,
       {_r2('l')} AS total_dis_leakage, {_pct('l', 't', 8)} AS leakage_pct_of_revenue,
       CASE WHEN l > 500 AND n > 5 THEN 'High' WHEN l BETWEEN 100 AND 500 THEN 'Medium' ELSE 'Low' END AS risk_category
FROM ({_CUSTOMER_SUMS})
"""

GOLD_MARGIN_PERFORMANCE = f"""
WITH s AS (
  SELECT product_id, product_name, product_category, sum(quantity) AS units, sum(line_total_usd) AS r,
         sum(cost_usd * quantity) AS c
  FROM ({_PRODUCT_PAIRS}) GROUP BY ALL)
SELECT product_id, product_name, product_category, CAST(units AS BIGINT) AS total_units_sold,
       {_r2('r')} AS total_revenue, {_r2('c')} AS total_cost, {_r2('r - c')} AS gross_profit,
       {_pct('r - c', 'r', 2)} AS gross_margin_pct
FROM s
"""


def _ranked(position: str) -> str:
    return f"""
WITH base AS (
  SELECT customer_id, country, CAST(n AS BIGINT) AS total_orders, {_r2('t')} AS total_revenue,
         {_r2('l')} AS total_leakage
  FROM ({_CUSTOMER_SUMS})),
r AS (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY total_leakage DESC NULLS LAST) AS rk,
         rank() OVER (PARTITION BY country ORDER BY total_leakage ASC NULLS FIRST) AS rk_asc,
         count(*) OVER (PARTITION BY country) AS rows_in_country
  FROM base)
SELECT customer_id, country, total_orders, total_revenue, total_leakage,
       CAST(rk AS INTEGER) AS leakage_rank_in_country,
       CASE WHEN rows_in_country = 1 THEN 0.0
            ELSE CAST(((({position}) - 1) * 20000 + (rows_in_country - 1)) // (2 * (rows_in_country - 1)) AS DOUBLE) / 100.0
       END AS leakage_percentile,
       CASE WHEN rows_in_country > 1 AND (({position}) - 1) * 10 >= 9 * (rows_in_country - 1) THEN 'High'
            WHEN rows_in_country > 1 AND (({position}) - 1) * 10 >= 7 * (rows_in_country - 1) THEN 'Medium'
            ELSE 'Low' END AS risk_category
FROM r
"""


GOLD_CUSTOMER_LEAKAGE_RANKED = _ranked("rk")
GOLD_CUSTOMER_LEAKAGE_RANKED_WORST_HIGH = _ranked("rk_asc")

# --- reports -----------------------------------------------------------------

HIGH_RISK_CUSTOMERS = f"""
SELECT * FROM ({GOLD_CUSTOMER_RISK_PROFILE}) WHERE risk_category = 'High' ORDER BY total_dis_leakage DESC
"""

LOSS_MAKING_PRODUCTS = f"""
SELECT * FROM ({GOLD_MARGIN_PERFORMANCE}) WHERE gross_profit < 0
"""

LOW_MARGIN_PRODUCTS = f"""
SELECT product_name, product_category, total_revenue, gross_margin_pct
FROM ({GOLD_MARGIN_PERFORMANCE}) WHERE gross_margin_pct < 10 ORDER BY gross_margin_pct
"""

MARGIN_DISTRIBUTION = f"""
SELECT CAST(min(gross_margin_pct) AS DECIMAL(38,2)) AS min_margin, CAST(max(gross_margin_pct) AS DECIMAL(38,2)) AS max_margin,
       {_mean('sum(gross_margin_pct)', 'count(gross_margin_pct)', 2)} AS avg_margin
FROM ({GOLD_MARGIN_PERFORMANCE})
"""

TOP_PROFIT_PRODUCTS = f"""
SELECT product_name, gross_profit FROM ({GOLD_MARGIN_PERFORMANCE})
ORDER BY gross_profit DESC NULLS LAST, product_id, product_name NULLS FIRST, product_category NULLS FIRST
LIMIT 10
"""

REVENUE_RECONCILIATION = f"""
SELECT {_r2('sum(total_revenue)')} AS gold_revenue,
       (SELECT {_r2('sum(line_total_usd)')} FROM order_items) AS silver_revenue
FROM ({GOLD_MARGIN_PERFORMANCE})
"""

HIGH_RISK_RANKED_CUSTOMERS = f"""
SELECT * FROM ({GOLD_CUSTOMER_LEAKAGE_RANKED}) WHERE risk_category = 'High'
"""

RISK_BY_COUNTRY = f"""
SELECT country, risk_category, CAST(count(*) AS BIGINT) AS customer_count
FROM ({GOLD_CUSTOMER_LEAKAGE_RANKED}) GROUP BY country, risk_category
ORDER BY country NULLS FIRST, risk_category
"""

HIGH_REVENUE_HIGH_RISK = f"""
WITH g AS ({GOLD_CUSTOMER_LEAKAGE_RANKED})
SELECT customer_id, total_revenue, total_leakage, leakage_percentile, risk_category
FROM g
WHERE risk_category = 'High'
  AND total_revenue * (SELECT count(total_revenue) FROM g) > (SELECT sum(total_revenue) FROM g)
ORDER BY total_leakage DESC
"""

PERCENTILE_RANGE = f"""
SELECT min(leakage_percentile) AS min_percentile, max(leakage_percentile) AS max_percentile
FROM ({GOLD_CUSTOMER_LEAKAGE_RANKED})
"""

TOP_LEAKING_CUSTOMERS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_dis_leakage DESC NULLS LAST, customer_id, country NULLS FIRST) AS INTEGER)
         AS position,
       customer_id, country, total_orders, total_dis_leakage, risk_category
FROM ({GOLD_CUSTOMER_RISK_PROFILE})
ORDER BY position
LIMIT 100
"""

LEAKAGE_PARETO_PRODUCTS = f"""
WITH p AS (
  SELECT product_id, product_name, product_category, revenue_leakage,
         sum(revenue_leakage) OVER (ORDER BY revenue_leakage DESC, product_id NULLS FIRST,
             product_name NULLS FIRST, product_category NULLS FIRST ROWS UNBOUNDED PRECEDING) AS cum,
         sum(revenue_leakage) OVER () AS total
  FROM ({GOLD_PRODUCT_REVENUE_LEAKAGE}) WHERE revenue_leakage > 0)
SELECT product_id, product_name, product_category, revenue_leakage, CAST(cum AS DECIMAL(38,2)) AS cumulative_leakage,
       CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share
FROM p WHERE (cum - revenue_leakage) * 5 < total * 4
"""

# --- bronze quality checks ---------------------------------------------------

DUPLICATE_ORDER_IDS = "SELECT order_id, count(*) AS orderid_cnt FROM shop_orders GROUP BY order_id HAVING count(*) > 1"
DUPLICATE_CUSTOMER_IDS = (
    "SELECT customer_id, count(*) AS customerid_cnt FROM customers GROUP BY customer_id HAVING count(*) > 1"
)
DUPLICATE_PRODUCT_IDS = (
    "SELECT product_id, count(*) AS productid_cnt FROM products GROUP BY product_id HAVING count(*) > 1"
)

ORDERS_WITHOUT_CUSTOMER = """
SELECT DISTINCT o.order_id, o.customer_id
FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE c.customer_id IS NULL
"""

ITEMS_WITHOUT_ORDER = """
SELECT DISTINCT i.order_id FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_id IS NULL
"""

ITEMS_WITHOUT_PRODUCT = """
SELECT DISTINCT i.product_id FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
WHERE p.product_id IS NULL
"""

UNKNOWN_CUSTOMER_IDS = """
SELECT DISTINCT o.customer_id FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE c.customer_id IS NULL
"""

NONPOSITIVE_ITEMS = "SELECT * FROM order_items WHERE quantity <= 0 OR unit_price_usd <= 0 OR line_total_usd <= 0"
NONPOSITIVE_ORDERS = "SELECT * FROM shop_orders WHERE subtotal_usd <= 0 OR total_usd <= 0"
OUT_OF_RANGE_DISCOUNTS = "SELECT * FROM shop_orders WHERE discount_pct < 0 OR discount_pct > 100"

ORDERS_WITHOUT_ITEMS = """
SELECT DISTINCT order_id FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)
"""

DUPLICATE_ORDER_LINES = """
SELECT order_id, product_id, unit_price_usd, quantity, line_total_usd, count(*) AS copies
FROM order_items GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_CUSTOMER_EMAILS = r"""
WITH k AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, customer_id
  FROM customers WHERE email IS NOT NULL)
SELECT email_key, count(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM k WHERE email_key <> '' GROUP BY email_key HAVING count(*) >= 2
"""

COUNTRY_MISMATCH_ORDERS = r"""
SELECT DISTINCT o.order_id, o.customer_id, o.country AS order_country, c.country AS customer_country
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.country IS NOT NULL AND c.country IS NOT NULL
  AND lower(regexp_replace(o.country, '^\s+|\s+$', '', 'g')) <> lower(regexp_replace(c.country, '^\s+|\s+$', '', 'g'))
"""

NORMALIZED_VALUE_VARIANTS = r"""
WITH v AS (
  SELECT 'payment_method' AS column_name, payment_method AS raw_value FROM shop_orders
  UNION ALL SELECT 'device', device FROM shop_orders
  UNION ALL SELECT 'source', source FROM shop_orders
  UNION ALL SELECT 'country', country FROM shop_orders),
c AS (
  SELECT column_name, raw_value, lower(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')) AS normalized_value,
         count(*) AS row_count
  FROM v WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value)
SELECT column_name, normalized_value, raw_value, row_count FROM c
WHERE (column_name, normalized_value) IN (
  SELECT (column_name, normalized_value) FROM c GROUP BY column_name, normalized_value HAVING count(*) >= 2)
"""


def _violations(table: str, cols: str, key: str, limits: dict[str, int]) -> str:
    too_long = "\n".join(
        f"UNION ALL SELECT {cols}, 'too_long', '{c}' FROM {table} WHERE length({c}) > {n}" for c, n in limits.items()
    )
    return f"""
SELECT {cols}, 'null_key' AS problem, CAST(NULL AS VARCHAR) AS column_name FROM {table} WHERE {key} IS NULL
UNION ALL SELECT {cols}, 'repeated_key', NULL FROM {table}
  WHERE {key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)
{too_long}
"""


LOAD_VIOLATIONS_ORDERS = _violations(
    "shop_orders",
    "order_id, customer_id, order_time, payment_method, discount_pct, subtotal_usd, total_usd, country, device, source",
    "order_id",
    {"payment_method": 50, "country": 50, "device": 50, "source": 30},
)
LOAD_VIOLATIONS_CUSTOMERS = _violations(
    "customers",
    "customer_id, name, email, country, age, signup_date, marketing_opt_in",
    "customer_id",
    {"name": 100, "email": 150, "country": 50},
)
LOAD_VIOLATIONS_PRODUCTS = _violations(
    "products",
    "product_id, category, name, price_usd, cost_usd, margin_usd",
    "product_id",
    {"category": 50, "name": 100},
)

# --- analytics ---------------------------------------------------------------

BRONZE_QUALITY_REPORT = f"""
SELECT 'duplicate_order_ids' AS check_name, CAST(count(*) AS BIGINT) AS offending_rows FROM ({DUPLICATE_ORDER_IDS})
UNION ALL SELECT 'duplicate_customer_ids', count(*) FROM ({DUPLICATE_CUSTOMER_IDS})
UNION ALL SELECT 'duplicate_product_ids', count(*) FROM ({DUPLICATE_PRODUCT_IDS})
UNION ALL SELECT 'orders_without_customer', count(*) FROM ({ORDERS_WITHOUT_CUSTOMER})
UNION ALL SELECT 'items_without_order', count(*) FROM ({ITEMS_WITHOUT_ORDER})
UNION ALL SELECT 'items_without_product', count(*) FROM ({ITEMS_WITHOUT_PRODUCT})
UNION ALL SELECT 'unknown_customer_ids', count(*) FROM ({UNKNOWN_CUSTOMER_IDS})
UNION ALL SELECT 'nonpositive_items', count(*) FROM ({NONPOSITIVE_ITEMS})
UNION ALL SELECT 'nonpositive_orders', count(*) FROM ({NONPOSITIVE_ORDERS})
UNION ALL SELECT 'out_of_range_discounts', count(*) FROM ({OUT_OF_RANGE_DISCOUNTS})
"""

MONTHLY_LEAKAGE_TREND = f"""
SELECT CAST(date_trunc('month', order_time) AS DATE) AS month, count(*) AS total_orders,
       {_r2('sum(total_usd)')} AS total_revenue, {_r2('sum(discount_diff_usd)')} AS discount_leakage_usd,
       count(*) FILTER (WHERE discount_status = 'Discount Mismatch') AS mismatch_orders,
       count(*) FILTER (WHERE discount_status = 'Invalid_Discount') AS invalid_discount_orders
FROM ({SILVER_ORDERS}) GROUP BY 1
"""

LEAKAGE_CUBE = f"""
SELECT source, device, payment_method, CAST(grouping(source, device, payment_method) AS INTEGER) AS grouping_level,
       count(*) AS total_orders, {_r2('sum(discount_diff_usd)')} AS discount_leakage_usd
FROM ({SILVER_ORDERS}) GROUP BY CUBE (source, device, payment_method)
"""

SIGNUP_COHORT_LEAKAGE = f"""
SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month, count(DISTINCT c.customer_id) AS customers,
       count(*) AS total_orders, {_r2('sum(o.discount_diff_usd)')} AS total_dis_leakage
FROM ({SILVER_ORDERS}) o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1
"""

CUSTOMER_LEAKAGE_TIMELINE = f"""
SELECT customer_id, order_id, order_time, discount_diff_usd,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       CAST(sum(discount_diff_usd) OVER w AS DECIMAL(38,8)) AS cumulative_leakage_usd
FROM ({SILVER_ORDERS}) WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_time, order_id ROWS UNBOUNDED PRECEDING)
"""

SILVER_STATUS_SUMMARY = f"""
SELECT 'order_items' AS audit, price_status AS status, count(*) AS rows, {_r2('sum(line_total_diff_usd)')} AS net_diff_usd
FROM ({SILVER_ORDER_ITEMS}) GROUP BY ALL
UNION ALL
SELECT 'orders', discount_status, count(*), {_r2('sum(discount_diff_usd)')} FROM ({SILVER_ORDERS}) GROUP BY ALL
UNION ALL
SELECT 'products', margin_status, count(*), {_r2('sum(margin_diff_usd)')} FROM ({SILVER_PRODUCTS}) GROUP BY ALL
"""

ORDER_LINE_RECONCILIATION = """
WITH l AS (SELECT order_id, count(*) AS n, sum(line_total_usd) AS total FROM order_items
           WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.subtotal_usd, CAST(coalesce(l.n, 0) AS BIGINT) AS line_count,
       CAST(l.total AS DECIMAL(38,2)) AS lines_total_usd, CAST(o.subtotal_usd - l.total AS DECIMAL(38,2)) AS diff_usd,
       CASE WHEN coalesce(l.n, 0) = 0 THEN 'No Lines' WHEN abs(o.subtotal_usd - l.total) > 0.01 THEN 'Mismatch'
            ELSE 'Ok' END AS status
FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id
"""

CATALOG_PRICE_DRIFT = """
WITH lines AS (
  SELECT i.product_id, i.unit_price_usd, i.quantity,
         EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id AND p.price_usd = i.unit_price_usd) AS listed
  FROM order_items i WHERE i.product_id IN (SELECT product_id FROM products))
SELECT product_id, count(*) AS line_count, count(unit_price_usd) AS priced_lines,
       count(*) FILTER (WHERE unit_price_usd IS NOT NULL AND NOT listed) AS drifted_lines,
       CAST(coalesce(sum(quantity) FILTER (WHERE unit_price_usd IS NOT NULL AND NOT listed), 0) AS BIGINT) AS drifted_units
FROM lines GROUP BY product_id
"""

STORE_BRONZE_TABLES = """
SELECT 'bronze_customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'bronze_products', count(*) FROM products
UNION ALL SELECT 'bronze_orders', count(*) FROM shop_orders
UNION ALL SELECT 'bronze_order_items', count(*) FROM order_items
"""


# Rows of equal content are counted once before keys are compared; the rest of them are repeats.
CLEAN_BRONZE_TABLES = """
WITH c AS (SELECT *, count(*) AS n FROM customers GROUP BY ALL),
p AS (SELECT *, count(*) AS n FROM products GROUP BY ALL),
o AS (SELECT *, count(*) AS n FROM shop_orders GROUP BY ALL),
c_out AS (SELECT customer_id, n, CASE WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'conflict' ELSE 'accepted' END AS outcome FROM c),
p_out AS (SELECT product_id, n, CASE WHEN count(*) OVER (PARTITION BY product_id) > 1 THEN 'conflict' ELSE 'accepted' END AS outcome FROM p),
o_out AS (
  SELECT order_id, n,
         CASE WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'conflict'
              WHEN subtotal_usd <= 0 OR total_usd <= 0 OR discount_pct < 0 OR discount_pct > 100 THEN 'bad_value'
              WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM c_out WHERE outcome = 'accepted' AND customer_id IS NOT NULL) THEN 'orphan'
              ELSE 'accepted' END AS outcome
  FROM o),
i_out AS (
  SELECT CASE WHEN quantity <= 0 OR unit_price_usd <= 0 OR line_total_usd <= 0 THEN 'bad_value'
              WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM o_out WHERE outcome = 'accepted' AND order_id IS NOT NULL)
                OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM p_out WHERE outcome = 'accepted' AND product_id IS NOT NULL) THEN 'orphan'
              ELSE 'accepted' END AS outcome
  FROM order_items),
each_row AS (
  SELECT 'customers' AS table_name, outcome, 1 AS n FROM c_out UNION ALL SELECT 'customers', 'repeat', n - 1 FROM c_out
  UNION ALL SELECT 'products', outcome, 1 FROM p_out UNION ALL SELECT 'products', 'repeat', n - 1 FROM p_out
  UNION ALL SELECT 'shop_orders', outcome, 1 FROM o_out UNION ALL SELECT 'shop_orders', 'repeat', n - 1 FROM o_out
  UNION ALL SELECT 'order_items', outcome, 1 FROM i_out)
SELECT table_name, outcome, CAST(sum(n) AS BIGINT) AS row_count FROM each_row WHERE n > 0 GROUP BY ALL
"""

DISCOUNTED_ORDER_BURSTS = """
WITH d AS (
  SELECT customer_id, order_id, order_time, subtotal_usd * discount_pct * 0.01 AS discount,
         subtotal_usd * (1 - discount_pct * 0.01) - total_usd AS leak,
         lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time) AS before
  FROM shop_orders WHERE customer_id IS NOT NULL AND discount_pct > 0),
n AS (SELECT *, sum(CASE WHEN order_time < before + INTERVAL 24 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY customer_id ORDER BY order_time) AS burst FROM d)
SELECT customer_id, min(order_time) AS burst_start, max(order_time) AS burst_end, count(DISTINCT order_id) AS discounted_orders,
       CAST(round(sum(discount), 2) AS DECIMAL(38,2)) AS total_discount_usd, CAST(round(sum(leak), 2) AS DECIMAL(38,2)) AS discount_leakage_usd
FROM n GROUP BY customer_id, burst HAVING count(DISTINCT order_id) >= 2
"""
