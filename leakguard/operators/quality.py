"""Bronze data-quality checks. Each returns the offending rows; empty output is a pass.

The orphan checks are anti-joins. A NULL key matches nothing, so it is reported
as an orphan, the way an outer join followed by an IS NULL test reports it.
Both sides are reduced to their distinct keys before the join, so a key that
repeats millions of times (a popular product, the guest customer) is one row by
the time it is shuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard import schemas
from leakguard.functions.text import normalized


def duplicate_keys(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Key values held by more than one row, with the number of rows holding each."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    return duplicate_keys(orders, "order_id", "orderid_cnt")


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    return duplicate_keys(customers, "customer_id", "customerid_cnt")


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    return duplicate_keys(products, "product_id", "productid_cnt")


def missing_keys(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Distinct values of ``key`` on ``child`` that equal no ``parent_key`` on ``parent`` (NULL included)."""
    parent_key = parent_key or key
    known = parent.select(F.col(parent_key).alias(key)).distinct()
    return child.select(key).distinct().join(known, key, "left_anti")


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_id) of orders whose customer is not in the master.

    The unknown customer ids are found on distinct keys first; the orders are then
    semi-joined to that (small) set, plus the orders with a NULL customer.
    """
    unknown = missing_keys(orders, customers, "customer_id").filter(F.col("customer_id").isNotNull())
    pairs = orders.select("order_id", "customer_id")
    with_unknown = pairs.join(unknown, "customer_id", "left_semi")
    with_null = pairs.filter(F.col("customer_id").isNull())
    return with_unknown.select("order_id", "customer_id").unionByName(with_null).distinct()


def items_without_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    return missing_keys(items, orders, "order_id")


def items_without_product(items: DataFrame, products: DataFrame) -> DataFrame:
    return missing_keys(items, products, "product_id")


def unknown_customer_ids(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return missing_keys(orders, customers, "customer_id")


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct order ids of orders that no order line refers to."""
    line_orders = items.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return orders.select("order_id").distinct().join(line_orders, "order_id", "left_anti")


def nonpositive(*columns: str) -> Column:
    """Is any of the columns zero or negative? A NULL is neither."""
    return F.coalesce(F.least(*columns) <= 0, F.lit(False))


def bad_discount(low: Decimal = Decimal("0"), high: Decimal = Decimal("100")) -> Column:
    """Does the discount lie outside [low, high]? The bounds themselves are in range."""
    return (F.col("discount_pct") < F.lit(low)) | (F.col("discount_pct") > F.lit(high))


def nonpositive_items(items: DataFrame) -> DataFrame:
    """Lines whose quantity, unit price or line total is zero or negative (NULL satisfies none)."""
    return items.filter(
        (F.col("quantity") <= 0) | (F.col("unit_price_usd") <= 0) | (F.col("line_total_usd") <= 0)
    )


def nonpositive_orders(orders: DataFrame) -> DataFrame:
    """Orders whose subtotal or total is zero or negative."""
    return orders.filter((F.col("subtotal_usd") <= 0) | (F.col("total_usd") <= 0))


def out_of_range_discounts(orders: DataFrame, low: Decimal = Decimal("0"), high: Decimal = Decimal("100")) -> DataFrame:
    """Orders whose discount lies outside [low, high]; the bounds themselves are in range."""
    return orders.filter(bad_discount(low, high))


def duplicate_order_lines(items: DataFrame) -> DataFrame:
    """Lines occurring more than once, identical in all five columns (NULL equals NULL)."""
    cols = schemas.columns("order_items")
    return items.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def email_key(col="email"):
    """Trimmed, lower-cased email; NULL for a missing or blank address."""
    key = normalized(F.col(col))
    return F.when(key != "", key)


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Email keys held by two or more distinct customer accounts, with the sorted account ids.

    (key, customer) pairs are de-duplicated in a distributed step before they are
    gathered per key.
    """
    pairs = customers.select(email_key().alias("email_key"), "customer_id").filter(
        F.col("email_key").isNotNull() & F.col("customer_id").isNotNull()
    ).distinct()
    grouped = pairs.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
    )
    return grouped.filter(F.col("customer_count") >= 2)


def country_mismatch_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders shipped to a country other than the ordering customer's own.

    Countries compare after trimming and lower-casing (accents still count); a
    NULL on either side is not a mismatch. Customers contribute their distinct
    (id, country) pairs, and the guest account with no country drops out before
    the join.
    """
    cust = (
        customers.filter(F.col("country").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", F.col("country").alias("customer_country"))
        .distinct()
    )
    ords = orders.filter(F.col("country").isNotNull() & F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", F.col("country").alias("order_country")
    )
    pairs = ords.join(cust, "customer_id", "inner")
    return (
        pairs.filter(normalized(F.col("order_country")) != normalized(F.col("customer_country")))
        .select("order_id", "customer_id", "order_country", "customer_country")
        .distinct()
    )


def normalized_value_variants(
    orders: DataFrame, columns: tuple[str, ...] = ("payment_method", "device", "source", "country")
) -> DataFrame:
    """Raw spellings of category values that differ only in case or surrounding spaces.

    The columns are unpivoted and counted per raw value, so the later steps see one
    row per distinct spelling.
    """
    stacked = orders.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.raw_value").filter(F.col("raw_value").isNotNull())
    counted = stacked.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
    keyed = counted.withColumn("normalized_value", normalized(F.col("raw_value")))
    spellings = keyed.groupBy("column_name", "normalized_value").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        keyed.join(spellings.filter(F.col("_spellings") >= 2), ["column_name", "normalized_value"], "inner")
        .select("column_name", "normalized_value", "raw_value", "row_count")
    )


def load_violations(df: DataFrame, table: str) -> DataFrame:
    """Rows that would break a strict load of ``table``: one row per (row, problem).

    Problems: 'null_key'; 'repeated_key' (every row of a key held by several rows);
    'too_long' per text column over its declared length (characters), named in
    ``column_name``. Key counts are aggregated and joined back, never windowed, so
    a key repeated on a huge number of rows does not land in one task.
    """
    key = schemas.KEYS[table]
    limits = schemas.TEXT_LIMITS[table]
    cols = schemas.columns(table)
    repeated = (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1).select(key, F.lit(True).alias("_repeated"))
    )
    flagged = df.join(repeated, key, "left").select(*cols, "_repeated")
    def issue(cond, name, column):
        return F.when(cond, F.struct(F.lit(name).alias("problem"), F.lit(column).cast("string").alias("column_name")))

    issues = [
        issue(F.col(key).isNull(), "null_key", None),
        issue(F.col("_repeated").isNotNull(), "repeated_key", None),
        *[issue(F.length(F.col(c)) > limit, "too_long", c) for c, limit in limits.items()],
    ]
    exploded = flagged.select(*cols, F.explode(F.filter(F.array(*issues), lambda x: x.isNotNull())).alias("_p"))
    return exploded.select(*cols, F.col("_p.problem").alias("problem"), F.col("_p.column_name").alias("column_name"))


def bronze_quality_report(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """How many rows each of the ten bronze checks returns (0 means the check passes)."""
    checks = {
        "duplicate_order_ids": duplicate_order_ids(orders),
        "duplicate_customer_ids": duplicate_customer_ids(customers),
        "duplicate_product_ids": duplicate_product_ids(products),
        "orders_without_customer": orders_without_customer(orders, customers),
        "items_without_order": items_without_order(items, orders),
        "items_without_product": items_without_product(items, products),
        "unknown_customer_ids": unknown_customer_ids(orders, customers),
        "nonpositive_items": nonpositive_items(items),
        "nonpositive_orders": nonpositive_orders(orders),
        "out_of_range_discounts": out_of_range_discounts(orders),
    }
    counts = [
        df.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("offending_rows")) for name, df in checks.items()
    ]
    report = counts[0]
    for other in counts[1:]:
        report = report.unionByName(other)
    return report
