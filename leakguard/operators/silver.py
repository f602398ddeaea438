"""Silver layer: row-level audits that recompute what each row should be worth.

Each function keeps every input row (repeats included) and every input column,
and appends the recomputed amount, the difference and a status. Arithmetic is
exact decimal; nothing is rounded. A NULL operand gives NULL amounts, and a
comparison with NULL matches no rule, so such rows fall to the final status.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard import schemas
from leakguard.functions.money import dec

PRICE_MISMATCH = "Price Mismatch"
LINE_OK = "Ok"
INVALID_DISCOUNT = "Invalid_Discount"
DISCOUNT_MISMATCH = "Discount Mismatch"
ORDER_OK = "Ok"
NEGATIVE_MARGIN = "NEGATIVE_MARGIN"
MARGIN_MISMATCH = "MARGIN_MISMATCH"
PRODUCT_OK = "OK"


def silver_order_items(items: DataFrame, tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """Recompute each line total as unit price x quantity and flag lines charged differently.

    Adds ``expected_linetotal_usd`` (decimal(21,2)), ``line_total_diff_usd``
    (expected minus charged, decimal(22,2)) and ``price_status``: 'Price Mismatch'
    when the absolute difference exceeds ``tolerance``, else 'Ok'.
    """
    expected = F.col("unit_price_usd") * F.col("quantity")
    diff = expected - F.col("line_total_usd")
    return items.select(
        *schemas.columns("order_items"),
        expected.alias("expected_linetotal_usd"),
        diff.alias("line_total_diff_usd"),
        F.when(F.abs(diff) > F.lit(tolerance), PRICE_MISMATCH).otherwise(LINE_OK).alias("price_status"),
    )


def discounted_total() -> Column:
    """What an order should have cost: subtotal x (1 - discount/100), exact."""
    return F.col("subtotal_usd") * (dec(1) - F.col("discount_pct") / dec(100))


def discount_diff() -> Column:
    """Discounted total minus the amount charged, exact; positive when the customer was undercharged."""
    return discounted_total() - F.col("total_usd")


def silver_orders(
    orders: DataFrame, max_discount: Decimal = Decimal("80"), tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Recompute each order's discounted total and flag invalid discounts and undercharges.

    ``expected_tota_usd`` (the misspelt name is part of the output layout) is subtotal x (1 - discount/100)
    as decimal(21,8); ``discount_diff_usd`` is expected minus charged (decimal(22,8)),
    positive when the customer was undercharged. ``discount_status``, first match wins:
    'Invalid_Discount' for a discount below 0 or above ``max_discount``;
    'Discount Mismatch' when the signed difference exceeds ``tolerance`` (overcharges
    stay 'Ok'); else 'Ok'.
    """
    discount = F.col("discount_pct")
    expected, diff = discounted_total(), discount_diff()
    status = (
        F.when((discount < dec(0)) | (discount > F.lit(max_discount)), INVALID_DISCOUNT)
        .when(diff > F.lit(tolerance), DISCOUNT_MISMATCH)
        .otherwise(ORDER_OK)
    )
    return orders.select(
        *schemas.columns("shop_orders"),
        expected.alias("expected_tota_usd"),
        diff.alias("discount_diff_usd"),
        status.alias("discount_status"),
    )


def silver_products(products: DataFrame, tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """Recompute each product's margin as price - cost and flag negative or misstated margins.

    ``margin_status``, first match wins: 'NEGATIVE_MARGIN' when cost exceeds price;
    'MARGIN_MISMATCH' when the absolute difference to the stated margin exceeds
    ``tolerance``; else 'OK' (upper case, unlike the other audits).
    """
    expected = F.col("price_usd") - F.col("cost_usd")
    diff = expected - F.col("margin_usd")
    status = (
        F.when(F.col("cost_usd") > F.col("price_usd"), NEGATIVE_MARGIN)
        .when(F.abs(diff) > F.lit(tolerance), MARGIN_MISMATCH)
        .otherwise(PRODUCT_OK)
    )
    return products.select(
        *schemas.columns("products"),
        expected.alias("expected_margin"),
        diff.alias("margin_diff_usd"),
        status.alias("margin_status"),
    )


def silver_customers(customers: DataFrame) -> DataFrame:
    """The customer master as the silver customer layer: the seven columns, unchanged."""
    return customers.select(*schemas.columns("customers"))
