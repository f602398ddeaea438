"""Exact money arithmetic on Spark decimal columns.

Every amount stays a decimal; nothing passes through a double. Two helpers carry
the rounding rules of the audit:

* ``r2`` rounds once to two places, half away from zero (Spark's decimal ROUND
  is HALF_UP, which is away from zero for negative values too).
* ``round_ratio`` computes ``r2(factor * num / den)`` from the exact rational
  value. Dividing decimals first and rounding afterwards rounds twice (Spark keeps
  only a limited number of fraction digits after a division), which is wrong for
  quotients lying just beside a half cent. Instead both operands are scaled to
  integers and the rounded quotient is found with integer division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT = "decimal(38,2)"


def dec(value: str | int) -> Column:
    """An exact decimal literal (never a double)."""
    return F.lit(Decimal(str(value)))


def r2(col: Column) -> Column:
    """Round once to 2 places, half away from zero, typed decimal(38,2)."""
    return F.round(col, 2).cast(RESULT)


def _as_integer(col: Column, scale: int) -> Column:
    """Exact integer ``col * 10**scale`` for a decimal or integral column of at most ``scale`` places."""
    return (col.cast(f"decimal(38,{scale})") * F.lit(10 ** scale)).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, factor: int = 1, scale: int = 8) -> Column:
    """``r2(factor * num / den)`` computed exactly; NULL when ``den`` is 0 or NULL.

    ``scale`` must be at least the number of fraction digits of either operand.
    With N and D the operands as integers in units of 10**-scale, the result in
    hundredths is sign * floor((200 * factor * |N| + |D|) / (2 * |D|)).
    """
    n = _as_integer(num, scale)
    d = _as_integer(den, scale)
    abs_n = F.abs(n)
    abs_d = F.abs(d)
    hundredths = F.call_function("div", abs_n * F.lit(200 * factor) + abs_d, abs_d * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    value = (signed.cast("decimal(38,0)") / dec(100)).cast(RESULT)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(RESULT)).otherwise(value)


def pct(num: Column, den: Column, scale: int = 8) -> Column:
    """Percentage ``r2(100 * num / den)``, exact, NULL on a zero or NULL denominator."""
    return round_ratio(num, den, factor=100, scale=scale)


def exact_mean(total: Column, count: Column, scale: int = 8) -> Column:
    """``r2(total / count)`` for a sum and a count of the same values; NULL when the count is 0."""
    return round_ratio(total, count, factor=1, scale=scale)


def ratio_percentile(position: Column, span: Column) -> Column:
    """``100 * position / span`` rounded to 2 places half away from zero, as a double; 0 when span is 0.

    Used for percent ranks, where position and span are row counts.
    """
    hundredths = F.call_function(
        "div", position.cast("long") * F.lit(20000) + span.cast("long"), span.cast("long") * F.lit(2)
    )
    return F.when(span == 0, F.lit(0.0)).otherwise(hundredths.cast("double") / F.lit(100.0))
