"""Exact rounding helpers against Python's exact fractions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leakguard.functions.money import exact_mean, pct, r2, ratio_percentile


def half_away(q: Fraction) -> Decimal:
    sign = -1 if q < 0 else 1
    hundredths = (abs(q) * 100 * 2 + 1) // 2
    return (Decimal(sign * int(hundredths)) / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


cents = st.integers(min_value=-10**12, max_value=10**12)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=30))
def test_pct_is_exact(spark, pairs):
    rows = [(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(38,2), d decimal(38,2)")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"), scale=2)).collect()]
    want = [None if d == 0 else half_away(Fraction(100 * n, d)) for n, d in pairs]
    assert got == want


def test_boundaries_round_half_away(spark):
    df = spark.createDataFrame(
        [(Decimal("1"), Decimal("8")), (Decimal("-1"), Decimal("8")), (Decimal("1"), Decimal("3")), (Decimal("5"), Decimal("0"))],
        "n decimal(10,2), d decimal(10,2)",
    )
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"), scale=2)).collect()]
    assert got == [Decimal("12.50"), Decimal("-12.50"), Decimal("33.33"), None]
    means = df.select(exact_mean(F.col("n"), F.lit(8), scale=2)).collect()
    assert [r[0] for r in means] == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.13"), Decimal("0.63")]


def test_r2_and_percentile(spark):
    df = spark.createDataFrame([(Decimal("99.99600000"), 1, 32)], "x decimal(22,8), a int, b int")
    row = df.select(r2(F.col("x")), ratio_percentile(F.col("a"), F.col("b")), ratio_percentile(F.lit(0), F.lit(0))).first()
    assert row[0] == Decimal("100.00")
    assert row[1] == 3.13  # 100/32 = 3.125 rounds away from zero
    assert row[2] == 0.0
