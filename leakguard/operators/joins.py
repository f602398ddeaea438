"""Joins that stay balanced where one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_few(rows: DataFrame, few: DataFrame, on: list[str], spread: int = 16, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a table with one row for each key, where one key may hold a large share of ``rows``.

    The rows of a key are dealt into ``spread`` groups by a hash of all their columns, and the other
    side is repeated for each. Nulls equal nulls.

    Both sides are always shuffled: Spark judges the repeated side by its size before it was repeated,
    so it would send tables to every worker that fit neither there nor in the driver.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int"))
    copies = few.select(
        *(F.col(c).alias(f"_few_{c}") if c in on else c for c in few.columns),
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_few_part"),
    )
    same = F.col("_part") == F.col("_few_part")
    for c in on:
        same &= F.col(c).eqNullSafe(F.col(f"_few_{c}"))
    return dealt.join(copies.hint("merge"), same, how).drop("_part", "_few_part", *(f"_few_{c}" for c in on))
