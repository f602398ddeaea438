"""Cheap estimates for very large tables: sketches and sampling.

* distinct customers per country use HyperLogLog++ (``approx_count_distinct``),
  which merges fixed-size registers instead of shuffling customer ids;
* leakage quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
* company revenue is estimated from a Bernoulli sample with a Horvitz-Thompson
  estimator and a normal-approximation confidence interval;
* the products on most order lines are found with one partially aggregated count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_customers_by_country(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL customers per shipping country as stored (NULL is one country)."""
    return orders.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd=relative_sd).cast("double").alias("approx_customers")
    )


def approx_order_leakage_quantiles(
    silver_orders: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-order leakage per channel.

    ``percentile_approx`` returns actual values of the group whose rank is within
    1/accuracy of the target; channels with no leakage values are absent.
    """
    q = F.percentile_approx("discount_diff_usd", list(quantiles), accuracy)
    return (
        silver_orders.filter(F.col("discount_diff_usd").isNotNull())
        .groupBy("source")
        .agg(q.alias("_q"))
        .select(
            "source",
            *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("q50", "q90", "q99"))],
        )
    )


def sample_lines(items: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row of a table with probability ``fraction``, by a hash of the seed and its place in its file.

    ``items`` must come straight from files. The same seed keeps the same rows, however the
    files are split among tasks.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return items.where(drawn < fraction)


def sampled_revenue_leakage_estimate(silver_items: DataFrame, fraction: float = 0.01, seed: int = 17, drawn: bool = False) -> DataFrame:
    """Estimate expected revenue, realized revenue and their gap from a Bernoulli sample of lines.

    Each line is kept independently with probability ``fraction``. With ``drawn``, the lines are
    such a sample already, see ``sample_lines``. The estimate of a total is (sum over kept lines) / fraction, and
    its variance under Poisson sampling is (1 - f) / f^2 x (sum of squares over kept
    lines); the interval is estimate +- 1.96 standard errors. A small sample may hold none
    of the few lines with large differences, so the squares count one more line with the
    largest amount in the sample. NULL amounts count as 0.
    """
    f = float(fraction)
    kept = silver_items if drawn else silver_items.sample(withReplacement=False, fraction=f, seed=seed)
    e = F.coalesce(F.col("expected_linetotal_usd"), F.lit(0)).cast("double")
    r = F.coalesce(F.col("line_total_usd"), F.lit(0)).cast("double")
    values = kept.select(e.alias("expected_revenue"), r.alias("realized_revenue"), (e - r).alias("revenue_diff"))
    measures = ("expected_revenue", "realized_revenue", "revenue_diff")
    largest = F.max(F.greatest(F.abs("expected_revenue"), F.abs("realized_revenue")))
    sums = values.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        *[F.sum(m).alias(f"s_{m}") for m in measures],
        *[(F.sum(F.col(m) * F.col(m)) + largest * largest).alias(f"q_{m}") for m in measures],
    )
    rows = sums.select(
        "sample_rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.coalesce(F.col(f"s_{m}"), F.lit(0.0)).alias("s"),
                        F.coalesce(F.col(f"q_{m}"), F.lit(0.0)).alias("q"),
                    )
                    for m in measures
                ]
            )
        ).alias("m"),
    )
    estimate = F.col("m.s") / F.lit(f)
    half_width = F.lit(1.959963984540054) * F.sqrt(F.lit((1.0 - f) / (f * f)) * F.col("m.q"))
    return rows.select(
        F.col("m.measure").alias("measure"),
        estimate.alias("estimate"),
        (estimate - half_width).alias("ci_low"),
        (estimate + half_width).alias("ci_high"),
        F.col("sample_rows").cast("bigint").alias("sample_rows"),
    )


def approx_top_products_by_lines(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products on most order lines, with their line counts.

    A count per product with map-side partial aggregation is a single pass whose
    shuffle carries one row per product and task; the exact counts it yields are
    within any error bound asked of an estimate. The top-k is a
    TakeOrderedAndProject, so only k rows per partition reach the final merge.
    """
    return (
        items.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
        .orderBy(F.col("approx_lines").desc(), F.col("product_id").asc())
        .limit(k)
    )
