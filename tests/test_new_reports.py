"""Payment method trend, ranking by folded country and scan by name, on small made-up rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from leakguard.operators.gold import gold_customer_leakage_ranked
from leakguard.operators.silver import silver_orders
from leakguard.plans import jobs
from leakguard.sources import catalog
from leakguard.sources import tables as src


def orders(spark, small_dir, rows):
    """Orders with (customer_id, payment_method, day, discount_pct, subtotal, total); other columns are null."""
    frame = spark.createDataFrame(rows, "customer_id long, payment_method string, day string, d string, s string, t string")
    made = {
        "order_id": F.monotonically_increasing_id(), "order_time": F.col("day"), "discount_pct": F.col("d"),
        "subtotal_usd": F.col("s"), "total_usd": F.col("t"), "customer_id": F.col("customer_id"), "payment_method": F.col("payment_method"),
    }
    schema = src.orders(spark, small_dir).schema
    return silver_orders(frame.select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]))


def test_spellings_of_a_country_share_one_ranking(spark, small_dir):
    rows = [(i, "card", "2025-01-03", "0", str(100 + i), "100") for i in range(1, 5)]
    customers = spark.createDataFrame([(1, "Türkiye"), (2, "Turkiye"), (2, "TURKIYE"), (3, "turkiye"), (4, " turkiye")], "customer_id long, country string")
    found = gold_customer_leakage_ranked(orders(spark, small_dir, rows), customers, fold_countries=True).collect()
    ranks = {(r["customer_id"], r["country"]): (r["leakage_rank_in_country"], r["total_leakage"], r["total_orders"]) for r in found}
    assert ranks == {
        (2, "turkiye"): (1, Decimal("4.00"), 2), (3, "turkiye"): (2, Decimal("3.00"), 1),
        (1, "turkiye"): (3, Decimal("1.00"), 1), (4, " turkiye"): (1, Decimal("4.00"), 1),
    }


def test_scan_reads_by_name_from_another_session(spark, small_dir):
    rows = jobs.scan(spark, small_dir)
    assert rows.count() == jobs.gold_product_revenue_leakage(spark, small_dir).count()
    assert catalog.scan(spark.newSession(), "bronze_orders").count() == src.orders(spark, small_dir).count()
    with pytest.raises(AnalysisException):
        catalog.scan(spark.newSession(), "no_such_view")
