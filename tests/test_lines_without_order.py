"""The stream of order lines without an order equals one comparison of both whole feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leakguard import schemas
from leakguard.sources import tables as src
from leakguard.streaming import pipelines
from tests.compare import normalize


def _land(df, folder, time, cuts):
    """One file for each stretch of time, written in order."""
    for i, (low, high) in enumerate(zip([dt.datetime(1970, 1, 1), *cuts], [*cuts, dt.datetime(2100, 1, 1)], strict=True)):
        part = df.where((F.col(time) >= F.lit(low).cast("timestamp_ntz")) & (F.col(time) < F.lit(high).cast("timestamp_ntz")))
        part.coalesce(1).write.parquet(f"{folder}/p={i:03d}")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stream_equals_one_comparison_across_a_restart(spark, request, tmp_path, folder):
    tables = request.getfixturevalue(folder)
    lines = src.line_feed(spark, tables)
    orders = src.orders(spark, tables).where("order_time IS NOT NULL")
    low, high = lines.agg(F.min("posted_at"), F.max("posted_at")).first()
    cuts = [low + (high - low) * i / 4 for i in range(1, 4)]
    _land(lines, tmp_path / "lines", "posted_at", cuts)
    _land(orders, tmp_path / "orders", "order_time", cuts)

    def run(parts):
        return pipelines.stream_lines_without_order(
            spark, f"{tmp_path}/lines/{parts}/*.parquet", f"{tmp_path}/orders/{parts}/*.parquet", f"{tmp_path}/results", f"{tmp_path}/checkpoint"
        )

    run("p=00[012]")
    stored = spark.read.parquet(f"{tmp_path}/results").count()
    found = normalize(run("*").collect())
    days = (F.col("o.order_time") >= F.col("l.posted_at") - F.expr("INTERVAL 7 DAYS")) & (F.col("o.order_time") <= F.col("l.posted_at") + F.expr("INTERVAL 1 DAY"))
    want = lines.alias("l").join(orders.alias("o"), (F.col("l.order_id") == F.col("o.order_id")) & days, "left_anti")
    assert found == normalize(want.collect())
    assert 0 < stored < len(found)  # reported while the feeds went on, not at the end alone
    assert normalize(run("*").collect()) == found  # nothing new has come


def test_a_feed_far_behind_the_other_keeps_no_rows_waiting_in_the_state(spark, tmp_path):
    day = dt.datetime(2026, 1, 1)
    at = F.lit("2026-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.col("id").cast("int"))
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SCHEMAS["shop_orders"] if f.name not in ("order_id", "order_time")]
    orders = spark.range(300).select(F.col("id").alias("order_id"), at.alias("order_time"), *blank)
    # Each line is posted with its order, but those of every fifth day name an order that does not exist.
    known = F.when(F.col("id") % 5 > 0, F.col("id")).otherwise(-F.col("id"))
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SCHEMAS["line_feed"] if f.name not in ("order_id", "posted_at")]
    lines = spark.range(260, 300).select(known.alias("order_id"), at.alias("posted_at"), *empty)
    _land(orders, tmp_path / "order feed", "order_time", [day + dt.timedelta(days=d) for d in range(50, 300, 50)])
    _land(lines, tmp_path / "line feed", "posted_at", [day + dt.timedelta(days=280)])
    found = pipelines.stream_lines_without_order(
        spark, f"{tmp_path}/line feed/*/*.parquet", f"{tmp_path}/order feed/*/*.parquet", f"{tmp_path}/results", f"{tmp_path}/checkpoint"
    )
    assert sorted(-r.order_id for r in found.collect()) == list(range(260, 300, 5))
    assert spark.read.parquet(f"{tmp_path}/results").count() == 8  # the last line is posted four days later
    assert not (tmp_path / "checkpoint" / "state").exists()
    last = (tmp_path / "checkpoint" / "settled" / "5").read_text()
    assert "p=005" in last and "p=004" not in last  # orders of long ago are not looked at again
