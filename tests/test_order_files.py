"""The order-file parser against a brute-force Python parser, and the merge against a brute-force merge."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from leakguard import schemas
from leakguard.operators import merge
from leakguard.sources import order_files, store
from leakguard.sources import tables as src
from tests import brute

T = dt.datetime(2026, 1, 5, 8, 0, 0)

# Made-up delivery lines for the test, covering quoting, nulls, CR, BOM and bad values.
LINES = [
    "order_id,customer_id,order_time,payment_method,discount_pct,subtotal_usd,total_usd,country,device,source",
    '1,7,2025-01-02 03:04:05,card,10.00,100.00,90.00,"Korea, Republic of",web,email\r',
    '﻿2,\\N,2025-01-02 03:04:05,card,,100.00,90.00,"He said ""hi""",web,',
    "3,7,2025-02-30 00:00:00,card,10.00,100.00,90.00,US,web,email",
    "4,7,2025-01-02 03:04:05,card,1e400,100.00,90.00,US,web,email",
    '5,7,2025-01-02 03:04:05,card,"12,50",100.00,90.00,US,web,email',
    "6,7,2025-01-02 03:04:05,card,10.00,100.00,90.00,US,web",
    "7,7,2025-01-02 03:04:05,card,10.00,100.00,90.00,US,web,email,extra",
    "ORD-8,7,2025-01-02 03:04:05,card,10.00,100.00,90.00,US,web,email",
    "9,7,2025-01-02 03:04:05,card,10.00,100.00,90.00,US,web,partner_newsletter_spring_campaign_2025",
    "",
    '10,7,2025-01-02 03:04:05,card,10.00,100.00,90.00,U"S,web,email',
    ",7,2025-01-02 03:04:05,card,10.00,100.00,90.00,US,web,email",
    '11,7,2025-01-02 03:04:05,card,999.99,12345678.99,0.00,"",web,email',
]


def _check_against_brute(spark, files_df):
    rows = files_df.collect()
    parsed = {(r.file_name, r.line_no, r.received_at): r for r in order_files.parse_order_lines(files_df).collect()}
    data = [r for r in rows if brute.is_data(r.line_no, r.line)]
    assert len(parsed) == len(data)
    for r in data:
        want, reason = brute.parse_line(r.line)
        got = parsed[(r.file_name, r.line_no, r.received_at)]
        assert (got.reason is None) == (reason is None), (r.line, got.reason, reason)
        if want is not None:
            assert tuple(got[c] for c in brute.FIELDS) == tuple(want[c] for c in brute.FIELDS), r.line


def test_made_up_lines(spark):
    df = spark.createDataFrame([("f.csv", i + 1, line, T) for i, line in enumerate(LINES)], schemas.ORDER_FILES)
    _check_against_brute(spark, df)
    good = {r.order_id for r in order_files.good_order_rows(order_files.parse_order_lines(df)).collect()}
    assert good == {1, 2, 11}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_delivered_tables(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    _check_against_brute(spark, src.order_files(spark, folder))


def _brute_upsert(orders: pd.DataFrame, good: pd.DataFrame) -> pd.DataFrame:
    winners = good.sort_values(["received_at", "file_name", "line_no"]).groupby("order_id").tail(1)
    kept = orders[~orders.order_id.isin(winners.order_id)]
    return pd.concat([kept, winners[brute.FIELDS]], ignore_index=True)


def _norm(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False)), key=repr)


def test_upsert_matches_brute_force_and_is_order_free(spark, odd_dir, tmp_path):
    orders = src.orders(spark, odd_dir)
    good = order_files.good_order_rows(order_files.parse_order_lines(src.order_files(spark, odd_dir)))
    merged = merge.upsert_orders(orders, good)
    want = _brute_upsert(orders.toPandas(), good.toPandas())
    assert _rows(merged.toPandas()[brute.FIELDS]) == _rows(want)

    # The stored table, merged one delivery at a time in reverse arrival order, twice.
    path = str(tmp_path / "orders")
    store.write_all(merge.as_stored(orders), path, "order_id")
    deliveries = [r["received_at"] for r in good.select("received_at").distinct().orderBy(F.desc("received_at")).collect()]
    for _ in range(2):
        for at in deliveries:
            merge.merge_into_store(spark, path, good.filter(F.col("received_at") == at))
    stored = store.read(spark, path, merge.FIELDS).toPandas()
    assert _rows(stored) == _rows(want)


def test_file_redeliveries_on_made_up_deliveries(spark):
    from leakguard.operators.deliveries import file_redeliveries

    t1, t2, t3 = T, T + dt.timedelta(days=7), T + dt.timedelta(days=9)
    rows = [
        ("same.csv", 1, "h", t1), ("same.csv", 2, "a", t1), ("same.csv", 1, "h", t2), ("same.csv", 2, "a", t2),
        ("diff.csv", 1, "h", t1), ("diff.csv", 2, "a", t1), ("diff.csv", 1, "h", t3), ("diff.csv", 2, "b", t3),
        ("short.csv", 1, "h", t1), ("short.csv", 2, "a", t1), ("short.csv", 1, "h", t2),
        ("once.csv", 1, "h", t1),
    ]
    df = spark.createDataFrame(rows, schemas.ORDER_FILES)
    got = {r.file_name: (r.deliveries, r.first_received_at, r.last_received_at, r.identical) for r in file_redeliveries(df).collect()}
    assert got == {"same.csv": (2, t1, t2, True), "diff.csv": (2, t1, t3, False), "short.csv": (2, t1, t2, False)}
