"""Appending orders with new keys, against a plain loop over the deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leakguard.plans import appended_orders
from leakguard.sources import order_files, store
from leakguard.sources import tables as src


def plain_verdicts(order_ids, rows):
    """(place, order id, where the key was first seen) of each refused row."""
    stored, earlier, refused = set(order_ids), set(), []
    deliveries = {}
    for received_at, file_name, line_no, order_id in rows:
        deliveries.setdefault((received_at, file_name), []).append((line_no, order_id))
    for delivery in sorted(deliveries):
        lines = sorted(deliveries[delivery])
        for line_no, order_id in lines:
            if order_id in stored:
                refused.append((*delivery, line_no, order_id, "orders"))
            elif order_id in earlier:
                refused.append((*delivery, line_no, order_id, "earlier_delivery"))
            elif any(o == order_id and n < line_no for n, o in lines):
                refused.append((*delivery, line_no, order_id, "same_delivery"))
        earlier |= {o for _, o in lines}
    return sorted(refused)


def found(verdicts):
    return sorted(tuple(r) for r in verdicts.select("received_at", "file_name", "line_no", "order_id", "first_seen").collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_verdicts_and_appended_rows(spark, request, tmp_path, folder):
    tables = request.getfixturevalue(folder)
    orders = src.orders(spark, tables)
    good = order_files.good_order_rows(order_files.parse_order_lines(src.order_files(spark, tables))).checkpoint()
    # Made-up repeats of new keys: each row comes again in a later delivery, and some in their own.
    later = good.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 400 DAYS"))
    again = good.where("order_id % 3 = 0").withColumn("line_no", F.col("line_no") + 100_000)
    good = good.unionByName(later).unionByName(again)
    rows = [tuple(r) for r in good.select("received_at", "file_name", "line_no", "order_id").collect()]
    ids = [r[0] for r in orders.select("order_id").collect()]
    want = plain_verdicts(ids, rows)
    assert {r[-1] for r in want} == {"orders", "earlier_delivery", "same_delivery"}

    path = str(tmp_path / "orders")
    appended_orders.create(orders, path, buckets=4)
    half = sorted({r[0] for r in rows})[len({r[0] for r in rows}) // 2]
    first = found(appended_orders.append_new(spark, path, good.where(F.col("received_at") <= half)))
    second = found(appended_orders.append_new(spark, path, good.where(F.col("received_at") > half)))
    assert sorted(first + second) == want

    stored = appended_orders.orders(spark, path)
    new = {r[3] for r in rows} - set(ids)
    assert sorted(r[0] for r in stored.select("order_id").collect()) == sorted([*ids, *new])
    version = store.manifest(spark, f"{path}/orders").version
    assert found(appended_orders.append_new(spark, path, good)) == want
    assert store.manifest(spark, f"{path}/orders").version == version


def test_a_run_that_stopped_halfway_can_be_repeated(spark, small_dir, tmp_path, monkeypatch):
    orders = src.orders(spark, small_dir).where("order_id % 50 > 0")
    delivered = src.orders(spark, small_dir).where("order_id % 50 = 0").dropDuplicates(["order_id"]).select(
        F.lit("a.csv").alias("file_name"), F.expr("cast(order_id % 1000000 AS int)").alias("line_no"), F.expr("timestamp_ntz'2026-01-01 00:00:00'").alias("received_at"), "*"
    )
    path = str(tmp_path / "orders")
    appended_orders.create(orders, path, buckets=2)
    append = store.append

    def stop_before_index(df, to, *args, **kwargs):
        if to.endswith("/keys"):
            raise RuntimeError("stopped")
        return append(df, to, *args, **kwargs)

    monkeypatch.setattr(store, "append", stop_before_index)
    with pytest.raises(RuntimeError):
        appended_orders.append_new(spark, path, delivered)
    assert appended_orders.orders(spark, path).count() == orders.count()
    monkeypatch.setattr(store, "append", append)
    assert appended_orders.append_new(spark, path, delivered).isEmpty()
    assert appended_orders.orders(spark, path).count() == orders.count() + delivered.count()
