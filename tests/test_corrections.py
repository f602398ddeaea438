"""Corrections by deliveries equal merging one delivery after another."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leakguard import schemas
from leakguard.operators import corrections, merge
from leakguard.operators.gold import gold_customer_risk_profile
from leakguard.operators.silver import silver_orders
from leakguard.plans import history
from leakguard.session import fresh_dir
from leakguard.sources import order_files, store
from leakguard.sources import tables as src
from tests.compare import plan


def made_up(spark, seed):
    """Made-up orders, deliveries that correct them again and again, and customers listed more than once."""
    draw = random.Random(seed)

    def order(key):
        discount, amount = draw.choice([None, Decimal(10), Decimal(90)]), draw.choice([None, Decimal(100), Decimal(900)])
        return (key, draw.choice([None, 1, 1, 2, 3, 4, 99]), None, None, discount, amount, Decimal(draw.randint(0, 300)), None, None, None)

    orders = spark.createDataFrame([order(draw.randint(1, 60)) for _ in range(80)], schemas.ORDERS)
    lines = [(f"f{draw.randint(1, 2)}", n, f"2025-01-0{draw.randint(1, 7)}", *order(draw.randint(1, 80))) for n in range(150)]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ORDERS)
    good = spark.createDataFrame(lines, f"file_name string, line_no int, received_at string, {fields}")
    good = good.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    people = [(1, "US"), (1, None), (1, "US"), (2, None), (3, "FR"), (4, "FR"), (5, "FR")]
    customers = spark.createDataFrame([(i, None, None, c, None, None, None) for i, c in people], schemas.CUSTOMERS)
    return orders, good, customers


@pytest.fixture(scope="module", params=["odd", 1])
def tables(spark, odd_dir, request):
    if request.param == "odd":
        good = order_files.good_order_rows(order_files.parse_order_lines(src.order_files(spark, odd_dir)))
        found = src.orders(spark, odd_dir), good, src.customers(spark, odd_dir)
    else:
        found = made_up(spark, request.param)
    return tuple(t.persist() for t in found)


def step_by_step(spark, orders, good, *delivery):
    """The orders before each delivery, the delivery's rows, and its name; at last the final orders."""
    for name in sorted(tuple(r) for r in good.select(*delivery).distinct().collect()):
        rows = good
        for column, value in zip(delivery, name, strict=True):
            rows = rows.where(F.col(column) == F.lit(value))
        yield orders, rows, name
        after = merge.upsert_orders(orders, rows).collect()
        orders = spark.createDataFrame(after, schemas.ORDERS)
    yield orders, None, None


def test_corrections_equal_merging_one_by_one(spark, tables):
    orders, good, _ = tables
    expected = []
    steps = list(step_by_step(spark, orders, good, "received_at", "file_name"))
    for (before, rows, name), (after, *_) in zip(steps, steps[1:], strict=False):
        had = {r[0] for r in before.select("order_id").collect()}
        ids = {r[0] for r in rows.select("order_id").collect()}
        amounts = [defaultdict(Decimal), defaultdict(Decimal)]
        for amount, table in zip(amounts, (before, after), strict=True):
            for r in silver_orders(table).collect():
                amount[r["order_id"]] += r["discount_diff_usd"] or 0
        b, a, n = (sum((x[i] for i in some), Decimal(0)) for x, some in ((amounts[0], ids & had), (amounts[1], ids & had), (amounts[1], ids - had)))
        expected.append((name[1], name[0], len(ids & had), len(ids - had), b, a, b - a, n))
    found = sorted(map(tuple, corrections.delivery_leakage_corrections(orders, good).collect()), key=lambda r: (r[1], r[0]))
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    for own, wanted in zip(found, expected, strict=True):
        assert all(abs(x - y) <= Decimal("0.005") for x, y in zip(own[4:], wanted[4:], strict=True))


def runs_one_by_one(spark, orders, good, customers):
    last, runs = {}, []
    at = None
    for state, _, following in step_by_step(spark, orders, good, "received_at"):
        profile = gold_customer_risk_profile(silver_orders(state), customers)
        now = {(r["customer_id"], r["country"]): r["risk_category"] for r in profile.collect()}
        for who in {*now, *last}:
            if last.get(who, (None,))[0] != now.get(who):
                if who in last:
                    runs.append((*who, *last.pop(who), at))
                if who in now:
                    last[who] = (now[who], at)
        at = following and following[0]
    return sorted([*runs, *((*who, *run, None) for who, run in last.items())], key=str)


def test_history_equals_all_profiles_one_by_one(spark, tables, monkeypatch):
    orders, good, customers = tables
    expected = runs_one_by_one(spark, orders, good, customers)
    times = sorted(r[0] for r in good.select("received_at").distinct().collect())
    early = good.where(F.col("received_at") <= F.lit(times[len(times) // 2]))
    for parts in ([good], [good.limit(0), early, good]):
        base = fresh_dir(spark, "history")
        store.write_all(merge.as_stored(orders), f"{base}/orders", "order_id")
        for part in parts:
            found = history.refresh_risk_history(spark, f"{base}/orders", f"{base}/tiers", part, customers)
        assert sorted(map(tuple, found.collect()), key=str) == expected
    version = store.manifest(spark, f"{base}/tiers").version
    history.refresh_risk_history(spark, f"{base}/orders", f"{base}/tiers", good, customers)
    assert store.manifest(spark, f"{base}/tiers").version == version


def test_history_after_a_stop_between_orders_and_tiers(spark, monkeypatch):
    orders, good, customers = made_up(spark, 3)
    base = fresh_dir(spark, "history")
    store.write_all(merge.as_stored(orders), f"{base}/orders", "order_id")

    def refresh(rows):
        return history.refresh_risk_history(spark, f"{base}/orders", f"{base}/tiers", rows, customers)

    def stop(*_, **__):
        raise KeyboardInterrupt

    refresh(good.where("received_at < '2025-01-03'"))
    with monkeypatch.context() as m:
        m.setattr(store, "replace_buckets", lambda rows, path, *a, own=store.replace_buckets, **k: stop() if path.endswith("tiers") else own(rows, path, *a, **k))
        with pytest.raises(KeyboardInterrupt):
            refresh(good)
    assert sorted(map(tuple, refresh(good).collect()), key=str) == runs_one_by_one(spark, orders, good, customers)


def test_no_table_of_orders_is_broadcast(spark, tables):
    orders, good, _ = tables
    assert "BroadcastExchange" not in plan(corrections.delivery_leakage_corrections(orders, good))
