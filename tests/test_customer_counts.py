"""Customers of ranges of days, told from daily sketches, against exact counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leakguard.plans import customer_counts
from leakguard.sources import store
from leakguard.sources import tables as src


def exact(orders):
    """Distinct customers for each range of months and channel with orders in it."""
    rows = orders.where("order_time IS NOT NULL").select(F.trunc("order_time", "month"), "source", "customer_id").distinct().collect()
    months = sorted({r[0] for r in rows})
    every = [dt.date(y, m, 1) for y in range(months[0].year, months[-1].year + 1) for m in range(1, 13)]
    every = [m for m in every if months[0] <= m <= months[-1]]
    counts = {}
    for i, first in enumerate(every):
        people = {}
        for last in every[i:]:
            for month, source, customer in rows:
                if month == last:
                    people.setdefault(source, set()).add(customer)
            end = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
            counts |= {(first, end, source): len(found - {None}) for source, found in people.items()}
    return counts


def assert_close(found, want):
    assert found.keys() == want.keys()
    off = {k: (found[k], n) for k, n in want.items() if abs(found[k] - n) > max(2, 0.05 * n)}
    assert not off


def by_range(df):
    rows = df.select("first_day", "last_day", "source", "approx_customers").collect()
    found = {tuple(r)[:3]: r[3] for r in rows}
    assert len(found) == len(rows)
    return found


def test_ranges_of_months(spark, small_dir, tmp_path):
    orders = src.orders(spark, small_dir)
    # A channel that sells in two months far apart only, and one without known customers.
    rare = orders.where("month(order_time) = 2").withColumn("source", F.lit("fair"))
    unknown = orders.limit(3).withColumn("source", F.lit("kiosk")).withColumn("customer_id", F.lit(None).cast("long"))
    path = str(tmp_path / "sketches")
    orders = orders.unionByName(rare).unionByName(unknown).checkpoint()
    customer_counts.add_orders(spark, path, orders.where("order_id % 2 = 0"))
    customer_counts.add_orders(spark, path, orders.where("order_id % 2 = 1"))
    want = exact(orders)
    assert_close(by_range(customer_counts.customers_by_month_range(store.read(spark, path))), want)

    first, last = dt.date(2025, 3, 5), dt.date(2025, 9, 17)
    some = customer_counts.customers_between(store.read(spark, path), first, last)
    day = F.to_date("order_time")
    exactly = orders.where(day.between(first, last)).groupBy("source").agg(F.count_distinct("customer_id")).collect()
    assert_close(by_range(some), {(first, last, r[0]): r[1] for r in exactly})


def test_new_orders_change_their_own_days_only(spark, small_dir, tmp_path):
    orders = src.orders(spark, small_dir)
    path = str(tmp_path / "sketches")
    customer_counts.add_orders(spark, path, orders)
    before = {(r["day"], r["source"]): bytes(r["customers"]) for r in store.read(spark, path).collect()}
    day = dt.date(2025, 6, 1)
    new = orders.limit(40).withColumn("order_time", F.lit(dt.datetime(2025, 6, 1, 12)).cast("timestamp_ntz"))
    customer_counts.add_orders(spark, path, new)
    after = {(r["day"], r["source"]): bytes(r["customers"]) for r in store.read(spark, path).collect()}
    assert {k: v for k, v in after.items() if k[0] != day} == {k: v for k, v in before.items() if k[0] != day}
    assert {k: v for k, v in after.items() if k[0] == day} != {k: v for k, v in before.items() if k[0] == day}


def test_no_orders(spark, small_dir, tmp_path):
    path = str(tmp_path / "sketches")
    customer_counts.add_orders(spark, path, src.orders(spark, small_dir).limit(0))
    assert customer_counts.customers_by_month_range(store.read(spark, path)).isEmpty()
