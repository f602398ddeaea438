"""Identity clusters, the running timeline, estimates and the mismatch classifier."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from leakguard.functions.text import fold_text
from leakguard.operators import model
from leakguard.operators.silver import silver_orders
from leakguard.plans import jobs
from leakguard.sources import tables as src
from tests.compare import duckdb_rows
from leakguard.operators import duckdb_sql as sql


def test_identity_clusters_match_union_find(spark, odd_dir):
    rows = src.customers(spark, odd_dir).select("customer_id", "email").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(set)
    for r in rows:
        if r.email is not None and r.email.strip().lower():
            by_key[r.email.strip().lower()].add(r.customer_id)
    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    groups = defaultdict(set)
    for ids in by_key.values():
        for i in ids:
            groups[find(i)].add(i)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, odd_dir).collect()}
    assert got == want


def test_timeline_matches_up_to_tie_order(spark, odd_dir):
    got = pd.DataFrame([r.asDict() for r in jobs.customer_leakage_timeline(spark, odd_dir).collect()])
    cols, rows = duckdb_rows(sql.CUSTOMER_LEAKAGE_TIMELINE, odd_dir)
    want = pd.DataFrame(rows, columns=cols)
    assert len(got) == len(want)

    def summary(df):
        keyed = df.assign(d=df.discount_diff_usd.astype(str))
        out = {}
        for key, g in keyed.groupby(["customer_id", "order_time", "order_id"], dropna=False):
            last = g.order_number.idxmax()
            out[key] = (sorted(g.d), sorted(g.order_number), str(g.loc[last, "cumulative_leakage_usd"]))
        return out

    assert summary(got) == summary(want)


def test_folding():
    assert fold_text("Émail") == "email"
    assert fold_text(" Organic") == " organic"


def test_estimates_within_bounds(spark, medium_dir):
    orders = src.orders(spark, medium_dir)
    exact = {r[0]: r[1] for r in orders.groupBy("country").agg(F.countDistinct("customer_id")).collect()}
    approx = {r.country: r.approx_customers for r in jobs.approx_distinct_customers_by_country(spark, medium_dir).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(0.05 * v, 2)

    audited = silver_orders(orders).filter(F.col("discount_diff_usd").isNotNull())
    values = defaultdict(list)
    for r in audited.select("source", "discount_diff_usd").collect():
        values[r[0]].append(float(r[1]))
    for r in jobs.approx_order_leakage_quantiles(spark, medium_dir).collect():
        vals = sorted(values[r.source])
        n = len(vals)
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol

    items = src.order_items(spark, medium_dir).filter(F.col("product_id").isNotNull())
    counts = sorted((r[1] for r in items.groupBy("product_id").count().collect()), reverse=True)
    top = jobs.approx_top_products_by_lines(spark, medium_dir).collect()
    assert len(top) == 20 and min(r.approx_lines for r in top) >= counts[19] - 0.002 * sum(counts)


def test_sample_estimate_interval(spark, medium_dir):
    est = {r.measure: r for r in jobs.sampled_revenue_leakage_estimate(spark, medium_dir).collect()}
    assert set(est) == {"expected_revenue", "realized_revenue", "revenue_diff"}
    lines = src.order_items(spark, medium_dir).count()
    rows = est["expected_revenue"].sample_rows
    assert abs(rows - 0.01 * lines) <= 4 * math.sqrt(lines * 0.01 * 0.99)
    assert est["realized_revenue"].ci_low <= est["realized_revenue"].estimate <= est["realized_revenue"].ci_high


def test_classifier_beats_chance_on_later_orders(spark, medium_dir):
    audited = silver_orders(src.orders(spark, medium_dir))
    assert model.holdout_auc(audited) >= 0.60
    scores = jobs.discount_mismatch_classifier(spark, medium_dir)
    assert scores.count() == src.orders(spark, medium_dir).select("order_id").distinct().count()
    bounds = scores.agg(F.min("mismatch_score"), F.max("mismatch_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
