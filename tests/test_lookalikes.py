"""Likely duplicate accounts equal a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from leakguard.operators.lookalikes import likely_duplicate_customers, typing_errors
from leakguard.sources import tables as src
from tests.compare import plan


def near_texts(text):
    """All texts that are one typing error away from ``text`` with letters of its own or ``x``."""
    letters = {*text, "x"}
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[n:] for a, b in cuts for c in letters for n in (0, 1)} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}


def errors(a, b):
    """Plain comparison: equal, or one text can be had from the other."""
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    p, q = a[start:], b[start:]
    return 1 if p[1:] == q[1:] or p[1:] == q or p == q[1:] or (p[:2] == q[1::-1] and len(q) > 1 and p[2:] == q[2:]) else None


def plain_pairs(rows):
    known = [(i, n.strip().lower(), e.strip().lower()) for i, n, e in rows if n and e and n.strip() and e.strip()]
    found = {}
    for (i, n, e), (j, m, f) in combinations(known, 2):
        if i != j and abs(len(e) - len(f)) < 2 and (x := errors(e, f)) is not None and (y := errors(n, m)) is not None:
            key = (min(i, j), max(i, j))
            found[key] = min(found.get(key, 2), x + y)
    return sorted((*key, n) for key, n in found.items())


def test_typing_errors(spark):
    words = ["", "a", "ab", "ba", "abc", "acb", "bxc", "é狐z", "狐éz", "é狐", "aab", "aba"]
    rows = [(a, b, errors(a, b)) for a in words for b in words]
    found = spark.createDataFrame(rows, "a string, b string, e int").withColumn("found", typing_errors(F.col("a"), F.col("b")))
    assert found.where("not (e <=> found)").collect() == []
    assert all(errors("marie", t) in (0, 1) for t in near_texts("marie"))


def test_made_up_accounts(spark):
    draw = random.Random(5)
    names, emails = ["Ann Lee", "Bo Ek", "Zoë", "x"], ["ann@a.io", "bo@b.io", "zoë@c.io"]

    def typed(text):
        return draw.choice([text, text.upper() + " ", draw.choice(sorted(near_texts(text))), None if draw.random() < 0.1 else text])

    rows = [(draw.randint(1, 120), typed(draw.choice(names)), typed(draw.choice(emails))) for _ in range(200)] + [(500, " ", "a"), (501, "l" * 2000, "m" * 2000), (502, "l" * 2000, "m" * 1999)]
    table = spark.createDataFrame(rows, "customer_id long, name string, email string")
    assert sorted(map(tuple, likely_duplicate_customers(table).collect())) == plain_pairs(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_given_tables(spark, folder, request):
    path = request.getfixturevalue(folder)
    accounts = src.customers(spark, path).unionByName(src.new_accounts(spark, path)).select("customer_id", "name", "email")
    found = sorted(map(tuple, likely_duplicate_customers(accounts).collect()))
    assert found and found == plain_pairs([tuple(r) for r in accounts.distinct().collect()])


def test_filed_texts_are_not_broadcast(spark, small_dir):
    how = plan(likely_duplicate_customers(src.customers(spark, small_dir)))
    assert re.search(r"SortMergeJoin \[file#", how) and not re.search(r"BroadcastHashJoin \[.*file#", how)
