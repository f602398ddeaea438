"""Balanced joins equal plain ones and send neither side to the driver."""

from __future__ import annotations

import pytest

from leakguard.operators.joins import join_few
from tests.compare import normalize, plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_repeated_rows_are_not_broadcast(spark, how):
    rows = spark.createDataFrame([(1, n) for n in range(50)] + [(None, 7), (2, 8), (4, 9)], "k long, n long")
    few = spark.sql("SELECT * FROM VALUES (1L, 'a'), (2L, 'b'), (3L, 'c'), (NULL, 'd') AS few(k, word)")  # Spark knows that it is small
    joined = join_few(rows, few, ["k"], how=how)
    words = {1: "a", 2: "b", None: "d"}
    wanted = [(r["k"], r["n"], words.get(r["k"])) for r in rows.collect() if how == "left" or r["k"] in words]
    assert "BroadcastExchange" not in plan(joined)
    assert normalize(joined.select("k", "n", "word").collect()) == normalize(wanted)
