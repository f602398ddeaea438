"""Passages of many near copies: nearly all that a comparison of all pairs finds, with work in proportion."""

from __future__ import annotations

import numpy as np
import pytest

from leakguard.llm import substring_dedup


def all_pairs(copies: np.ndarray) -> np.ndarray:
    """Words of passages that an earlier text has too, for texts in which words were only replaced."""
    repeated = np.zeros(copies.shape, bool)
    for i in range(1, len(copies)):
        same = np.lib.stride_tricks.sliding_window_view(copies[:i] == copies[i], 5, axis=1).all(axis=2)
        common = np.lib.stride_tricks.sliding_window_view(same, 46, axis=1).sum(axis=2)
        for start in np.flatnonzero((common / (92 - common) >= 0.8).any(axis=0)):
            repeated[i, start : start + 50] = True
    return repeated


@pytest.mark.parametrize("changed", [0.05, 0.01])
def test_passages_of_growing_groups(spark, changed):
    for size in (25, 100, 400):
        rng = np.random.default_rng(size)
        copies = np.tile(rng.integers(0, 10**9, 200), (size, 1))
        other = rng.random(copies.shape) < changed
        copies[other] = rng.integers(0, 10**9, other.sum())
        texts = [(i, " ".join(map(str, words))) for i, words in enumerate(copies)]
        passages = substring_dedup.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id").collect()
        found = np.zeros(copies.shape, bool)
        for r in passages:
            assert r["source_id"] < r["doc_id"] and r["similarity"] >= 0.8
            found[r["doc_id"], r["start"] : r["start"] + r["words"]] = True
        wanted = all_pairs(copies)
        assert (found & wanted).sum() >= 0.9 * wanted.sum()
        assert (found & ~wanted).sum() <= 0.1 * found.sum()
        assert len(passages) <= 6 * size


def test_empty_and_very_long_texts(spark):
    rng = np.random.default_rng(0)
    long = " ".join(map(str, rng.integers(0, 10**9, 300_000)))
    docs = spark.createDataFrame([(1, long), (2, "own " + long), (3, ""), (4, None)], "doc_id long, text string")
    assert [(r["doc_id"], r["start"], r["words"]) for r in substring_dedup.repeated_passages(docs, "doc_id").collect()] == [(2, 1, 300_000)]
    assert substring_dedup.repeated_passages(docs.limit(0), "doc_id").isEmpty()
    assert substring_dedup.cut_repeats(docs.limit(0), "doc_id").isEmpty()
