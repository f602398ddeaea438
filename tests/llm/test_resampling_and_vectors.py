"""Importance resampling, vector codes and near-duplicate vectors against plain versions, odd rows included."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leakguard.llm import importance, vector_codes, vector_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_resample(docs, target):
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10000
    found = [(key, *plain_features(text)) for key, text in docs]
    s = Counter(bucket(f) for _, _, own in found for f in own)
    t = Counter(bucket(f) for text in target for f in plain_features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = []
    for key, words, own in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in map(bucket, own))
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: 20 * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_resampling_equals_features_spelt_out(spark):
    rng = np.random.default_rng(1)
    words = np.array(["The", "quick", "naïve", "狐", "x1", "Über", "a", "don't", "e-mail", "w" * 40])
    docs = [(i, " ".join(words[rng.integers(0, 10, rng.integers(0, 60))])) for i in range(60)]
    docs += [(60, None), (61, ""), (62, " .,\n"), (63, "long " * 30000), (64, docs[0][1]), (65, "q" * 70000 + " end")]
    target = ["the quick naïve 狐", None, "a a a"]
    table = spark.createDataFrame([(i, t, i, 0) for i, t in docs], "doc_id long, text string, key long, score int")
    found = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), "doc_id", percent=20)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_resample(docs, target)


def test_resampling_of_rows_without_a_key_and_of_empty_tables(spark):
    words = "one two three four five " * 5
    table = spark.createDataFrame([(None, words), (7, words), (7, words)], "doc_id long, text string")
    found = importance.resample(table, table.limit(0), "doc_id", percent=100).collect()
    assert sorted((str(r["doc_id"]), r["rank"]) for r in found if r["rank"]) == [("7", 1), ("7", 2)]
    assert [r["score"] for r in found if r["doc_id"] is None] == [None]
    assert importance.resample(table.limit(0), table, "doc_id").count() == 0


def test_features_do_not_depend_on_what_the_scanner_has_seen():
    texts = [b"one two  three", b"", b"two three four one"]
    fresh = importance.features(importance.WordScanner(), texts)
    scanner = importance.WordScanner()
    for _ in range(3):
        assert all(map(np.array_equal, fresh, importance.features(scanner, texts)))
        importance.features(scanner, [b"four five six"])


def test_products_of_whole_numbers_are_exact():
    rng = np.random.default_rng(2)
    a, b = (rng.integers(-(1 << 27), 1 << 27, (n, 33)) for n in (50, 16))
    exact = a.astype(object) @ b.astype(object).T
    assert (vector_codes.exact_products(a, b) == exact).all()


ODD_VECTORS = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1e30] * 16, [0.5] * 3, [0.25] * 16, [0.25] * 16]


def plain_codes(rows):
    numbers = np.array([[math.floor(4096 * x) for x in v] for _, v, _ in rows], object).reshape(len(rows), 8, -1)
    books = [[numbers[e, p].copy() for e in range(min(16, len(rows)))] for p in range(8)]

    def assign():
        distances = [[[((part[p] - entry) ** 2).sum() for entry in books[p]] for p in range(8)] for part in numbers]
        return [[d.index(min(d)) for d in row] for row in distances], [sum(min(d) for d in row) for row in distances]

    for _ in range(6):
        codes, _ = assign()
        for p in range(8):
            for e in range(len(books[p])):
                own = [numbers[i, p] for i in range(len(rows)) if codes[i][p] == e]
                if own:
                    books[p][e] = sum(own) // len(own)
    return *assign(), books


@pytest.mark.parametrize("size", [5, 200])
def test_codes_equal_plain_k_means(spark, size):
    rng = np.random.default_rng(size)
    rows = [(i, rng.normal(size=16).tolist(), i % 3 or None) for i in range(size)]
    odd = [(1000 + i, v, 9) for i, v in enumerate(ODD_VECTORS) if v is None or (v and (None in v or not max(v) < 1e9))]
    table = spark.createDataFrame([(*r, "other") for r in rows + odd], "vec_id long, v array<double>, label int, code string").repartition(5)
    coded, books = vector_codes.encode(table, "vec_id", "v", ["label"])
    found = {r["key"]: (list(r["code"]), r["error"], r["kept"]["label"]) for r in coded.collect()}
    codes, errors, plain_books = plain_codes(rows)
    assert found == {key: (code, error, label) for (key, _, label), code, error in zip(rows, codes, errors, strict=True)}
    assert books.tolist() == [[list(e) for e in book] for book in plain_books]


def test_codes_of_odd_vectors_and_none(spark):
    table = spark.createDataFrame(list(enumerate(ODD_VECTORS)), "vec_id long, v array<double>")
    coded, _ = vector_codes.encode(table, "vec_id", "v")
    assert sorted(r["key"] for r in coded.collect()) == [1, 2, 7, 8, 9]
    coded, books = vector_codes.encode(table.limit(0), "vec_id", "v")
    assert coded.count() == 0 and books.shape[1] == 0


def test_linked_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CHUNK", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 32))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    # A third of all rows are near copies of one vector; some are exact copies, and one is scaled.
    pick = np.where(rng.random(900) < 0.35, 0, rng.integers(1, 400, 900))
    vectors = np.array([(centres[p] if p < 6 else rng.normal(size=32) / 6) + rng.normal(size=32) * 0.022 for p in pick])
    vectors[5:12], vectors[12] = vectors[4], vectors[4] * 1e-200
    labels = [int(x) if x else None for x in rng.integers(0, 3, 900)]
    rows = [(i, v.tolist(), labels[i], 1) for i, v in enumerate(vectors)] + [(900 + i, v, 1, 1) for i, v in enumerate(ODD_VECTORS[:6])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, label int, n long")
    found = {r["vec_id"]: r for r in vector_duplicates.near_duplicate_vectors(table, "vec_id", "v", "label").collect()}
    units = vector_duplicates.unit_vectors(pa.array(vectors.tolist()), 32)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    close = (units @ units.T >= 0.98) & same & ~np.eye(900, dtype=bool)
    links = np.array([found[i]["n_links"] for i in range(900)])
    assert (links <= close.sum(axis=1)).all() and links.sum() >= 0.99 * close.sum()
    component = vector_duplicates.roots(900, *np.nonzero(close))
    assert np.mean([found[i]["component_id"] == c for i, c in enumerate(component)]) > 0.99
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())
    assert all((found[900 + i]["n_links"], found[900 + i]["component_id"]) == (0, 900 + i) for i in range(6))
    assert len(found) == 906


def test_vectors_that_share_keys_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], "a"), (1, [1.0, 0.01], "a"), (None, [1.0, 0.0], "a"), (3, [0.0, 1.0], "a")], "k long, v array<double>, l string")
    found = sorted((str(r["k"]), r["n_links"], r["component_id"], r["kept"]) for r in vector_duplicates.near_duplicate_vectors(table, "k", "v", "l").collect())
    assert found == [("1", 2, 1, True), ("1", 2, 1, True), ("3", 0, 3, True), ("None", 2, 1, False)]
    assert vector_duplicates.near_duplicate_vectors(table.limit(0), "k", "v", "l").count() == 0
