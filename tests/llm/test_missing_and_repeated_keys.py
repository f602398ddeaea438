"""Rows without a key, rows that share one, and repeated rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leakguard.llm import nearest, simhash, substring_dedup, warc

PASSAGE = " ".join(f"w{i}" for i in range(80))
OWN = " ".join(f"v{i}" for i in range(200))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, PASSAGE), (None, PASSAGE + " x"), (5, f"{OWN} {PASSAGE}"), (5, "short one"), (5, "short one"), (None, None)]
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, rows string, text_hash string")


def texts_of(frame):
    return sorted((r["doc_id"] or 0, r["text"] or "", r["text_hash"]) for r in frame.collect())


def test_one_row_of_each_group_stays(docs):
    kept = simhash.first_of_each_group(docs, "doc_id")
    assert kept.columns == docs.columns
    want = [(0, ""), (1, PASSAGE), (5, "short one"), (5, f"{OWN} {PASSAGE}")]
    assert texts_of(kept) == [(*row, "clash") for row in want]
    assert simhash.first_of_each_group(docs.limit(0), "doc_id").isEmpty()


def test_passages_are_cut_from_the_text_that_has_them(docs):
    found = substring_dedup.repeated_passages(docs, "doc_id").collect()
    assert [(r["doc_id"], r["start"], r["words"], r["source_id"]) for r in found] == [(5, 200, 80, 1)]
    want = [(0, ""), (0, PASSAGE + " x"), (1, PASSAGE), (5, "short one"), (5, "short one"), (5, OWN + " ")]
    assert texts_of(substring_dedup.cut_repeats(docs, "doc_id")) == sorted((*row, "clash") for row in want)


def test_captures_without_an_id_are_stored(spark):
    rows = [(1, "a"), (None, "b"), (None, "a" * 2000), (3, "a" * 2000), (2, "a" * 2000)]
    captures = spark.createDataFrame(rows, "capture_id long, html string").select(
        "capture_id", F.lit("u").alias("url"), F.lit(None).cast("timestamp").alias("captured_at"), F.col("html").cast("binary").alias("payload")
    )
    found = [(r["capture_id"], r["record_type"], r["refers_to"]) for r in warc.archive_captures(captures).collect()]
    assert found == [(None, "response", None), (None, "response", None), (1, "response", None), (2, "revisit", 3), (3, "response", None)]


def test_vectors_without_a_key_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (None, [9.0, 9.0]), (None, [8.0, 9.0]), (2, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_rows(table, F.lit(True), "vec_id", "embedding").collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]


def test_pages_with_any_whole_number_as_id_are_archived(spark, tmp_path):
    ids = [2**62, 10**12, -(10**12), 0, 5]
    pages = spark.createDataFrame([(i, "http://a.example/", "x" * 1000 if i else None) for i in ids], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.page_archive(spark, str(tmp_path)).collect()]
    revisits = [(i, 1000, "revisit", 2**62) for i in (-(10**12), 5, 10**12)]
    assert found == [revisits[0], (0, 0, "response", None), *revisits[1:], (2**62, 1000, "response", None)]
