"""Licence, language, quality, passage, page, archive and vector operators on small made-up rows."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakguard.llm import html_text, language_id, license_scan, nearest, quality_rules, substring_dedup, warc

DOCS = "doc_id long, text string, lang string, license string, score int"


def documents(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, (langs or {}).get(i, "en"), "clash", 1) for i, t in enumerate(texts)], DOCS)


def words(rng, n, kinds=400):
    return " ".join(f"{'aeiou'[rng.randrange(5)]}{rng.randrange(kinds)}x" for _ in range(n))


def test_licence_phrases_are_found_in_every_place(spark):
    rng = random.Random(2)
    phrases = list(license_scan.PHRASES)
    texts = [None, "", "CC-BY", "cc by cc by", "MIT\nLicense!", "mİt license", "the mit  licensed", "mit license" * 2]
    for _ in range(60):
        parts = [rng.choice([*phrases, "gnu general", "public license", "by", "cc", words(rng, rng.randrange(40))]) for _ in range(12)]
        texts.append(rng.choice([" ", "\n", "-"]).join(parts).upper())
    texts.append(words(rng, 5000) + " Apache License")
    found = {r["doc_id"]: r["license"] for r in license_scan.scan_licenses(documents(spark, texts), ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = [(at, label) for at in range(len(own)) for p, label in license_scan.PHRASES.items() if own[at : at + len(p.split())] == p.split()]
        assert (found[i]["n_words"], [tuple(p) for p in found[i]["places"]]) == (len(own), sorted(want)), text
    assert license_scan.scan_licenses(documents(spark, ["x"]).limit(0), ["doc_id"]).isEmpty()


def test_licence_notices_by_share_of_their_words(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are allowed"
    rows = license_scan.scan_licenses(documents(spark, [f"some words {notice} here", "source and binary forms"]), ["doc_id"])
    first, second = (r["license"] for r in rows.orderBy("doc_id").collect())
    assert first["labels"] == ["bsd"] and 0.8 <= first["score"] < 1
    assert second["labels"] == [] and second["score"] == 0


def test_language_of_held_out_texts(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").withColumn("score", F.lit("clash"))
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))), key="doc_id")
    found = language_id.identify_language(docs.where(language_id.held_out(F.col("doc_id"))), model, ["doc_id", "lang"]).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    assert found["score"].between(0, 1).all()


def test_code_length_is_that_of_a_distribution(spark):
    docs = documents(spark, ["abc abd abe", "xyz xyy", None, "12 !"], {1: "xx"})
    model = language_id.train(docs, key="doc_id")
    every = model.bits([b"ab" + bytes([c]) for c in range(256)]) - model.bits([b"ab"])
    assert np.allclose(np.exp2(-every).sum(axis=0), 1, atol=0.02)
    rows = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(docs, model, ["doc_id"]).collect()}
    assert rows == {0: "en", 1: "xx", 2: "und", 3: "und"}
    assert language_id.train(docs.limit(0), key="doc_id") is None
    assert language_id.identify_language(docs, None, ["doc_id"]).where("lang_pred = 'und'").count() == 4


def test_quality_measures(spark):
    rng = random.Random(4)
    texts = [None, "", "a b c a b c", "x\nx\n \n\nx # $", "éè  "] + [words(rng, 80, 3) + "\n" + words(rng, 5, 2) for _ in range(40)]
    docs = documents(spark, texts)
    found = quality_rules.judge(docs, quality_rules.learn_references(docs), ["doc_id"]).collect()
    for r in found:
        text = texts[r["doc_id"]] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {i + k for i in range(len(own) - 2) if windows[tuple(own[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert r["base_failed"] == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
    assert quality_rules.judge(docs, quality_rules.learn_references(docs.limit(0)), ["doc_id"]).count() == len(texts)


def test_quality_tells_labelled_texts_apart(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    judged = quality_rules.document_quality(spark, medium_dir).join(labels, "doc_id").where("not base_failed")
    kept = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert docs.count() and kept[1] > 0.99 and kept[0] < 0.2


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(6)
    shared, near = words(rng, 60, 10**6), words(rng, 200, 10**6)
    changed = near.split()
    changed[100] = "other"
    texts = [f"{words(rng, 90, 10**6)} {shared}", f"{near} {words(rng, 20, 10**6)}", f"{words(rng, 30, 10**6)} {' '.join(changed)}", None, "short"]
    texts += [f"begin{i}  {shared}\n{words(rng, 70, 10**6)}" for i in range(30)] + [shared, words(rng, 3000, 10**6)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {(r["doc_id"], r["source_id"]): r for r in substring_dedup.repeated_passages(docs, "doc_id").collect()}
    assert {d for d, _ in found} == {2, *range(5, 36)}
    assert (found[7, 0]["start"], found[7, 0]["words"], found[7, 0]["similarity"]) == (1, 60, 1.0)
    assert found[2, 1]["words"] >= 199 and found[2, 1]["similarity"] >= 0.8
    left = {r["doc_id"]: r for r in substring_dedup.cut_repeats(docs, "doc_id").collect()}
    assert set(left) == set(range(len(texts))) - {35}
    assert left[0]["text"] == texts[0] and left[3]["text"] is None
    assert left[7]["text"] == texts[7].replace(shared, "") and left[7]["n_chars"] == len(left[7]["text"])


def test_short_passages_with_a_changed_word_are_found(spark):
    rng = random.Random(7)
    texts, want = [], set()
    for i in range(300):
        passage = words(rng, 50 + i % 11, 10**6).split()
        at = rng.randrange(8, len(passage) - 8)
        changed = [passage[:at] + ["other"] + passage[at:], passage[:at] + passage[at + 1 :], passage[:at] + ["other"] + passage[at + 1 :]][i % 3]
        texts += [f"{words(rng, 70, 10**6)} {' '.join(p)} {words(rng, 70, 10**6)}" for p in (passage, changed)]
        want.add((2 * i + 1, 2 * i))
    found = substring_dedup.repeated_passages(documents(spark, texts), "doc_id").collect()
    assert {(r["doc_id"], r["source_id"]) for r in found} == want


def test_passages_around_a_common_phrase_are_found(spark):
    """Many documents have a phrase too short to count; pairs of later ones share more around it, some with a changed word."""
    rng = random.Random(8)
    texts, want = [], set()
    phrase = words(rng, 47, 10**6)
    for i in range(40):
        texts.append(f"{words(rng, 60, 10**6)} {phrase} {words(rng, 60, 10**6)}")
    for i in range(40):
        before, after = words(rng, i % 5, 10**6), words(rng, 12 - i % 5, 10**6)
        passage = f"{before} {phrase} {after}"
        changed = passage.replace(phrase.split()[20], "other") if i % 4 == 3 else passage
        want.add(len(texts) + 1)
        texts += [f"{words(rng, 60, 10**6)} {p} {words(rng, 60, 10**6)}" for p in (passage, changed)]
    found = substring_dedup.repeated_passages(documents(spark, texts), "doc_id").collect()
    assert {r["doc_id"] for r in found} == want
    assert all(r["source_id"] == r["doc_id"] - 1 for r in found)


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this site.</div>
<article><h1>A &amp; B</h1><p>One<br>two&nbsp; <a href="x">three</a>.<p>Be.</p><div id="comments"><p>Nice!</p></div></article>
<aside>More</aside><form>Search <input></form><footer>&copy; someone</footer></body></html>"""


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post category-social"><p>{}</p></article>',
        '<div class="layout has-sidebar"><div class="sidebar"><p>Aside</p></div><article><p>{}</p></article></div>',
        '<div class="share-page"><div id="main"><p>{}</p><div class="comments"><article><p>Nice!</p></article></div></div></div>',
        '<main><p class="ad">Buy<p>{}</p></main>',
        '<main><p class="ad">Buy <b>now<div>{}</div></main>',
        '<article><p>{}</p></article><aside><article><p>Other news</p></article></aside>',
    ],
)
def test_articles_in_or_beside_marked_elements_are_main_text(page):
    text = "This is the text of the article."
    assert html_text.main_text(f"<html><body>{page.format(text)}</body></html>", html_text.default_tree()) == text


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<![odd <p"), (5, "<p>" + "word " * 40)], "page_id long, html string")
    found = {r["page_id"]: r["main_text"] for r in html_text.extract_main_text(pages, ["page_id"]).collect()}
    assert found[1] == "A & B\nOne two three.\nBe."
    assert (found[2], found[3], found[5]) == ("", "", ("word " * 40).strip())


def test_labelled_blocks_are_learnt():
    table = np.array([line.split() for line in html_text.LABELLED.split("\n") if line], float)
    tree = html_text.default_tree()
    assert all(tree(tuple(row[:-1])) == row[-1] for row in table)


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 8])
def test_loser_tree_merges_like_heapq(runs):
    rng = random.Random(runs)
    lists = [sorted(rng.randrange(50) for _ in range(rng.randrange(30))) for _ in range(runs)]
    assert list(warc.merge_runs([iter(x) for x in lists])) == list(heapq.merge(*lists))


def test_archives_hold_every_capture(spark, monkeypatch):
    monkeypatch.setattr(warc, "GROUP_ROWS", 3)
    monkeypatch.setattr(warc, "RANGE_ROWS", 10)
    long = "long é \r\n\r\nWARC/1.1\r\n" * 60
    rows = [(i, f"http://b.example/{i % 4}", (long, "short", None, f"own {i}")[i % 4]) for i in range(40)] + [(90, None, long), (91, "a\r\nb: c", "")]
    captures = spark.createDataFrame(rows, "capture_id long, url string, html string").select(
        "capture_id", "url", F.timestamp_seconds(F.col("capture_id") % 7).alias("captured_at"), F.col("html").cast("binary").alias("payload")
    )
    found = warc.archive_captures(captures.repartition(4)).collect()
    keys = [(r["url_key"], r["captured_at"], r["capture_id"]) for r in found]
    assert keys == sorted(keys) and len(keys) == len(rows)
    by_id = {r["capture_id"]: r for r in found}
    for i, _, html in rows:
        revisit = html == long and i != 90
        assert by_id[i]["payload_bytes"] == len((html or "").encode())
        assert (by_id[i]["record_type"], by_id[i]["refers_to"]) == (("revisit", 90) if revisit else ("response", None))
    assert warc.archive_captures(captures.limit(0)).isEmpty()


def test_nearest_rows(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=16).astype("float32").tolist() for _ in range(600)]
    vectors[10:40] = [vectors[10]] * 30  # many equal rows
    bad = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows = [(i, v) for i, v in enumerate(vectors + bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_rows(table, F.col("vec_id") % 5 == 0, "vec_id", "embedding", k=10).toPandas()
    matrix, hits = np.array(vectors, float), 0
    for query, own in found.groupby("query_id"):
        scores = np.einsum("ij,j->i", matrix, matrix[query])
        others = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:10]
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own["score"], scores[own["id"]])
        hits += len(set(others) & set(own["id"]))
    assert found["query_id"].nunique() == 120 and hits >= 0.9 * 1200
    assert nearest.nearest_rows(table.limit(0), F.lit(True), "vec_id", "embedding").isEmpty()
