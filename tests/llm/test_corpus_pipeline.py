"""The corpus pipeline's stages on a small table with missing texts, copies and clashing column names."""

from __future__ import annotations

import os

import numpy as np
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline


def test_packed_ids_are_those_of_the_kept_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    # Made-up columns that carry names used inside the stages.
    docs = docs.select("*", F.lit("r").alias("row"), F.lit(1).alias("kept"), F.lit(2.0).alias("score"), F.lit("w").alias("words"))
    copies = docs.where("doc_id < 40").withColumn("doc_id", F.col("doc_id") + 1_000_000)
    empty = docs.where("doc_id < 4").withColumn("doc_id", F.col("doc_id") + 2_000_000).withColumn("text", F.when(F.col("doc_id") % 2 == 0, ""))
    kept = docs.unionByName(copies).unionByName(empty).checkpoint()
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, small_dir).checkpoint()
        assert kept.columns == columns, name
        assert 0 < kept.count() <= before.count(), name
        assert kept.join(before, "doc_id", "left_anti").isEmpty(), name
    assert kept.where("doc_id >= 1000000").isEmpty()  # the first of equal documents stays

    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, small_dir).orderBy("doc_id", "start").collect()
    found: dict[int, list[int]] = {}
    for p in pieces:
        found.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
