"""Find licence notices in documents by an exact set-similarity join.

Texts are cut into overlapping blocks of words. A licence template is found in a
block when the block holds at least the template's share (``containment``) of the
template's distinct words. The join is exact and never compares a block with a
template it cannot match:

* words are ordered by how many documents hold them, rarest first;
* a template with ``n`` words that needs ``c`` of them is indexed under its
  ``n - c + 1`` rarest words only, one of which every match must hold (prefix filter);
* a block with fewer template words than ``c`` is dropped (length filter);
* the places of the shared word in both ordered sets bound the overlap that is still
  possible (positional filter).

Short phrases ("MIT License") are templates that must be held whole; their exact
places are then read off the block. Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Everything but ASCII letters, digits and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that name a licence wherever their words stand one after the other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of public licence notices, and the licence that each stands for.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
}

#: Words in a block, and from the start of one block to the next. A template of up to
#: ``BLOCK - STEP`` words always lies within one block.
BLOCK, STEP = 64, 32

INDEX_SCHEMA = (
    "word string, template_place int, label string, phrase boolean, "
    "template_words array<string>, template_set array<string>, needed int"
)


@dataclass(frozen=True)
class Template:
    words: tuple[str, ...]
    label: str
    phrase: bool  # its words must stand one after the other

    def needed(self, containment: float) -> int:
        n = len(set(self.words))
        return n if self.phrase else ceil(containment * n - 1e-9)


def default_templates() -> list[Template]:
    return [
        *(Template(tuple(text.split()), label, True) for text, label in PHRASES.items()),
        *(Template(tuple(text.split()), label, False) for text, label in NOTICES.items()),
    ]


def _split(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def _strings(values) -> Column:
    return F.array(*(F.lit(v) for v in values)).cast("array<string>")


def word_order(docs: DataFrame, templates: list[Template], text: str = "text") -> list[str]:
    """The templates' words, those in the fewest documents first (ties by spelling).

    Counts every document; what comes back has one entry per template word, whatever the corpus.
    """
    vocabulary = sorted({w for t in templates for w in t.words})
    held = F.array_intersect(_split(F.lower(F.col(f"`{text}`"))), _strings(vocabulary))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}
    return sorted(vocabulary, key=lambda w: (found.get(w, 0), w))


def index_rows(templates: list[Template], order: list[str], containment: float) -> list[tuple]:
    """A row for each template and prefix word; how many depends on the templates alone."""
    rank = {w: i for i, w in enumerate(order)}
    rows = []
    for t in templates:
        distinct = sorted(set(t.words), key=rank.__getitem__)
        needed = t.needed(containment)
        for place, word in enumerate(distinct[: len(distinct) - needed + 1]):
            rows.append((word, place, t.label, t.phrase, list(t.words), distinct, needed))
    return rows


def scan_licenses(
    docs: DataFrame,
    keep: list[str],
    text: str = "text",
    templates: list[Template] | None = None,
    containment: float = 0.8,
) -> DataFrame:
    """The licence notices in each row's text; every input row gives one row, repeated ones too.

    Returns the columns ``keep`` and a struct ``license``, so that no other column name can
    clash: ``n_words``; ``places``, the (start word, label) pairs of phrases in order;
    ``phrase_labels`` and ``labels`` (sorted, distinct; the latter with the notices' labels);
    ``score``, the largest share of a template's words found in one block, 0 if no template
    reaches ``containment``. A null or empty text has no words, no labels and score 0. An
    empty table gives an empty one. Raises ValueError for a template longer than the overlap
    of two blocks.
    """
    templates = default_templates() if templates is None else templates
    if any(len(t.words) > BLOCK - STEP for t in templates):
        raise ValueError(f"a template may have {BLOCK - STEP} words at most")
    order = word_order(docs, templates, text)
    rows = index_rows(templates, order, containment)
    prefixes = sorted({r[0] for r in rows})
    index = docs.sparkSession.createDataFrame(rows, INDEX_SCHEMA)

    words = F.filter(_split(F.col(f"`{text}`")), lambda w: w != "")
    # Lower-casing beyond ASCII can only add candidates; blocks are lower-cased exactly below.
    may_match = F.arrays_overlap(_split(F.lower(F.col(f"`{text}`"))), _strings(prefixes))
    cut = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STEP)),
        lambda at: F.struct(
            at.alias("start"),
            F.transform(F.slice("words", at + 1, BLOCK), lambda w: F.translate(w, UPPER, LOWER)).alias("words"),
        ),
    )
    blocks = (
        docs.select(
            F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"),
            F.monotonically_increasing_id().alias("row_id"),
            words.alias("words"),
            may_match.alias("may_match"),
        )
        .select("row", "row_id", F.size("words").alias("n_words"), F.explode_outer(F.when(F.col("may_match"), cut)).alias("block"))
        # The template words that a block holds, rarest first.
        .withColumn("known", F.array_intersect(_strings(order), F.col("block.words")))
        .select("*", F.posexplode_outer("known").alias("block_place", "block_word"))
    )
    possible = F.least("block_place", "template_place") + F.least(
        F.size("known") - F.col("block_place"), F.size("template_set") - F.col("template_place")
    )
    matched = blocks.join(
        F.broadcast(index),
        (F.col("block_word") == F.col("word")) & (F.size("known") >= F.col("needed")) & (possible >= F.col("needed")),
        "left",
    ).withColumn("overlap", F.size(F.array_intersect("known", "template_set")))
    # Each place counts in the one block whose first STEP words it starts in.
    starts = F.filter(
        F.sequence(F.lit(0), F.lit(STEP - 1)),
        lambda at: F.slice("block.words", at + 1, F.size("template_words")) == F.col("template_words"),
    )
    enough = F.col("overlap") >= F.col("needed")
    places = F.when(
        enough & F.col("phrase"),
        F.transform(starts, lambda at: F.struct((at + F.col("block.start")).cast("long").alias("start"), F.col("label"))),
    )
    return (
        matched.withColumn("places", places)
        .withColumn("found", F.coalesce(enough & (~F.col("phrase") | (F.size("places") > 0)), F.lit(False)))
        .groupBy("row_id")
        .agg(
            F.first("row").alias("row"),
            F.struct(
                F.first("n_words").cast("long").alias("n_words"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"),
                F.array_sort(F.collect_set(F.when(F.col("found") & F.col("phrase"), F.col("label")))).alias("phrase_labels"),
                F.array_sort(F.collect_set(F.when(F.col("found"), F.col("label")))).alias("labels"),
                F.coalesce(F.max(F.when(F.col("found"), F.col("overlap") / F.size("template_set"))), F.lit(0.0)).alias("score"),
            ).alias("license"),
        )
        .select("row.*", "license")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: how many, where the first and last start, and labels."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    places = F.col("license.places")
    return scan_licenses(docs, ["doc_id"]).select(
        "doc_id",
        "license.n_words",
        F.size(places).cast("long").alias("n_base"),
        F.try_element_at(places, F.lit(1))["start"].alias("first_word"),
        F.try_element_at(places, F.lit(-1))["start"].alias("last_word"),
        F.array_join("license.phrase_labels", ",").alias("base_labels"),
        F.array_join("license.labels", ",").alias("labels"),
        "license.score",
    )
