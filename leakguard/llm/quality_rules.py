"""Quality rules: reject texts whose make-up diverges from that of their language.

Two histograms describe a text: its bytes by class of character, and its words by common
word of the language (one bin for all others). References are the same histograms over
every document of a language. A text is rejected when the Jensen-Shannon distance between
its histogram and its language's is too large; texts too short for a histogram to
mean much are only held to the simple rules.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.batches import texts
from leakguard.session import ensure_checkpoint_dir

#: The characters of each class of the histogram; other ASCII characters and all beyond ASCII make two more.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\v\f",
    b"\n",
    b".,;:'\"?!-()",
)
OTHER_ASCII, BEYOND_ASCII = len(CLASSES), len(CLASSES) + 1
CLASS_OF = np.full(256, BEYOND_ASCII, np.uint8)
CLASS_OF[:128] = OTHER_ASCII
for _number, _members in enumerate(CLASSES):
    CLASS_OF[list(_members)] = _number
N_CLASSES = len(CLASSES) + 2

SYMBOLS = b"#*$%&|<>"
#: A common word has at least this share of a language's words, so a language has 200 at most.
COMMON_SHARE = 0.005


@dataclass(frozen=True)
class Limits:
    min_words: int = 50
    max_repeated_percent: int = 50
    #: Histograms of shorter texts are not judged.
    min_class_bytes: int = 200
    min_histogram_words: int = 100
    #: Jensen-Shannon distances, from 0 (equal) to 1 (nothing in common).
    max_class_distance: float = 0.32
    max_word_distance: float = 0.3


@dataclass(frozen=True)
class References:
    """The languages, in order, and for each: shares of the character classes; common words; their shares, others last."""

    languages: tuple[str, ...]
    classes: np.ndarray
    words: tuple[tuple[bytes, ...], ...]
    shares: tuple[np.ndarray, ...]


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (square root of the divergence in bits) along the last axis."""
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=-1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


def class_counts(text: bytes) -> np.ndarray:
    return np.bincount(CLASS_OF[np.frombuffer(text, np.uint8)], minlength=N_CLASSES)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: dict[str, Counter] = defaultdict(Counter)
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(N_CLASSES, np.int64))
        for lang, text in zip(batch["lang"].to_pylist(), texts(batch["text"]), strict=True):
            words[lang].update(text.lower().split())
            classes[lang] += class_counts(text)
        for lang, counted in words.items():
            keys = [*counted, *([None] * N_CLASSES)]
            numbers = [*([-1] * len(counted)), *range(N_CLASSES)]
            n = [*counted.values(), *classes[lang].tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array(keys, pa.binary()), pa.array(numbers, pa.int32()), pa.array(n, pa.int64())],
                ["lang", "word", "class", "n"],
            )


def learn_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> References:
    """Histograms over every document that names its language.

    What comes back to the driver has, for each language, one row per character class and at
    most ``1 / COMMON_SHARE`` common words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labelled = docs.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    counted = (
        labelled.mapInArrow(_count, "lang string, word binary, class int, n long")
        .groupBy("lang", "word", "class")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    words = counted.where("class < 0")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    common = (
        words.join(F.broadcast(totals), "lang")
        .where(F.col("n") >= COMMON_SHARE * F.col("total"))
        .select("lang", "word", (F.col("n") / F.col("total")).alias("share"))
        .collect()
    )
    by_class = defaultdict(lambda: np.zeros(N_CLASSES))
    for r in counted.where("class >= 0").collect():
        by_class[r["lang"]][r["class"]] = r["n"]
    by_word: dict[str, dict[bytes, float]] = defaultdict(dict)
    for r in common:
        by_word[r["lang"]][bytes(r["word"])] = r["share"]
    languages = sorted(x for x, n in by_class.items() if n.sum())
    words_of = [tuple(sorted(by_word[x])) for x in languages]
    return References(
        tuple(languages),
        np.array([by_class[x] / by_class[x].sum() for x in languages]).reshape(-1, N_CLASSES),
        tuple(words_of),
        tuple(
            np.array([*(by_word[x][w] for w in own), max(0.0, 1 - sum(by_word[x].values()))])
            for x, own in zip(languages, words_of, strict=True)
        ),
    )


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words within windows of ``width`` words that occur twice or more, the first included."""
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    size = len(words) - width + 1
    key, kinds = ids[:size], len(numbers)
    for i in range(1, width):
        key = key * len(numbers) + ids[i : i + size]
        kinds *= len(numbers)
        if kinds * len(numbers) >= 1 << 63:  # number the windows so far anew, before they overflow
            key = np.unique(key, return_inverse=True)[1]
            kinds = int(key.max()) + 1
    _, where, n = np.unique(key, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(n[where] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[starts + i] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines that have a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _distances(counts: list[np.ndarray], references: list[np.ndarray], own: np.ndarray) -> np.ndarray:
    """Distance of each text to the reference of its language, or to the nearest one if ``own`` is -1.

    counts: for each language, a matrix of texts and bins.
    """
    every = np.array([jensen_shannon(c / np.maximum(c.sum(axis=1, keepdims=True), 1), r) for c, r in zip(counts, references, strict=True)])
    return np.where(own >= 0, every[own, np.arange(len(own))], every.min(axis=0))


def judge(docs: DataFrame, references: References, keep: list[str], text: str = "text", lang: str = "lang", limits: Limits | None = None) -> DataFrame:
    """Measure and judge each row's whole text; every input row gives one row.

    A text is compared with the reference of its language, or with the nearest one if that is
    null or has none.

    Returns the columns ``keep``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``; ``class_distance`` and ``word_distance`` (null where the text is too
    short, or no language is known); ``base_failed`` and ``kept``. A null text counts as empty:
    it has no words and fails the simple rules.
    """
    limits = limits or Limits()
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
    number_of = {x: i for i, x in enumerate(references.languages)}
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = (
        f"row {row.schema['row'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, "
        "class_distance double, word_distance double, base_failed boolean, kept boolean"
    )
    no_language = not len(references.classes)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = texts(batch["text"])
            table = np.zeros((len(data), len(counts)), np.int64)
            classes = np.zeros((len(data), N_CLASSES), np.int64)
            common = [np.zeros((len(data), len(s)), np.int64) for s in references.shares]
            for i, t in enumerate(data):
                words = t.split()
                joined = b"".join(words)
                # Bytes 0x80-0xBF continue a character.
                continued = int(np.count_nonzero(np.frombuffer(joined, np.uint8) & 0xC0 == 0x80))
                table[i] = (
                    len(words),
                    len(joined) - continued,
                    len(t) - len(t.translate(None, SYMBOLS)),
                    repeated_lines(t),
                    repeated_words(words),
                )
                classes[i] = class_counts(t)
                found = Counter(t.lower().split())
                for listed, out in zip(references.words, common, strict=True):
                    out[i, :-1] = [found[w] for w in listed]
                    out[i, -1] = len(words) - out[i, :-1].sum()
            n = table[:, 0]
            failed = (n < limits.min_words) | (100 * table[:, 4] > limits.max_repeated_percent * n)
            short = (classes.sum(axis=1) < limits.min_class_bytes) | no_language
            few = (n < limits.min_histogram_words) | no_language
            own = np.array([number_of.get(x, -1) for x in batch["lang"].to_pylist()], int)
            by_class = np.zeros(len(data)) if no_language else _distances([classes] * len(common), list(references.classes), own)
            by_word = np.zeros(len(data)) if no_language else _distances(common, list(references.shares), own)
            odd = (~short & (by_class > limits.max_class_distance)) | (~few & (by_word > limits.max_word_distance))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    *(pa.array(c) for c in table.T),
                    pa.array(by_class, mask=short),
                    pa.array(by_word, mask=few),
                    pa.array(failed),
                    pa.array(~failed & ~odd),
                ],
                ["row", *counts, "class_distance", "word_distance", "base_failed", "kept"],
            )

    return row.mapInArrow(measure, schema).select("row.*", *counts, "base_failed", "kept", "class_distance", "word_distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document, against references from all of them."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return judge(docs, learn_references(docs), ["doc_id"])
