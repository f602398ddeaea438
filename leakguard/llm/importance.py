"""Draw documents that resemble a target text collection, by importance resampling on hashed n-grams.

Every run of one to three words is a feature, and its CRC-32 picks one of a fixed number of
buckets. A bucket that the target fills more than the corpus does speaks for a document; the
sum over its features, plus Gumbel noise that a seed and the key fix, is its score, so that the
highest scores are a weighted sample without replacement.

Words are looked up by an Aho-Corasick automaton of all distinct words met so far, each between
two delimiters. A match yields the word's payload, its CRC and length. The CRC of a longer
feature follows from those of adjacent words, so no feature is ever put together as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.batches import texts
from leakguard.operators.ranking import prefix_sums
from leakguard.session import ensure_checkpoint_dir

BUCKETS = 10_000
#: Words in the longest feature.
LONGEST = 3
#: Words that an automaton holds at most; payloads of others are worked out where they stand.
MOST_WORDS = 200_000
#: The automaton is built anew when there are so many times the words it holds.
GROWTH = 1.25
#: Bytes of text to scan at once; a longer text is scanned whole.
SCAN_BYTES = 1 << 20
_SPACE = zlib.crc32(b" ")


def _is_word_byte(byte: int) -> bool:
    """Digits, letters and all bytes of characters beyond ASCII."""
    return chr(byte).isalnum() if byte < 0x80 else True


#: Lower-cases A-Z and makes each byte outside words a space.
WORDS_ONLY = bytes(ord(chr(b).lower()) if b < 0x80 and _is_word_byte(b) else b if _is_word_byte(b) else 0x20 for b in range(256))


def _applied(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by its images of every value of each byte."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


@lru_cache
def _zero_bytes() -> np.ndarray:
    """What ``d * 16**p`` more zero bytes make of a CRC, as a linear map for each p and d."""
    unit = np.array([[zlib.crc32(b"\0", b << 8 * j) ^ zlib.crc32(b"\0") for b in range(256)] for j in range(4)], np.uint32)
    same = np.array([[b << 8 * j for b in range(256)] for j in range(4)], np.uint32)
    maps = []
    for _ in range(8):
        digits = [same]
        for _ in range(15):
            digits.append(_applied(unit, digits[-1]))
        maps.append(digits)
        unit = _applied(unit, digits[-1])
    return np.array(maps)


def followed_by(crc: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of texts put together, from the CRC of each part and the length of the second."""
    maps = _zero_bytes().reshape(8, 16 * 4 * 256)
    place = 0
    while place < 8 and (rest := length >> 4 * place).any():
        digit = (rest & 15) * 1024
        table = maps[place]
        crc = (
            table[digit + (crc & 255)]
            ^ table[digit + 256 + (crc >> 8 & 255)]
            ^ table[digit + 512 + (crc >> 16 & 255)]
            ^ table[digit + 768 + (crc >> 24)]
        )
        place += 1
    return crc ^ other


class WordScanner:
    """Finds the words of texts and their payloads; learns new words as it meets them."""

    def __init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        self.payloads: dict[bytes, int] = {}
        self.ready = 0

    def _payload(self, word: bytes) -> int:
        found = self.payloads.get(word)
        if found is None:
            found = zlib.crc32(word) << 31 | len(word)
            if len(self.payloads) < MOST_WORDS:
                self.payloads[word] = found
        return found

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word begins, its CRC and its length in bytes."""
        spaced = b" " + text.translate(WORDS_ONLY) + b" "
        inside = np.frombuffer(spaced, np.uint8) != 0x20
        borders = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        begins, ends = borders[::2], borders[1::2]
        matches = list(self.automaton.iter(spaced.decode("latin-1"))) if self.ready else []
        payloads = np.fromiter((payload for _, payload in matches), np.int64, len(matches))
        if len(matches) < len(begins):
            known = np.searchsorted(ends, np.fromiter((end for end, _ in matches), np.int64, len(matches)))
            whole = np.zeros(len(begins), np.int64)
            whole[known] = payloads
            new = np.ones(len(begins), bool)
            new[known] = False
            for i in np.flatnonzero(new).tolist():
                whole[i] = self._payload(spaced[begins[i] : ends[i]])
            payloads = whole
            self._grow()
        return begins - 1, (payloads >> 31).astype(np.uint32), payloads & 0x7FFFFFFF

    def _grow(self) -> None:
        """Take new words into the automaton once there are enough to be worth building it anew."""
        if len(self.payloads) >= GROWTH * self.ready:
            for word, payload in islice(self.payloads.items(), self.ready, None):
                # Bytes stand for characters, so that the automaton works on UTF-8.
                self.automaton.add_word(f" {word.decode('latin-1')} ", payload)
            self.automaton.make_automaton()
            self.ready = len(self.payloads)


@lru_cache
def word_scanner() -> WordScanner:
    """One for each worker process: its words serve all tasks that the process runs."""
    return WordScanner()


def features(scanner: WordScanner, documents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All features of some texts: the number of the text, and the bucket; and the words of each text."""
    sizes = np.array([len(d) + 1 for d in documents], np.int64)
    begins, crc, length = scanner.scan(b" ".join(documents))
    owner = np.searchsorted(np.cumsum(sizes), begins, "right")
    owners, buckets = [owner], [crc % BUCKETS]
    joined = crc
    for size in range(1, LONGEST):
        spaced = followed_by(joined[:-1], np.uint32(_SPACE), np.ones(max(len(joined) - 1, 0), np.int64))
        joined = followed_by(spaced, crc[size:], length[size:])
        within = owner[: len(joined)] == owner[size:]
        owners.append(owner[size:][within])
        buckets.append(joined[within] % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets), np.bincount(owner, minlength=len(documents))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows by the megabyte of text, or one row with more."""
    for batch in batches:
        documents = texts(batch["text"])
        piece = np.cumsum([len(d) for d in documents]) // SCAN_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(documents)]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            if end > begin:
                yield batch.slice(begin, end - begin), documents[begin:end]


def bucket_counts(table: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts together fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, total = word_scanner(), np.zeros(BUCKETS, np.int64)
        for _, documents in _pieces(batches):
            total += np.bincount(features(scanner, documents)[1], minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counted = table.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum()), float(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_corpus + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
            for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist(), strict=True)
        ],
        np.int64,
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the seed and the key alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def resample(
    docs: DataFrame, target: DataFrame, key: str, text: str = "text", percent: int = 5, least_words: int = 20, seed: int = 42
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of those long enough.

    Both tables have a column ``text``. Returns a row for each document: ``key``, ``n_features``,
    ``weight``, ``score`` and ``rank``: 1, 2, 3... for those drawn, highest score first and ties
    by key; null for others. Counts cover all texts of both tables. Null and empty texts have no
    feature and weight 0. Rows without a key have no score and are never drawn; those that
    share a key are drawn one by one. Empty tables are fine: without a target all gains follow from the corpus alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = word_scanner()
        for batch, documents in _pieces(batches):
            owner, bucket, words = features(scanner, documents)
            # Sums of whole numbers, exact in doubles.
            weight = np.bincount(owner, weights=gain[bucket], minlength=len(documents)).astype(np.int64)
            found = np.bincount(owner, minlength=len(documents))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(words), pa.array(found), pa.array(weight)], ["key", "n_words", "n_features", "weight"]
            )

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_words long, n_features long, weight long"
    able = (F.col("n_words") >= least_words) & F.col("key").isNotNull()
    weighed = rows.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed)).withColumn("able", able)
    weighed = weighed.checkpoint()
    drawn = weighed.where("able").count() * percent // 100
    order = [F.col("able").desc(), F.col("score").desc(), F.col("key").asc()]
    placed = prefix_sums(weighed, [], order, {"place": F.lit(1)})
    rank = F.when(F.col("able") & (F.col("place") <= drawn), F.col("place").cast("long"))
    return placed.select(F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five of every hundred documents, those most like the benchmark's texts, with the scores of all."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    target = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return resample(docs, target, "doc_id")
