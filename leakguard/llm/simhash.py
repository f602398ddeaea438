"""Near-duplicate documents by SimHash fingerprints and a covering code of anchors.

A covering code is a set of anchors such that every bit string lies within a known radius
of one. The binary Golay code is perfect: each 23-bit string has exactly one anchor within
3 bits. Two sections of 23 bits of a fingerprint thus have one home anchor each. If another
fingerprint differs in ``d`` bits, split as ``i + j`` over the sections, the home anchors lie
within ``3 + i`` and ``3 + j`` bits of its sections. So each fingerprint is copied to all
anchor pairs within the radius plus the threshold, and compared there with those at home:
no close pair is missed, and the copies per fingerprint (about 60 for two bits) do not
depend on how many fingerprints there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.batches import ragged, texts
from leakguard.llm.components import connected_components
from leakguard.session import ensure_checkpoint_dir

SECTION, RADIUS = 23, 3
#: Generator polynomial of the binary Golay code.
GOLAY = 0b110001110101
SEED = 42


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of a text's word shingles, repeats counted; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words)))), strict=False))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", width: int = 3) -> DataFrame:
    """The columns ``keep`` and each whole text's ``fingerprint`` as a signed 64-bit number."""
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{text}`").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, width) for t in texts(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found.view(np.int64))], ["row", "fingerprint"])

    schema = f"row {row.schema['row'].dataType.simpleString()}, fingerprint long"
    return row.mapInArrow(compute, schema).select("row.*", "fingerprint")


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit value by the generator; 0 for the code's anchors."""
    rest = values.copy()
    for bit in range(SECTION - 1, 10, -1):
        rest ^= (rest >> bit & 1) * (GOLAY << (bit - 11))
    return rest


@lru_cache
def _steps_to_anchors(threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By syndrome: the bit patterns that lead to an anchor, nearest first.

    Returns the patterns of all syndromes in one array, where each syndrome begins, and how
    many of its patterns have ``RADIUS + e`` bits at most, for each e up to ``threshold``.
    """
    by_weight = [
        np.array([sum(1 << b for b in bits) for bits in combinations(range(SECTION), w)], np.int64)
        for w in range(RADIUS + threshold + 1)
    ]
    patterns = np.concatenate(by_weight)
    weights = np.repeat(np.arange(len(by_weight)), [len(p) for p in by_weight])
    syndromes = _syndrome(patterns)
    order = np.lexsort((weights, syndromes))
    within = np.stack([np.bincount(syndromes[weights <= RADIUS + e], minlength=2048) for e in range(threshold + 1)], axis=1)
    begins = np.cumsum(within[:, -1]) - within[:, -1]
    return patterns[order], begins, within


def anchors(values: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor pairs within reach of each fingerprint: its row number, and the pair as one number.

    With threshold 0, these are the home anchors, one pair for each fingerprint.
    """
    patterns, begins, within = _steps_to_anchors(threshold)
    mask = (1 << SECTION) - 1
    first, second = values & mask, values >> SECTION & mask
    one, two = _syndrome(first), _syndrome(second)
    row, nth = ragged(within[one, threshold])
    # Bits that the first section needs beyond the radius are not left for the second.
    extra = (nth[:, None] >= within[one[row], :]).sum(axis=1)
    near = first[row] ^ patterns[begins[one[row]] + nth]
    pick, nth = ragged(within[two[row], threshold - extra])
    row, near = row[pick], near[pick]
    return row, near | (second[row] ^ patterns[begins[two[row]] + nth]) << SECTION


def _at_anchors(distinct: DataFrame, threshold: int) -> DataFrame:
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                row, anchor = anchors(part, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])], ["anchor", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long")


def close_pairs(distinct: DataFrame, threshold: int = 2) -> DataFrame:
    """All pairs (a, b), a < b, of distinct ``fingerprint`` values within ``threshold`` bits."""
    home = _at_anchors(distinct, 0).withColumnRenamed("fingerprint", "a")
    copies = _at_anchors(distinct, threshold).withColumnRenamed("fingerprint", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= threshold)
    return home.join(copies, (home["anchor"] == copies["anchor"]) & close).select("a", "b")


def near_duplicates(docs: DataFrame, key: str, text: str = "text", width: int = 3, threshold: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns, for each row, ``key``, ``fingerprint`` and ``component_id``, the smallest key in
    its group (its own if it is alone; null if no row of the group has one). Documents with equal
    fingerprints are grouped before any comparison, so copies are never paired. Null, empty and
    wordless texts have fingerprint 0 and are linked like any other.
    """
    return _grouped(docs, key, text, width, threshold).select(F.col("key").alias(key), "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, key: str, text: str = "text", width: int = 3, threshold: int = 2) -> DataFrame:
    """One row, whole, of each group of near duplicates: that with the smallest key.

    Rows that share this key are told apart by their texts, and of equal ones one stays. A row
    without a key stays only if its group has no other.
    """
    smallest = F.min(F.struct(F.isnull("key").alias("unnamed"), "key", "text_hash", "rows")).alias("first")
    first = (
        _grouped(docs, key, text, width, threshold)
        .groupBy("component", "key", "text_hash")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("component")
        .agg(smallest)
        .select(F.col("first.key").alias("first_key"), F.col("first.text_hash").alias("first_hash"), "first.rows")
        .checkpoint()
    )
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    this = F.col(f"row.`{key}`").eqNullSafe(F.col("first_key")) & (F.xxhash64(f"row.`{text}`") == F.col("first_hash"))
    kept = docs.select(row).join(first, this)
    repeated = kept.where("rows > 1").groupBy("first_key", "first_hash").agg(F.first("row").alias("row"))
    return kept.where("rows = 1").select("row.*").union(repeated.select("row.*"))


def _grouped(docs: DataFrame, key: str, text: str, width: int, threshold: int) -> DataFrame:
    """For each row: key, text_hash, fingerprint, component (a number for its group) and component_id."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("text_hash"), F.col(f"`{text}`").alias("text"))
    found = fingerprints(rows, ["key", "text_hash"], "text", width).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    groups = connected_components(close_pairs(distinct, threshold))
    # The smallest key of each group of linked fingerprints, and of each fingerprint alone.
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "component").select("fingerprint", "component", "component_id")
    return found.join(named, "fingerprint")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return near_duplicates(docs, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
