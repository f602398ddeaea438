"""Compress vectors to short codes by product quantisation in whole numbers.

Each component becomes a whole number, and each vector is cut into equal parts. Every part
position has a codebook, fitted by k-means, and a part's code is the number of the nearest entry.

All arithmetic is exact, so codes do not depend on how rows are split or in which order a
matrix product adds up. Whole numbers are broken into limbs of 14 bits. Products of limbs stay
below 2**53 when summed in doubles, so fast matrix products give them exactly; they are put
together as 64-bit integers. Ties go to the first entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.vectors import all_finite, matrix
from leakguard.operators.joins import join_few
from leakguard.session import ensure_checkpoint_dir

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Units in one.
SCALE = 4096
LIMB = 14
#: Components up to this many units keep squared distances below 2**63.
MOST_UNITS = 1 << 27


def limbs(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """High and low limb as doubles; the low one is never negative."""
    return (numbers >> LIMB).astype(float), (numbers & (1 << LIMB) - 1).astype(float)


def exact_products(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``rows @ columns.T`` for whole numbers up to ``MOST_UNITS``, without any rounding."""
    high, low = limbs(rows)
    other_high, other_low = (x.T for x in limbs(columns))
    # A product of two limbs is below 2**28, so sums of 2**24 of them are exact.
    top = (high @ other_high).astype(np.int64)
    middle = (high @ other_low + low @ other_high).astype(np.int64)
    return (top << 2 * LIMB) + (middle << LIMB) + (low @ other_low).astype(np.int64)


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the first of the nearest entries, and its squared distance."""
    distances = (parts * parts).sum(axis=1)[:, None] - 2 * exact_products(parts, codebook) + (codebook * codebook).sum(axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(parts)), nearest]


def in_units(column: pa.Array, width: int) -> np.ndarray:
    return np.floor(matrix(column, width) * SCALE).astype(np.int64)


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round of k-means: each entry becomes the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            units = in_units(batch["vector"], parts * width)
            for p, codebook in enumerate(codebooks):
                own = units[:, p * width : (p + 1) * width]
                nearest, _ = nearest_entries(own, codebook)
                chosen = nearest[:, None] == np.arange(entries)
                sums[p, :, :width] += exact_products(chosen.T.astype(np.int64), own.T)
                sums[p, :, width] += chosen.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["at", "total"])

    added = vectors.select("vector").mapInArrow(add_up, "at long, total long")
    # One row for each component of the codebooks, whatever the number of vectors.
    totals = np.zeros(parts * entries * (width + 1), object)
    for row in added.groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[row["at"]] = int(row["total"])
    totals = totals.reshape(parts, entries, width + 1)
    used = totals[:, :, width] > 0
    after = codebooks.copy()
    after[used] = (totals[used][:, :width] // totals[used][:, width:]).astype(np.int64)
    return after


def fit_codebooks(vectors: DataFrame, width: int) -> np.ndarray:
    """Codebooks (part, entry, component) for rows ``key`` and ``vector``, from the smallest keys on."""
    first = vectors.select("key", "vector").orderBy(F.col("key").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    start = in_units(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), PARTS * width)
    codebooks = start.reshape(len(first), PARTS, width).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        codebooks = _refined(vectors, codebooks)
    return codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode(table: DataFrame, key: str, vector: str, keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """The code and squared error (in squared units) of every usable vector, and the codebooks.

    Returns rows ``key``, the columns ``keep`` in a struct ``kept``, ``code`` (bytes, one for each
    part) and ``error``. Vectors that are null, hold a null or non-finite component, or one of
    more than 32,768 in size, are left out. Shorter vectors count as filled up with zeros; a width
    that the parts do not divide is filled up likewise. Rows with equal or null keys are coded like
    any other. With fewer vectors than entries, codebooks are smaller; an empty table gives no rows.
    """
    ensure_checkpoint_dir(table.sparkSession)
    column = F.col(f"`{vector}`")
    bounded = F.forall(column, lambda x: F.abs(x) * SCALE < MOST_UNITS)
    kept = F.struct(*(F.col(f"`{c}`") for c in keep)) if keep else F.lit(None).cast("int")
    rows = table.where(all_finite(column) & bounded).select(F.col(f"`{key}`").alias("key"), column.alias("vector"), kept.alias("kept"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    width = -(-(longest or 1) // PARTS)
    codebooks = fit_codebooks(rows, width) if longest is not None else np.zeros((PARTS, 0, width), np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = in_units(batch["vector"], PARTS * width)
            found = [nearest_entries(units[:, p * width : (p + 1) * width], codebook) for p, codebook in enumerate(codebooks)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["kept"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["key", "kept", "code", "error"]
            )

    schema = f"key {rows.schema['key'].dataType.simpleString()}, kept {rows.schema['kept'].dataType.simpleString()}, code binary, error long"
    return rows.mapInArrow(assign, schema), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error summed over all of its label."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    coded, codebooks = encode(table, "vec_id", "embedding", ["label"])
    coded = coded.select(F.col("key").alias("vec_id"), F.col("kept.label").alias("label"), F.lower(F.hex("code")).alias("code"), "error").checkpoint()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_few(coded, by_label, ["label"]).select("vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
