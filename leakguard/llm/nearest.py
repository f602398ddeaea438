"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns each vector into a code of up to 64 bits whose Hamming
distances follow the angles between vectors. Codes are split into substrings, and each
substring has a table of the rows that hold each value. If two codes differ in ``r`` bits,
one of their ``m`` substrings differs in at most ``r / m``; so looking up all values that
near in every table finds every code within the radius. Those are ranked by the exact inner
product of the original vectors. The radius is the one that holds nearly all true neighbours
in the sample.

Rows and queries are dealt into blocks of bounded size, and each task searches one block of
rows for one block of queries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakguard.llm.batches import ragged

#: Rows that the rotation and the radius are learned from, at most.
SAMPLE_ROWS = 5000
#: Share of the sample's true neighbours that the radius must hold.
TARGET_RECALL = 0.97
CODE_BITS, PART_BITS = 64, 16
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 20_000, 10_000


@dataclass(frozen=True)
class Codes:
    """Vectors are centred and rotated; the signs are the bits. ``radius`` is in bits."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """A row of 16-bit substrings for each vector."""
        bits = (vectors[:, : len(self.mean)] - self.mean) @ self.rotation > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % PART_BITS)))
        return np.packbits(bits, axis=1, bitorder="little").view("<u2")


def stack(vectors, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros, which changes no product."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


def learn_codes(sample: np.ndarray, neighbours: int, rounds: int = 30) -> Codes:
    """Fit the rotation (principal axes, then turned so that bits lose little), and the radius.

    ``neighbours``: how many nearest rows of the sample each of its rows should find.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred, full_matrices=False)
    axes = axes[:CODE_BITS].T
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(centred @ axes @ turn > 0, 1.0, -1.0).T @ (centred @ axes))
        turn = (u @ v).T
    codes = Codes(mean, axes @ turn, 0)
    queries = sample[:500]
    found = codes.of(sample)
    products = queries @ sample.T
    np.fill_diagonal(products, -np.inf)
    nearest = np.argsort(-products, axis=1)[:, : max(1, min(neighbours, len(sample) - 1))]
    distances = hamming(found[: len(queries), None, :], found[nearest])
    return Codes(mean, codes.rotation, int(np.quantile(distances, TARGET_RECALL, method="higher")))


@lru_cache
def near_values(radius: int) -> np.ndarray:
    """All 16-bit patterns with ``radius`` bits at most."""
    values = np.arange(1 << PART_BITS, dtype=np.uint16)
    return values[np.bitwise_count(values) <= radius]


class SubstringIndex:
    """For each substring, the rows by its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        self.begins = np.stack([np.searchsorted(part[order], np.arange((1 << PART_BITS) + 1)) for part, order in zip(codes.T, self.rows.T, strict=True)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The numbers of all rows whose code is within the radius, in order."""
        near = np.zeros(len(self.codes), bool)
        least, over = divmod(radius, len(code))
        for i, value in enumerate(code):
            # Not all substrings can exceed their share: the last ones get by with a bit less.
            allowed = least - (i > over)
            if allowed >= 0:
                values = near_values(min(allowed, PART_BITS)) ^ value
                begins = self.begins[i][values]
                bucket, nth = ragged(self.begins[i][values.astype(np.int64) + 1] - begins)
                near[self.rows[begins[bucket] + nth, i]] = True
        found = np.flatnonzero(near)
        return found[hamming(self.codes[found], code) <= radius]


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, codes: Codes, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a block for each query; columns ``id`` and ``vector`` in both.

    If the radius holds fewer than ``k`` other rows, it grows until it does or holds the block.
    """
    width = max(len(codes.mean), *map(len, rows["vector"]), *map(len, queries["vector"])) if len(rows) and len(queries) else 0
    if not width:
        return pd.DataFrame({"query_id": [], "id": [], "score": []})
    ids, vectors = rows["id"].to_numpy(), stack(rows["vector"], width)
    index = SubstringIndex(codes.of(vectors))
    wanted = stack(queries["vector"], width)
    found = []
    for query, vector, code in zip(queries["id"], wanted, codes.of(wanted), strict=True):
        radius = codes.radius
        while True:
            near = index.within(code, radius)
            near = near[ids[near] != query]
            if len(near) >= k or radius >= CODE_BITS:
                break
            radius += 4
        # Summed row by row, so that equal vectors get equal products.
        scores = np.einsum("ij,j->i", vectors[near], vector)
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((np.full(len(best), query), ids[near][best], scores[best]))
    query_id, row_id, score = map(np.concatenate, zip(*found, strict=True))
    return pd.DataFrame({"query_id": query_id, "id": row_id, "score": score})


def usable(vector: Column) -> Column:
    """Vectors that are not null, empty or all zero, and have only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest_rows(table: DataFrame, is_query: Column, key: str, vector: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, without the row itself.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller id.
    Every row is indexed. Unusable vectors (see ``usable``) and rows without a key take no part,
    neither as queries.
    A query gets fewer rows only if there are fewer; an empty table gives none.
    """
    rows = table.where(F.col(f"`{key}`").isNotNull() & usable(F.col(f"`{vector}`"))).select(
        F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    sample = [r["vector"] for r in rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()]
    if len(sample) < 2:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    codes = learn_codes(stack(sample, counts["width"]), ceil(k * len(sample) / counts["n"]))
    row_blocks = ceil(counts["n"] / ROWS_PER_BLOCK)
    query_blocks = max(1, ceil(counts["queries"] / QUERIES_PER_BLOCK))

    def dealt(part: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        others = F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))
        return part.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own), F.explode(others).alias(other))

    against = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("row_block", "query_block")
    asked = dealt(rows.where("is_query"), "query_block", query_blocks, "row_block", row_blocks).groupBy("row_block", "query_block")
    found = against.cogroup(asked).applyInPandas(
        lambda rows, queries: search_block(rows, queries, codes, k), "query_id long, id long, score double"
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest_rows(table, F.col("vec_id") % 20 == 0, "vec_id", "embedding").select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )
