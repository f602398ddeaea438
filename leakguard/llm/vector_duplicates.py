"""Near-duplicate vectors by Euclidean locality-sensitive hashing, followed by exact cosine checks.

Vectors are scaled to length one and projected on random directions; the steps they fall into
on several directions make a bucket (p-stable hashing). Vectors that are close share most steps,
so they share a bucket in at least one of several tables almost surely. How many directions and
tables there are follows from the number of vectors, so that both the share of close pairs found
and the number of strangers in a bucket stay the same at any size.

Equal vectors are one row from the start. Only buckets with company are looked at, and large ones
are compared in chunks. Of each chunk leave only a count for each vector, and as many links as
keep linked vectors connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.batches import ragged
from leakguard.llm.components import connected_components
from leakguard.llm.vectors import all_finite, matrix
from leakguard.operators.joins import join_few
from leakguard.session import ensure_checkpoint_dir

#: Length of a step on each direction; vectors have length one.
STEP = 2.0
#: Share of pairs exactly at the threshold that share a bucket in some table.
RECALL = 0.995
#: Vectors in one chunk of a bucket.
CHUNK = 1000
#: Pairs whose products are worked out at once.
PAIRS_AT_ONCE = 1 << 16


def same_step(distance: float) -> float:
    """The probability that two points fall into the same step on a random direction."""
    steps = STEP / distance
    return erf(steps / sqrt(2)) - 2 / (sqrt(2 * pi) * steps) * (1 - exp(-(steps**2) / 2))


def table_sizes(vectors: int, cosine: float) -> tuple[int, int]:
    """Directions for each table, and tables: unrelated vectors (at a right angle) seldom share a bucket."""
    directions = max(1, ceil(log(max(vectors, 2)) / -log(same_step(sqrt(2)))))
    found = same_step(sqrt(2 * max(1 - cosine, 1e-12))) ** directions
    return directions, max(1, ceil(log(1 - RECALL) / log(1 - found))) if found < 1 else 1


@lru_cache
def _directions(width: int, tables: int, directions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random directions and offsets, and odd numbers that mix the steps of one table."""
    drawn = np.random.default_rng(0)
    shape = tables * directions
    mix = drawn.integers(0, 1 << 62, shape).reshape(tables, directions) * 2 + 1
    return drawn.normal(size=(width, shape)), drawn.uniform(0, STEP, shape), mix


def buckets(units: np.ndarray, tables: int, directions: int) -> np.ndarray:
    """For each vector of length one, its bucket in each table."""
    axes, offsets, mix = _directions(units.shape[1], tables, directions)
    steps = np.floor((units @ axes + offsets) / STEP).astype(np.int64).reshape(len(units), tables, directions)
    return ((steps * mix).sum(axis=2) >> 32).astype(np.int32)


def unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    rows = matrix(column, width)
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number reachable from each of ``size`` numbers by the links ``a``-``b``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


def linked_pairs(rows: pa.Table, width: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows in the same group that are similar enough and share no earlier table's bucket.

    Rows come group by group. Where ``across`` is set, only pairs from different chunks count.
    """
    group, label, table, chunk, across = (rows[c].to_numpy() for c in ("group", "label_hash", "table", "chunk", "across"))
    keys = rows["keys"].combine_chunks()
    keys = keys.flatten().to_numpy().reshape(len(keys), -1)
    units = unit_vectors(rows["vector"].combine_chunks(), width)
    ends = np.searchsorted(group, group, "right")
    partners = ends - np.arange(len(group)) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(group):
        end = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, "right")) - 1)
        a, nth = ragged(partners[at:end])
        a += at
        b = a + 1 + nth
        wanted = (~across[a] | (chunk[a] != chunk[b])) & (label[a] == label[b])
        a, b = a[wanted], b[wanted]
        shared = keys[a] == keys[b]
        first = shared.argmax(axis=1)
        own = shared.any(axis=1) & (first == table[a])
        a, b = a[own], b[own]
        close = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
        found_a.append(a[close])
        found_b.append(b[close])
        at = end
    return np.concatenate(found_a), np.concatenate(found_b)


def whole_groups(batches: Iterator[pa.RecordBatch], by: str) -> Iterator[pa.Table]:
    """Batches cut anew, so that rows in a row with the same value of ``by`` stay together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[by].to_numpy(zero_copy_only=False)
        begin = int(np.searchsorted(values, values[-1]))
        if waiting and (begin or waiting[0][by][0].as_py() != values[0]):
            first_end = int(np.searchsorted(values, waiting[0][by][0].as_py(), "right"))
            yield pa.Table.from_batches([*waiting, batch.slice(0, first_end)])
            waiting = []
            if begin > first_end:
                yield pa.Table.from_batches([batch.slice(first_end, begin - first_end)])
        elif begin:
            yield pa.Table.from_batches([batch.slice(0, begin)])
        waiting.append(batch.slice(begin))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _links(signed: DataFrame, width: int, cosine: float) -> DataFrame:
    """For each node with a partner, one row or more: ``n`` rows linked to it, and a ``root`` it is connected to."""
    members = signed.select("node", "label_hash", F.posexplode("keys").alias("table", "bucket_key")).select(
        "node", "table", F.xxhash64("label_hash", "table", "bucket_key").alias("bucket")
    )
    crowded = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    chunk = F.pmod(F.xxhash64("node"), "chunks")
    met = join_few(members, crowded.drop("n"), ["bucket"]).select(
        "node", "table", "bucket", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other")
    )
    group = F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other"))
    sides = met.select("node", "table", "chunk", (F.col("chunk") != F.col("other")).alias("across"), group.alias("group"))
    compared = sides.join(signed, "node").select("group", "across", "chunk", "table", "node", "rows", "label_hash", "keys", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "group"):
            a, b = linked_pairs(rows, width, cosine)
            node, size = rows["node"].to_numpy(), rows["rows"].to_numpy()
            n = np.bincount(a, weights=size[b], minlength=len(node)) + np.bincount(b, weights=size[a], minlength=len(node))
            some = np.flatnonzero(n)
            root = node[roots(len(node), a, b)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(n[some].astype(np.int64)), pa.array(root[some])], ["node", "n", "root"]
            )

    return compared.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "node long, n long, root long")


def near_duplicate_vectors(table: DataFrame, key: str, vector: str, label: str, cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine, in double precision, is at least ``cosine``.

    Returns a row for each row: ``key``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest key reachable by links, its own included) and ``kept`` (the key is that one).
    Vectors that are null, empty or all zero, or hold a null or non-finite component, and rows
    without a label have no links. Shorter vectors count as filled up with zeros. Rows are told
    apart even if they share a key; those without a key have links, but never name a component.
    """
    ensure_checkpoint_dir(table.sparkSession)
    column = F.col(f"`{vector}`")
    usable = F.col(f"`{label}`").isNotNull() & all_finite(column) & F.exists(column, lambda x: x != 0)
    content = F.when(usable, F.struct(*(F.xxhash64(F.lit(i), f"`{label}`", column).alias(f"h{i}") for i in (1, 2))))
    rows = table.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{label}`").alias("label_hash"), column.alias("vector"), content.alias("content"))
    some = rows.where("content is not null")
    found = some.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = found["width"] or 1
    directions, tables = table_sizes(found["n"], cosine)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = buckets(unit_vectors(batch["vector"], width), tables, directions) if batch.num_rows else np.zeros((0, tables), np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * tables, keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "keys"])

    equal = some.groupBy("content", "label_hash").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("rows"), F.any_value("vector").alias("vector")
    )
    equal = equal.withColumn("node", F.monotonically_increasing_id())
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in equal.schema)
    signed = equal.mapInArrow(sign, f"{fields}, keys array<int>").checkpoint()
    links = _links(signed, width, cosine).checkpoint()
    joined = connected_components(links.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")).distinct())
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    nodes = (
        signed.select("content", "first", "rows", "node")
        .join(counts, "node", "left")
        .join(joined, "node", "left")
        .select("content", "first", (F.coalesce("n", F.lit(0)) + F.col("rows") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = join_few(nodes, smallest, ["component"]).select("content", "n_links", "component_id")
    linked = join_few(some.select("key", "content"), named, ["content"]).select("key", "n_links", "component_id")
    alone = rows.where("content is null").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.union(alone).select(
        F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return near_duplicate_vectors(table, "vec_id", "embedding", "label")
