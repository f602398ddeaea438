"""Bucketed Parquet tables that are merged in place.

A stored table is split by a hash bucket of its key. A merge reads only the buckets its
changes fall into, writes them anew into a folder of its own, and then switches to a new
manifest: a small file that names the folders of each bucket. Readers follow the newest
manifest, so a merge takes effect at once or, if it stops before, not at all. The manifest
also holds the number of buckets, so a table keeps the one it was made with.

Rows can also be appended: they go into a folder of their own beside those of their buckets.

Earlier bucket folders and manifests stay, and any earlier version can be read. One job may
write to a table at a time; a second one fails when it tries to switch.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leakguard.sources import files

BUCKET = "_bucket"
# Size the bucket count so one bucket holds roughly 0.5-1 GB of the table: a merge
# rewrites whole buckets, so smaller buckets mean cheaper merges but more files.
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class Manifest:
    """One version of a table: where each bucket that has rows lies, and notes of the job that wrote it."""

    version: int
    key: str
    buckets: int
    schema: dict
    folders: dict[int, list[str]]
    notes: dict[str, str] = field(default_factory=dict)


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def manifest(spark: SparkSession, path: str, version: int | None = None) -> Manifest | None:
    """The newest manifest of a table, or that of a version; None if there is no such table."""
    if version is None:
        versions = [int(n[9:-5]) for n in files.names(spark, path) if n.startswith("manifest-") and n.endswith(".json")]
        if not versions:
            return None
        version = max(versions)
    found = json.loads(files.read_text(spark, f"{path}/manifest-{version:09d}.json"))
    folders = {int(b): [f] if isinstance(f, str) else f for b, f in found["folders"].items()}  # once, a bucket had one folder
    return Manifest(**found | {"folders": folders})


def exists(spark: SparkSession, path: str) -> bool:
    return manifest(spark, path) is not None


def _write(df: DataFrame, path: str, key: str, buckets: int) -> dict[int, list[str]]:
    """Write rows into a new folder; returns it for each bucket that has rows."""
    folder = f"data/{uuid.uuid4().hex}"
    df.withColumn(BUCKET, bucket_of(F.col(key), buckets)).write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    written = files.names(df.sparkSession, f"{path}/{folder}")
    return {int(n.removeprefix(f"{BUCKET}=")): [folder] for n in written if n.startswith(f"{BUCKET}=")}


def _switch(spark: SparkSession, path: str, to: Manifest) -> None:
    files.write_new_text(spark, f"{path}/manifest-{to.version:09d}.json", json.dumps(vars(to)))


def write_all(df: DataFrame, path: str, key: str, buckets: int = DEFAULT_BUCKETS, notes: dict[str, str] | None = None) -> None:
    """Write a whole table, bucketed by ``key``; readers of an earlier version are not disturbed."""
    spark = df.sparkSession
    before = manifest(spark, path)
    version = before.version + 1 if before else 1
    _switch(spark, path, Manifest(version, key, buckets, df.schema.jsonValue(), _write(df, path, key, buckets), notes or {}))


def read(
    spark: SparkSession, path: str, columns: list[str] | None = None, numbers: list[int] | None = None, version: int | None = None
) -> DataFrame:
    """The stored rows: all of them, or only those of some buckets, now or in an earlier version."""
    at = manifest(spark, path, version)
    if at is None:
        raise FileNotFoundError(f"there is no stored table at {path}")
    schema = StructType.fromJson(at.schema)
    folders = [f"{path}/{f}/{BUCKET}={b}" for b, found in sorted(at.folders.items()) if numbers is None or b in numbers for f in found]
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.select(*(columns or schema.names))


def touched_buckets(spark: SparkSession, path: str, keys: DataFrame) -> list[int]:
    """The buckets of a stored table that hold the keys in its key column: as many small numbers at most."""
    at = manifest(spark, path)
    rows = keys.select(bucket_of(F.col(at.key), at.buckets).alias("b")).distinct().collect()
    return sorted(r["b"] for r in rows)


def replace_buckets(rebuilt: DataFrame, path: str, numbers: list[int], notes: dict[str, str] | None = None) -> None:
    """Make ``rebuilt`` the whole content of the given buckets; one without rows becomes empty."""
    spark = rebuilt.sparkSession
    before = manifest(spark, path)
    schema = StructType.fromJson(before.schema)
    folders = {b: f for b, f in before.folders.items() if b not in numbers}
    if numbers:
        folders |= _write(rebuilt.select(*schema.names), path, before.key, before.buckets)
    _switch(spark, path, Manifest(before.version + 1, before.key, before.buckets, before.schema, folders, before.notes | (notes or {})))


def append(df: DataFrame, path: str, to_version: int | None = None, notes: dict[str, str] | None = None) -> int:
    """Add rows without reading or rewriting any; returns the new version.

    ``to_version``: the version that the rows are added to, if not the newest. Rows of later
    versions are then left out of the new one, as when a job that stopped halfway runs again.
    """
    spark = df.sparkSession
    newest, before = manifest(spark, path), manifest(spark, path, to_version)
    folders = dict(before.folders)
    for bucket, added in _write(df.select(*StructType.fromJson(before.schema).names), path, before.key, before.buckets).items():
        folders[bucket] = folders.get(bucket, []) + added
    _switch(spark, path, Manifest(newest.version + 1, before.key, before.buckets, before.schema, folders, before.notes | (notes or {})))
    return newest.version + 1
