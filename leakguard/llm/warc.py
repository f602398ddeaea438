"""Web archives (WARC) of captures, and their global index by external merging.

Each task sorts its captures by URL key and time and writes them as one archive. Reading an
archive back gives a run of index rows in the same order, stored in small groups of rows.
The runs are then merged into one global order: the key space is cut into ranges, and each
task merges its range of all runs through a loser tree, holding one small group of each run.

Captures with equal payloads are stored once; the others are ``revisit`` records that refer
to the stored one. Archives and runs lie in a new folder under the session's shared folder.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.session import ensure_checkpoint_dir, fresh_dir

#: Shorter payloads are always stored.
LEAST_SHARED_BYTES = 1000
#: Index rows read at once from each run, and merged by one task.
GROUP_ROWS, RANGE_ROWS = 1000, 1_000_000
#: Keys that the ranges are balanced by, at most.
SAMPLED_KEYS = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured_at", pa.timestamp("us", "UTC")),
        ("capture_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
    ]
)
INDEX_SCHEMA = (
    "url_key string, captured_at timestamp, capture_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long"
)


def url_key(url: Column) -> Column:
    """Sortable key of a URL: its host from the top-level domain down, then the rest without fragment."""
    parts = r"(?i)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*)([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2)), F.lit(""))


def plan_records(captures: DataFrame) -> DataFrame:
    """Choose what each capture is stored as. Input: capture_id, url, captured_at, payload (binary).

    Of equal payloads of ``LEAST_SHARED_BYTES`` or more, the capture with the largest id is the
    response, and the others refer to it and lose their payload here.
    """
    rows = captures.select(
        "capture_id",
        "url",
        F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))).alias("captured_at"),
        url_key(F.col("url")).alias("url_key"),
        F.coalesce("payload", F.lit("").cast("binary")).alias("payload"),
    ).select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    stored = (
        rows.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("capture_id").alias("stored"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "stored")
    )
    refers = F.when((F.col("payload_bytes") >= LEAST_SHARED_BYTES) & (F.col("stored") != F.col("capture_id")), F.col("stored"))
    return (
        rows.join(stored, "digest", "left")
        .withColumn("refers_to", refers)
        .select(
            "url_key", "captured_at", "capture_id", "url", "refers_to", "payload_bytes", "digest",
            F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        )
    )


def record_bytes(row: dict) -> bytes:
    """One WARC record, with the HTTP headers of the capture and, unless it is a revisit, its payload."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + (b"" if revisit else row["payload"])
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    at = row["captured_at"].astimezone(UTC)
    url = "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in row["url"] or "")
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _capture_uri(row["capture_id"])),
        ("WARC-Date", at.strftime("%Y-%m-%dT%H:%M:%S.%fZ")),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-URL-Key", row["url_key"].encode("unicode_escape").decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _capture_uri(row["refers_to"]))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and content block of each record of a compressed archive, one at a time."""
    offset, data = 0, b""
    while data := data or stream.read(1 << 18):
        member, parts, used = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not data and not (data := stream.read(1 << 18)):
                raise ValueError(f"the archive ends within the record at {offset}")
            parts.append(member.decompress(data))
            used += len(data) - len(member.unused_data)
            data = member.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield offset, fields, rest[: int(fields["Content-Length"])]
        offset += used


def _capture_uri(number: int | None) -> str:
    return f"<urn:capture:{'' if number is None else number}>"


def _capture_number(uri: str) -> int | None:
    number = uri.removeprefix("<urn:capture:").removesuffix(">")
    return int(number) if number else None


def index_row(offset: int, fields: dict[str, str], block: bytes) -> dict:
    """What a record says of its capture; raises ValueError if a payload differs from its digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    length = int(http.rpartition(b"Content-Length: ")[2])
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "url_key": fields["X-URL-Key"].encode().decode("unicode_escape"),
        "captured_at": datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=UTC),
        "capture_id": _capture_number(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": None if stored else _capture_number(fields["WARC-Refers-To"]),
        "payload_bytes": length,
        "payload_digest": digest,
        "offset": offset,
    }


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task, sorted by URL key, time and id; returns the ``archive`` names.

    A task that runs again writes a new file, and only those of the finished run are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, out = f"captures-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                for row in batch.slice(at, 100).to_pylist():
                    out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                    out.write(gzip.compress(record_bytes(row), 5, mtime=0))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

    ordered = records.sortWithinPartitions("url_key", "captured_at", "capture_id")
    return ordered.mapInArrow(write, "archive string").checkpoint()


def index_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read every archive whole and store its index as a sorted run; returns a row per group of index rows."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["archive"].to_pylist()):
            run = f"{name}-{uuid.uuid4().hex}.parquet"
            groups: list[tuple[str, str, int]] = []
            with (
                store.open_input_stream(f"{base}/{name}", compression=None) as archive,
                store.open_output_stream(f"{base}/{run}") as out,
                pq.ParquetWriter(out, INDEX) as writer,
            ):
                records = (index_row(*record) | {"archive": name} for record in read_records(archive))
                while rows := list(islice(records, GROUP_ROWS)):
                    writer.write_table(pa.Table.from_pylist(rows, INDEX))
                    groups.append((rows[0]["url_key"], rows[-1]["url_key"], len(rows)))
            first, last, n = zip(*groups, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([run] * len(n)), pa.array(range(len(n)), pa.int32()), pa.array(first), pa.array(last), pa.array(n, pa.int64())],
                ["run", "group", "first_key", "last_key", "n"],
            )

    return archives.mapInArrow(index, "run string, group int, first_key string, last_key string, n long").checkpoint()


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs through a loser tree: each inner place holds the run that lost there.

    A row taken from the winner costs one comparison per level of the tree. Equal rows come in
    the order of their runs.
    """
    end = object()
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [next(run, end) for run in runs] + [end] * (size - len(runs))

    def first(a: int, b: int) -> bool:
        if heads[a] is end or heads[b] is end:
            return heads[b] is end and (heads[a] is not end or a < b)
        return heads[a] < heads[b] or (heads[a] == heads[b] and a < b)

    losers, winners = [0] * size, [0] * size + list(range(size))
    for place in range(size - 1, 0, -1):
        a, b = winners[2 * place], winners[2 * place + 1]
        winners[place], losers[place] = (a, b) if first(a, b) else (b, a)
    winner = winners[1] if size > 1 else 0
    while heads[winner] is not end:
        yield heads[winner]
        heads[winner] = next(runs[winner], end)
        place = (winner + size) // 2
        while place:
            if first(losers[place], winner):
                losers[place], winner = winner, losers[place]
            place //= 2


def merge_index(groups: DataFrame, folder: str) -> DataFrame:
    """Merge the stored runs into one index, ordered by URL key, time and capture id.

    The ranges' limits are taken from a sample of the groups' first keys; they balance the tasks
    and leave the result as it is.
    """
    spark = groups.sparkSession
    total = groups.agg(F.sum("n")).first()[0] or 0
    sample = groups.select("first_key").orderBy(F.xxhash64("run", "group")).limit(SAMPLED_KEYS)
    keys = sorted(r["first_key"] for r in sample.collect())
    parts = max(1, min(-(-total // RANGE_ROWS), len(keys)))
    limits = sorted({keys[i * len(keys) // parts] for i in range(1, parts)})

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (part, r["run"], r["group"])
                for r in batch.to_pylist()
                for part in range(bisect_right(limits, r["first_key"]), bisect_right(limits, r["last_key"]) + 1)
            ]
            part, run, group = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(run, pa.string()), pa.array(group, pa.int32())], ["part", "run", "group"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        wanted = ((r["part"], r["run"], r["group"]) for batch in batches for r in batch.to_pylist())
        for part, own in groupby(wanted, key=lambda r: r[0]):
            low = limits[part - 1] if part else None
            high = limits[part] if part < len(limits) else None

            def rows(run: str, numbers: list[int], low=low, high=high) -> Iterator[tuple]:
                with store.open_input_file(f"{base}/{run}") as f:
                    stored = pq.ParquetFile(f)
                    for number in numbers:
                        for r in stored.read_row_group(number).to_pylist():
                            if (low is None or r["url_key"] >= low) and (high is None or r["url_key"] < high):
                                number = r["capture_id"]
                                yield (r["url_key"], r["captured_at"], number is not None, number or 0, r["archive"], r["offset"]), r

            runs = [rows(run, [g for _, _, g in of_run]) for run, of_run in groupby(own, key=lambda r: r[1])]
            merged = merge_runs(runs)
            while some := [r for _, r in islice(merged, 10_000)]:
                yield pa.RecordBatch.from_pylist(some, INDEX)

    ranges = groups.mapInArrow(assign, "part int, run string, group int")
    return (
        ranges.repartitionByRange(len(limits) + 1, "part")
        .sortWithinPartitions("part", "run", "group")
        .mapInArrow(merge, INDEX_SCHEMA)
    )


def archive_captures(captures: DataFrame) -> DataFrame:
    """Archive captures, read them back and return their index in the order of URL key and time.

    Input: ``capture_id``, ``url``, ``captured_at`` and ``payload`` (binary). A null payload counts
    as empty, a null URL sorts first, and a null time counts as the start of 1970. A capture
    without an id is stored with its payload, and no other refers to it.
    Repeated rows are archived each. No captures give an empty index.
    """
    spark = captures.sparkSession
    ensure_checkpoint_dir(spark)
    folder = fresh_dir(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    archives = write_archives(plan_records(captures), folder)
    return merge_index(index_archives(archives, folder), folder)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold of it.

    Pages have no capture time, so all get the same one, and captures of a URL follow by their ids.
    """
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    captures = pages.select(
        F.col("page_id").alias("capture_id"), "url", F.lit(None).cast("timestamp").alias("captured_at"), F.col("html").cast("binary").alias("payload")
    )
    return archive_captures(captures).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )
