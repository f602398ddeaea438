"""Structured Streaming jobs that keep audit results current as data lands.

Each job reads a landing folder as a file stream, keeps its progress in a
checkpoint under the shared folder, and upserts each micro-batch's changes into
a bucketed results table (``leakguard.sources.store``). Reprocessing a batch
after a failure writes the same rows again, so a restart never double counts.

The aggregations keep no watermark: a row arriving weeks after its order time
still lands in its hour, because the final result must equal the grouping of the
whole table. State then holds one entry per group (hour and channel, or
customer); for large customer counts use the RocksDB state store provider.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard import schemas
from leakguard.functions.money import r2
from leakguard.operators import merge
from leakguard.operators.silver import silver_orders
from leakguard.sources import files, order_files, store


#: How many bytes of what waits in a landing folder are read at once, where no number of files is given.
BATCH_BYTES = 64_000_000


def _read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None) -> DataFrame:
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.schema(schemas.SCHEMAS[table]).options(**limit).parquet(source)


def upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, key_cols: list[str], bucket_key: str) -> None:
    """Replace the rows of ``path`` whose key appears in ``updates`` (NULL keys match NULL keys)."""
    if not store.exists(spark, path):
        store.write_all(updates, path, bucket_key)
        return
    updates = updates.persist()  # else each use below would run the batch's aggregation again
    try:
        buckets = store.touched_buckets(spark, path, updates)
        if buckets:
            current = store.read(spark, path, numbers=buckets)
            cond = [current[c].eqNullSafe(updates[c]) for c in key_cols]
            store.replace_buckets(current.join(updates, on=cond, how="left_anti").unionByName(updates), path, buckets)
    finally:
        updates.unpersist()


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_leakage_by_source_hourly(
    spark: SparkSession, source: str, results: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Hourly discount leakage per channel, maintained from a stream of order rows."""
    audited = silver_orders(_read_stream(spark, source, "shop_orders", files_per_batch))
    hourly = audited.groupBy(F.window("order_time", "1 hour").alias("w"), "source").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("discount_diff_usd").alias("leak")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "source", "total_orders", "leak"
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch.sparkSession, batch, results, ["window_start", "source"], "window_start")

    _run(hourly.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return store.read(spark, results).select(
        "window_start", "window_end", "source", F.col("total_orders").cast("bigint").alias("total_orders"),
        r2(F.col("leak")).alias("discount_leakage_usd"),
    )


def stream_running_customer_leakage(
    spark: SparkSession, source: str, results: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Running order count, revenue and leakage per customer, from a stream of order rows."""
    audited = silver_orders(_read_stream(spark, source, "shop_orders", files_per_batch))
    totals = audited.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_usd").alias("revenue"),
        F.sum("discount_diff_usd").alias("leak"),
        F.max("order_time").alias("last_order_time"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch.sparkSession, batch, results, ["customer_id"], "customer_id")

    _run(totals.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return store.read(spark, results).select(
        "customer_id",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        r2(F.col("revenue")).alias("total_revenue"),
        r2(F.col("leak")).alias("total_leakage"),
        "last_order_time",
    )


def stream_delivery_quality(
    spark: SparkSession, source: str, results: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Per delivery, data rows, rows that parse cleanly and rows quarantined, as files land.

    Small deliveries that wait together are counted together.
    """
    lines = order_files.classify_lines(_read_stream(spark, source, "order_files", files_per_batch))
    per_delivery = lines.groupBy("file_name", "received_at").agg(
        F.sum(F.col("is_data").cast("long")).alias("data_rows"),
        F.sum((F.col("is_data") & F.col("reason").isNull()).cast("long")).alias("good_rows"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch.sparkSession, batch, results, ["file_name", "received_at"], "file_name")

    _run(per_delivery.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return store.read(spark, results).select(
        "file_name",
        "received_at",
        F.col("data_rows").cast("bigint").alias("data_rows"),
        F.col("good_rows").cast("bigint").alias("good_rows"),
        (F.col("data_rows") - F.col("good_rows")).cast("bigint").alias("bad_rows"),
    )


def stream_order_files(
    spark: SparkSession, source: str, orders_store: str, quarantine: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse deliveries as they land, quarantine bad lines and merge good rows into the stored orders.

    The stored table at ``orders_store`` must exist (see ``merge.as_stored``). The
    merge keeps each order's delivery origin, so deliveries arriving late, out of
    order or twice give the same table as one batch merge of everything. A delivery that lands alone
    is merged at once; those that already wait together are merged together, since each merge
    rewrites parts of the table.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parsed = order_files.parse_order_lines(batch).persist()
        try:
            order_files.quarantined_rows(parsed).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
            merge.merge_into_store(session, orders_store, order_files.good_order_rows(parsed))
        finally:
            parsed.unpersist()

    deliveries = _read_stream(spark, source, "order_files", files_per_batch)
    _run(deliveries.writeStream.foreachBatch(apply), checkpoint)
    return store.read(spark, orders_store, merge.FIELDS)


#: An order line's order: placed within the 7 days before or the 24 hours after the line was posted.
DAYS_BEFORE, DAYS_AFTER = dt.timedelta(days=7), dt.timedelta(days=1)
ITS_ORDER = "order_id = placed_id AND order_time BETWEEN posted_at - INTERVAL 7 DAYS AND posted_at + INTERVAL 24 HOURS"


@dataclass(frozen=True)
class _Landed:
    """Files of a feed that were read together, with the first and last time in them."""

    table: str
    paths: list[str]
    first: dt.datetime
    last: dt.datetime


@dataclass(frozen=True)
class _Progress:
    """All lines posted before ``settled`` are reported or have their order; ``landed`` are the files still needed."""

    settled: dt.datetime | None = None
    landed: tuple[_Landed, ...] = ()

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=dt.datetime.isoformat)

    @classmethod
    def from_json(cls, text: str) -> _Progress:
        at = dt.datetime.fromisoformat
        note = json.loads(text)
        landed = tuple(_Landed(f["table"], f["paths"], at(f["first"]), at(f["last"])) for f in note["landed"])
        return cls(note["settled"] and at(note["settled"]), landed)

    def after(self, new: list[_Landed], late: dt.timedelta) -> _Progress:
        """Progress once ``new`` files have landed, if later rows come ``late`` behind earlier ones at most."""
        landed = [*self.landed, *new]
        lines = [f for f in landed if f.table == "line_feed"]
        orders = [f for f in landed if f.table == "shop_orders"]
        settled = self.settled
        if settled is None and lines:
            settled = min(f.first for f in lines) - late
        if lines and orders:
            settled = max(settled, min(max(f.last for f in lines), max(f.last for f in orders) - DAYS_AFTER) - late)
        return _Progress(settled, tuple(landed))

    def needed(self) -> _Progress:
        """The same without files that no unsettled line can need."""
        if self.settled is None:
            return self
        since = {"line_feed": self.settled, "shop_orders": self.settled - DAYS_BEFORE}
        return _Progress(self.settled, tuple(f for f in self.landed if f.last >= since[f.table]))


def _rows_between(
    spark: SparkSession, landed: tuple[_Landed, ...], table: str, time: str, low: dt.datetime, high: dt.datetime
) -> DataFrame:
    """Rows of a feed from ``low`` on and before ``high``, read from the files that can hold them."""
    paths = [p for f in landed if f.table == table and f.last >= low and f.first < high for p in f.paths]
    schema = schemas.SCHEMAS[table]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    low_at, high_at = (F.lit(t.isoformat()).cast("timestamp_ntz") for t in (low, high))
    return rows.where((F.col(time) >= low_at) & (F.col(time) < high_at))


def _lines_without_order(spark: SparkSession, landed: tuple[_Landed, ...], low: dt.datetime, high: dt.datetime) -> DataFrame:
    """Lines posted from ``low`` on and before ``high`` that have no order in the landed files."""
    lines = _rows_between(spark, landed, "line_feed", "posted_at", low, high)
    # One microsecond more, as an order may come exactly 24 hours after its line.
    last = high + DAYS_AFTER + dt.timedelta(microseconds=1)
    orders = _rows_between(spark, landed, "shop_orders", "order_time", low - DAYS_BEFORE, last)
    placed = orders.where("order_id IS NOT NULL").select(F.col("order_id").alias("placed_id"), "order_time")
    return lines.join(placed, F.expr(ITS_ORDER), "left_anti")


def stream_lines_without_order(
    spark: SparkSession, lines: str, orders: str, results: str, checkpoint: str, files_per_batch: int = 1, late_by: str = "1 hour"
) -> DataFrame:
    """Order lines whose order was not placed within the 7 days before or the 24 hours after them.

    Once both feeds have passed the 24 hours of a line, it is compared with the orders around it and stored
    under ``results`` if its order is missing. Rows of either feed may come ``late_by`` behind rows of
    earlier batches at most. The result also holds the lines still waiting when the input ends; these are
    not stored, as their order may yet come.

    One feed may be far ahead of the other, so waiting rows stay in the files that brought them, not in the
    stream's state. The checkpoint notes which files are still needed; these must stay where they landed.
    """
    late = spark.sql(f"SELECT INTERVAL {late_by}").first()[0]
    notes = f"{checkpoint}/settled"

    def times(source: str, table: str, time: str) -> DataFrame:
        rows = _read_stream(spark, source, table, files_per_batch).where(F.col(time).isNotNull())
        return rows.select(F.lit(table).alias("table"), F.col("_metadata.file_path").alias("path"), F.col(time).alias("at"))

    def span(table: str) -> Column:
        path, at = (F.when(F.col("table") == table, F.col(c)) for c in ("path", "at"))
        return F.struct(F.collect_set(path).alias("paths"), F.min(at).alias("first"), F.max(at).alias("last")).alias(table)

    def progress(batch_id: int) -> _Progress:
        return _Progress.from_json(files.read_text(spark, f"{notes}/{batch_id}")) if batch_id >= 0 else _Progress()

    def settle(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in files.names(spark, notes):
            return  # stored before a restart
        new = batch.agg(span("line_feed"), span("shop_orders")).first().asDict()
        before = progress(batch_id - 1)
        # Spark gives the paths as URIs, in which a space is %20.
        now = before.after([_Landed(t, [unquote(p) for p in f.paths], f.first, f.last) for t, f in new.items() if f.paths], late)
        if before.settled != now.settled:
            low = before.settled or min(f.first for f in now.landed if f.table == "line_feed")
            missing = _lines_without_order(spark, now.landed, low, now.settled)
            missing.write.mode("overwrite").parquet(f"{results}/batch={batch_id}")
        files.write_new_text(spark, f"{notes}/{batch_id}", now.needed().to_json())

    feeds = times(lines, "line_feed", "posted_at").unionByName(times(orders, "shop_orders", "order_time"))
    _run(feeds.writeStream.foreachBatch(settle), checkpoint)

    line_schema = schemas.SCHEMAS["line_feed"]
    stored = files.names(spark, results)
    reported = spark.read.schema(line_schema).parquet(*(f"{results}/{n}" for n in stored)) if stored else spark.createDataFrame([], line_schema)
    reached = progress(max((int(n) for n in files.names(spark, notes) if n.isdigit()), default=-1))
    if reached.settled is None:
        return reported
    end = max((f.last for f in reached.landed if f.table == "line_feed"), default=reached.settled) + dt.timedelta(microseconds=1)
    return reported.unionByName(_lines_without_order(spark, reached.landed, reached.settled, end))
