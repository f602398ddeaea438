"""The stored history of customers' risk tiers, extended by each refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import corrections, merge
from leakguard.session import ensure_checkpoint_dir
from leakguard.sources import store

COLUMNS = ["customer_id", "country", "risk_category", "valid_from", "valid_to"]


def refresh_risk_history(
    spark: SparkSession, orders_path: str, history_path: str, good_rows: DataFrame, customers: DataFrame
) -> DataFrame:
    """Extend the stored history by the deliveries that it has not seen, one refresh for each time of arrival.

    ``orders_path``: stored orders that only this history merges into; their first version is the
    state before any delivery. The history notes the last arrival it covers and the version of the
    orders that goes with it, so a refresh that stopped can run again from there, and one without new
    deliveries writes nothing. Only customers whose orders changed are computed anew. Rows that
    arrived no later than the last refresh are taken as seen.
    """
    ensure_checkpoint_dir(spark)
    before = store.manifest(spark, history_path)
    notes = before.notes if before else {"orders_version": "1", "received_until": ""}
    until = F.lit(notes["received_until"]).cast("timestamp_ntz")
    new = (good_rows.where(F.col("received_at") > until) if notes["received_until"] else good_rows).checkpoint()
    latest = new.agg(F.max("received_at").cast("string")).first()[0]
    if before and latest is None:
        return store.read(spark, history_path, COLUMNS)
    orders = store.read(spark, orders_path, merge.FIELDS, version=int(notes["orders_version"]))
    touched = store.touched_buckets(spark, orders_path, new)
    steps = corrections.order_steps(store.read(spark, orders_path, merge.FIELDS, touched, int(notes["orders_version"])), new).checkpoint()
    if before:
        numbers = store.touched_buckets(spark, history_path, steps)
        stored = store.read(spark, history_path, numbers=numbers)
        changed = steps.select("customer_id").distinct()
        lasting = F.col("valid_to").isNull()
        runs = corrections.tier_runs(steps, stored.where(lasting).join(changed, "customer_id", "left_semi"), customers)
        runs = runs.unionByName(stored.where(~lasting)).unionByName(stored.where(lasting).join(changed, "customer_id", "left_anti"))
    else:
        none = spark.createDataFrame([], f"customer_id long, country string, valid_from timestamp_ntz, orders long, leak {corrections.AMOUNT}")
        runs = corrections.tier_runs(corrections.order_totals(orders).unionByName(steps), none, customers)
    merge.merge_into_store(spark, orders_path, new)
    notes = {"orders_version": str(store.manifest(spark, orders_path).version), "received_until": latest or ""}
    if before:
        store.replace_buckets(runs, history_path, numbers, notes)
    else:
        store.write_all(runs, history_path, "customer_id", notes=notes)
    return store.read(spark, history_path, COLUMNS)
