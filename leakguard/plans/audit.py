"""Whole-audit runs that store their results: the end-to-end audit, strict loads, risk refresh."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import cleaning, gold, merge, quality, reports, silver
from leakguard.session import ensure_checkpoint_dir, work_dir
from leakguard.sources import catalog, editions, store


class StrictLoadError(RuntimeError):
    """A strict load found rows breaking the declared key or length rules; nothing was stored."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table = table
        self.counts = counts
        detail = ", ".join(f"{k}: {v}" for k, v in sorted(counts.items()))
        super().__init__(f"strict load of {table} refused; violations per problem: {detail}")


def strict_load(spark: SparkSession, df: DataFrame, table: str, namespace: str = catalog.DEFAULT_NAMESPACE) -> DataFrame:
    """Store ``df`` as the bronze table only if ``load_violations`` finds nothing; else raise.

    The check runs before anything is written. The table is written to a fresh folder, to which
    its name then points in one step, so a load that fails, stops or is refused leaves an earlier
    table as it was and no partial table behind.
    """
    counts = {
        r["problem"]: r["n"]
        for r in quality.load_violations(df, table).groupBy("problem").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    if counts:
        raise StrictLoadError(table, counts)
    name = f"{namespace}.{catalog.BRONZE[table]}"
    catalog.ensure_namespace(spark, namespace)
    location = work_dir(spark, "leakguard", "catalog", "strict", catalog.BRONZE[table], f"v-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return spark.table(name)


def revenue_leakage_audit(
    spark: SparkSession, tables: dict[str, DataFrame], namespace: str = catalog.DEFAULT_NAMESPACE
) -> DataFrame:
    """Run the quality checks, silver audits, gold rollups and reports; store each as a table.

    Quality checks run first. Each layer is computed once and read back from its
    stored table by the next layer, so no rollup recomputes the audits beneath it.
    Reruns replace every table. Returns one row per stored result with its row count.
    """
    catalog.ensure_namespace(spark, namespace)
    orders, items = tables["shop_orders"], tables["order_items"]
    products, customers = tables["products"], tables["customers"]
    stored: list[str] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        table = catalog.save_table(spark, df, namespace, name)
        stored.append(name)
        return table

    put("duplicate_order_ids", quality.duplicate_order_ids(orders))
    put("duplicate_customer_ids", quality.duplicate_customer_ids(customers))
    put("duplicate_product_ids", quality.duplicate_product_ids(products))
    put("orders_without_customer", quality.orders_without_customer(orders, customers))
    put("items_without_order", quality.items_without_order(items, orders))
    put("items_without_product", quality.items_without_product(items, products))
    put("unknown_customer_ids", quality.unknown_customer_ids(orders, customers))
    put("nonpositive_items", quality.nonpositive_items(items))
    put("nonpositive_orders", quality.nonpositive_orders(orders))
    put("out_of_range_discounts", quality.out_of_range_discounts(orders))

    s_items = put("silver_order_items", silver.silver_order_items(items))
    s_orders = put("silver_orders", silver.silver_orders(orders))
    s_products = put("silver_products", silver.silver_products(products))
    s_customers = put("silver_customers", silver.silver_customers(customers))

    put("gold_revenue_leakage_summary", gold.gold_revenue_leakage_summary(s_items))
    put("gold_product_revenue_leakage", gold.gold_product_revenue_leakage(s_items, s_products))
    put("gold_discount_abuse_analysis", gold.gold_discount_abuse_analysis(s_orders))
    g4 = put("gold_customer_risk_profile", gold.gold_customer_risk_profile(s_orders, s_customers))
    g5 = put("gold_margin_performance", gold.gold_margin_performance(s_items, s_products))
    g6 = put("gold_customer_leakage_ranked", gold.gold_customer_leakage_ranked(s_orders, s_customers))

    put("high_risk_customers", reports.high_risk_customers(g4))
    put("loss_making_products", reports.loss_making_products(g5))
    put("low_margin_products", reports.low_margin_products(g5))
    put("margin_distribution", reports.margin_distribution(g5))
    put("top_profit_products", reports.top_profit_products(g5))
    put("revenue_reconciliation", reports.revenue_reconciliation(g5, s_items))
    put("high_risk_ranked_customers", reports.high_risk_ranked_customers(g6))
    put("risk_by_country", reports.risk_by_country(g6))
    put("high_revenue_high_risk", reports.high_revenue_high_risk(g6))
    put("percentile_range", reports.percentile_range(g6))

    counts = [
        spark.table(f"{namespace}.{n}").agg(F.lit(n).alias("result_name"), F.count(F.lit(1)).alias("row_count"))
        for n in stored
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def clean_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Sort the rows of the four raw tables by outcome (see ``cleaning``) and publish them together under ``path``.

    Returns the number of rows for each table and outcome. ``accepted_rows`` and ``quarantined_rows``
    read what was published last; a run that stops before the end changes nothing there.
    """
    edition = editions.Edition(spark, path)

    def put(name: str, **references: str) -> None:
        keys = {column: accepted_rows(edition, table).select(column) for column, table in references.items()}
        edition.write(name, cleaning.classify(tables[name], name, keys), "outcome")

    put("customers")
    put("products")
    put("shop_orders", customer_id="customers")
    put("order_items", order_id="shop_orders", product_id="products")
    edition.publish()
    counts = [
        edition.read(name).groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "outcome", "row_count")
        for name in edition.schemas
    ]
    return reduce(DataFrame.unionByName, counts)


def accepted_rows(edition: editions.Edition, table: str) -> DataFrame:
    """The rows of a raw table that are fit for the audit, in its own columns."""
    return edition.read(table).where(F.col("outcome") == cleaning.ACCEPTED).drop("outcome")


def quarantined_rows(edition: editions.Edition, table: str) -> DataFrame:
    """All other rows, with the outcome that kept each out."""
    return edition.read(table).where(F.col("outcome") != cleaning.ACCEPTED)


def ingest_deliveries(spark: SparkSession, parsed: DataFrame, path: str) -> DataFrame:
    """Store parsed delivery lines under ``path``, good rows apart from bad ones; returns the good rows.

    All lines are parsed once and published together. ``quarantined_lines`` reads the bad ones.
    """
    bad = F.col("reason").isNotNull()
    edition = editions.Edition(spark, path)
    lines = parsed.withColumn("line", F.when(bad, F.col("line"))).withColumn("outcome", F.when(bad, "quarantined").otherwise("good"))
    edition.write("lines", lines, "outcome")
    edition.publish()
    return edition.read("lines").where("outcome = 'good'").select("file_name", "line_no", "received_at", *merge.FIELDS)


def quarantined_lines(edition: editions.Edition) -> DataFrame:
    """Bad delivery lines with their raw text and the first reason they failed."""
    return edition.read("lines").where("outcome = 'quarantined'").select("file_name", "line_no", "received_at", "line", "reason")


def changed_customers(spark: SparkSession, orders_path: str, since: int) -> DataFrame:
    """Customers with an order row that came, went or changed after a version of the stored orders."""
    before, now = store.manifest(spark, orders_path, since), store.manifest(spark, orders_path)
    numbers = [b for b in range(now.buckets) if before.folders.get(b) != now.folders.get(b)]
    old = store.read(spark, orders_path, merge.FIELDS, numbers, since)
    new = store.read(spark, orders_path, merge.FIELDS, numbers, now.version)
    changed = old.exceptAll(new).select("customer_id").union(new.exceptAll(old).select("customer_id"))
    return changed.where(F.col("customer_id").isNotNull()).distinct()


def refresh_customer_risk(
    spark: SparkSession, orders_path: str, profiles_path: str, good_rows: DataFrame, customers: DataFrame
) -> DataFrame:
    """Merge delivered orders and refresh only the stored risk profiles of customers they touch.

    The stored profiles note which version of the stored orders they reflect. A refresh starts
    from there, so it also picks up orders merged by other jobs, and can be repeated after a stop.
    """
    ensure_checkpoint_dir(spark)
    merge.merge_into_store(spark, orders_path, good_rows)
    version = store.manifest(spark, orders_path).version
    orders = store.read(spark, orders_path, merge.FIELDS, version=version)
    notes = {"orders_version": str(version)}
    stored = store.manifest(spark, profiles_path)
    if stored is None:
        profiles = gold.gold_customer_risk_profile(silver.silver_orders(orders), customers)
        store.write_all(profiles, profiles_path, "customer_id", notes=notes)
    elif stored.notes["orders_version"] != str(version):
        touched = changed_customers(spark, orders_path, int(stored.notes["orders_version"])).checkpoint()
        numbers = store.touched_buckets(spark, profiles_path, touched)
        recomputed = gold.gold_customer_risk_profile(
            silver.silver_orders(orders.join(touched, "customer_id", "left_semi")), customers.join(touched, "customer_id", "left_semi")
        )
        kept = store.read(spark, profiles_path, numbers=numbers).join(touched, "customer_id", "left_anti")
        store.replace_buckets(kept.unionByName(recomputed), profiles_path, numbers, notes)
    return store.read(spark, profiles_path)
