"""What order deliveries change over time: leakage corrected per delivery, and runs of risk tiers.

Deliveries replace orders one after another. Instead of merging them one by one, each order's
versions are lined up once, so the work is the same for two deliveries and for thousands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakguard.functions.money import r2
from leakguard.operators.gold import risk_tier
from leakguard.operators.joins import join_few
from leakguard.operators.silver import discount_diff


def order_versions(good_rows: DataFrame, *delivery: str) -> DataFrame:
    """The customer and discount leakage of each order in each delivery that holds it.

    ``delivery`` names the columns that tell deliveries apart. Of several rows of an order in one
    delivery, that with the greatest file name counts, then that with the greatest line number.
    """
    row = F.struct(F.col("file_name").alias("_file"), F.col("line_no").alias("_line"), "customer_id", discount_diff().alias("leak"))
    best = good_rows.groupBy("order_id", *delivery).agg(F.max(row).alias("_row"))
    return best.select("order_id", *delivery, "_row.customer_id", "_row.leak")


def delivery_leakage_corrections(orders: DataFrame, good_rows: DataFrame) -> DataFrame:
    """For each delivery, the leakage of the orders it corrects, before and after, and that of its new orders.

    Deliveries apply by time of arrival, then file name. An order that an earlier delivery changed
    is compared with that version. Repeated rows of an order count until the first delivery of it.
    """
    arrival = Window.partitionBy("order_id").orderBy("received_at", "file_name")
    versions = order_versions(good_rows, "received_at", "file_name").select(
        "*", F.row_number().over(arrival).alias("_nth"), F.lag("leak").over(arrival).alias("_previous")
    )
    # Summed first, an order with very many rows takes no more room than others. No side is small enough to broadcast.
    stored = orders.groupBy("order_id").agg(F.sum(discount_diff()).alias("_stored"), F.lit(True).alias("_known"))
    compared = versions.join(stored.hint("merge"), "order_id", "left")
    corrected = F.coalesce("_known", F.lit(False)) | (F.col("_nth") > 1)
    before = F.when(F.col("_nth") > 1, F.col("_previous")).otherwise(F.col("_stored"))

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0).cast("decimal(38,8)"))

    totals = compared.groupBy("file_name", "received_at").agg(
        F.count_if(corrected).alias("corrected_orders"),
        F.count_if(~corrected).alias("new_orders"),
        total(F.when(corrected, before)).alias("_before"),
        total(F.when(corrected, F.col("leak"))).alias("_after"),
        total(F.when(~corrected, F.col("leak"))).alias("_new"),
    )
    return totals.select(
        "file_name",
        "received_at",
        "corrected_orders",
        "new_orders",
        r2(F.col("_before")).alias("leakage_before_usd"),
        r2(F.col("_after")).alias("leakage_after_usd"),
        r2(F.col("_before") - F.col("_after")).alias("recovered_usd"),
        r2(F.col("_new")).alias("new_leakage_usd"),
    )


AMOUNT = "decimal(28,8)"


def order_totals(orders: DataFrame) -> DataFrame:
    """Orders and leakage of each customer, as a first step without a time."""
    sums = orders.where("customer_id is not null").groupBy("customer_id").agg(F.count("order_id").alias("orders"), F.sum(discount_diff()).alias("leak"))
    return sums.select("customer_id", F.lit(None).cast("timestamp_ntz").alias("at"), "orders", F.coalesce("leak", F.lit(0)).cast(AMOUNT).alias("leak"))


def order_steps(orders: DataFrame, good_rows: DataFrame) -> DataFrame:
    """How each refresh changes the number of orders and the leakage of a customer.

    ``orders``: the table before the first of these deliveries. Returns customer_id, at, orders and leak.
    """
    arrival = Window.partitionBy("order_id").orderBy("received_at")
    versions = order_versions(good_rows, "received_at").withColumn("replaced_at", F.lead("received_at").over(arrival))
    first = versions.groupBy("order_id").agg(F.min("received_at").alias("at"))
    stored = join_few(orders.select("order_id", "customer_id", discount_diff().alias("leak")), first, ["order_id"])
    changes = [
        versions.select("customer_id", F.col("received_at").alias("at"), F.lit(1).alias("sign"), "leak"),
        versions.where("replaced_at is not null").select("customer_id", "replaced_at", F.lit(-1), "leak"),
        stored.select("customer_id", "at", F.lit(-1), "leak"),
    ]
    both = changes[0].union(changes[1]).union(changes[2]).where("customer_id is not null")
    signed = F.when(F.col("sign") > 0, F.col("leak")).otherwise(-F.col("leak"))
    return both.groupBy("customer_id", "at").agg(
        F.sum("sign").cast("long").alias("orders"), F.coalesce(F.sum(signed), F.lit(0)).cast(AMOUNT).alias("leak")
    )


def tier_runs(steps: DataFrame, open_runs: DataFrame, customers: DataFrame) -> DataFrame:
    """The longest runs of refreshes in which a customer and country have the same risk tier.

    ``steps``: what each refresh changes, see ``order_steps``. ``open_runs``: the runs that lasted
    when the steps begin, in the layout of the result. Returns customer_id, country, risk_category,
    valid_from, valid_to, and the customer's orders and leak when the run ended. A customer without
    orders, or no longer in ``customers``, has no run. No task holds more of one customer than a
    row for each refresh.
    """
    listed = customers.where("customer_id is not null").groupBy("customer_id", "country").agg(F.count(F.lit(1)).cast("decimal(9,0)").alias("listed"))
    before = open_runs.select("customer_id", F.lit(None).cast("timestamp_ntz").alias("at"), "orders", "leak", "country", F.col("valid_from").alias("since"))
    steps = steps.join(listed.select("customer_id", "country"), "customer_id").select("customer_id", "at", "orders", "leak", "country", F.col("at").alias("since"))
    same = Window.partitionBy("customer_id", "country")
    so_far = same.orderBy(F.col("at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = before.union(steps).select(
        "customer_id", "country", "at", "since", F.sum("orders").over(so_far).alias("orders"), F.sum("leak").over(so_far).cast(AMOUNT).alias("leak")
    )
    known = (states["customer_id"] == listed["customer_id"]) & states["country"].eqNullSafe(listed["country"])
    pairs = F.col("orders") * F.col("listed")
    tier = F.when(pairs > 0, risk_tier(F.col("leak") * F.col("listed"), pairs))
    tiered = states.join(listed, known).select(states["*"], tier.alias("risk_category"))
    in_time = same.orderBy(F.col("at").asc_nulls_first())
    is_new = ~F.col("risk_category").eqNullSafe(F.lag("risk_category").over(in_time))
    numbered = tiered.withColumn("is_new", is_new.cast("int")).withColumn("run", F.sum("is_new").over(so_far))
    runs = numbered.groupBy("customer_id", "country", "run", "risk_category").agg(
        F.min(F.struct("at", "since")).alias("first"), F.max(F.struct("at", "orders", "leak")).alias("last")
    )
    return runs.select(
        "customer_id",
        "country",
        "risk_category",
        F.col("first.since").alias("valid_from"),
        F.lead("first.at").over(same.orderBy("run")).alias("valid_to"),
        "last.orders",
        "last.leak",
    ).where("risk_category is not null")
