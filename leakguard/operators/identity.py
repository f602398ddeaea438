"""Customer identity clusters: accounts linked directly or through chains of shared emails.

Connected components are found with distributed label propagation plus pointer
jumping (each node adopts the smallest label among its neighbours, then the
label of its label), iterated until no label changes. Every round is a few
joins and aggregations over the edge list; lineage is cut with ``checkpoint()``
after each round so long chains do not grow the plan. No group of accounts is
ever gathered in one task or on the driver: the loop only reads back one count
per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.operators.quality import email_key
from leakguard.session import ensure_checkpoint_dir


def _star_edges(customers: DataFrame) -> DataFrame:
    """Undirected edges linking each account to the smallest account sharing one of its emails."""
    pairs = (
        customers.select("customer_id", email_key().alias("key"))
        .filter(F.col("key").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )
    hub = pairs.groupBy("key").agg(F.min("customer_id").alias("hub"), F.count(F.lit(1)).alias("n"))
    linked = pairs.join(hub.filter(F.col("n") >= 2), "key").filter(F.col("customer_id") != F.col("hub"))
    one_way = linked.select(F.col("customer_id").alias("src"), F.col("hub").alias("dst"))
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per account in a cluster of two or more: its cluster id (smallest id) and size.

    Rounds continue until no label changes, however long the chains are.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    edges = _star_edges(customers).checkpoint()
    labels = (
        edges.groupBy(F.col("src").alias("node"))
        .agg(F.least(F.min("dst"), F.first("src")).alias("label"))
        .checkpoint()
    )
    while True:
        # Smallest label among each node's neighbours.
        from_neighbours = (
            edges.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("nbr"))
        )
        merged = labels.join(from_neighbours, "node", "left").select(
            "node", F.least("label", F.coalesce("nbr", "label")).alias("label")
        )
        # Pointer jumping: take the label of the current label.
        parent = merged.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = merged.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"),
        F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("bigint").alias("cluster_size"),
    )
