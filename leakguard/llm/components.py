"""Connected components of a link table, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakguard.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a``, ``b``).

    Returns (node, component). Every round gives each node the smallest label next to it and
    then that label's own label, so chains shorten fast; rounds end when no label changes.
    Each round is written to the shared checkpoint folder, and only a yes or no comes back to
    the driver. No links give no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    labels = labels.select("node", F.least("node", "component").alias("component")).checkpoint()
    while True:
        around = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("around"))
        )
        spread = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "around").alias("component")
        )
        own = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        after = (
            spread.join(own, spread["component"] == own["label"])
            .select("node", "before", F.least("component", "further").alias("component"))
            .checkpoint()
        )
        labels = after.select("node", "component")
        if after.where("component < before").isEmpty():
            return labels
