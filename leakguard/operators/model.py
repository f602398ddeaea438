"""Scoring orders for the risk of an undercharge, from what is known at checkout.

The model is a smoothed naive Bayes over bucketed checkout attributes, fitted
with plain aggregations: per attribute value, the share of training orders that
ended up 'Discount Mismatch'. Each value's weight is its log-odds against the
base rate, shrunk toward zero for rare values; an order's score is the logistic
of the base log-odds plus its values' weights. Fitting is one grouped count over
all attributes, stored in the shared folder. Scoring joins the stored counts once per
attribute, and Spark knows their real size when it chooses how to join.

Only attributes available before payment are used: channel, payment method,
device, shipping country, discount, subtotal and time of order; never the
charged total or anything derived from it.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.functions.text import normalized
from leakguard.operators.ranking import prefix_sums
from leakguard.operators.silver import DISCOUNT_MISMATCH
from leakguard.session import fresh_dir


def checkout_features() -> dict[str, Column]:
    """Bucketed attributes known at checkout, as strings (NULL is its own bucket)."""
    subtotal = F.col("subtotal_usd").cast("double")
    return {
        "source": normalized(F.col("source")),
        "payment_method": normalized(F.col("payment_method")),
        "device": normalized(F.col("device")),
        "country": normalized(F.col("country")),
        "discount": F.col("discount_pct").cast("string"),
        "subtotal": F.when(subtotal <= 0, F.lit("nonpositive")).otherwise(
            F.floor(F.log2(subtotal + F.lit(1.0)) * 2).cast("string")
        ),
        "hour": F.hour("order_time").cast("string"),
        "weekday": F.dayofweek("order_time").cast("string"),
    }


def _with_features(silver_orders: DataFrame) -> DataFrame:
    feats = checkout_features()
    return silver_orders.select(
        "order_id",
        "order_time",
        (F.col("discount_status") == DISCOUNT_MISMATCH).cast("int").alias("label"),
        *[F.coalesce(expr, F.lit("<null>")).alias(f"f_{name}") for name, expr in feats.items()],
    )


def fit_mismatch_weights(training: DataFrame, prior_strength: float = 20.0) -> tuple[DataFrame, Column]:
    """Per (attribute, value) log-odds weights, and the base log-odds as a scalar subquery.

    Counts the training rows now, in one pass, and keeps the counts in the shared folder.
    Without training rows the base log-odds are 0.
    """
    names = [c[2:] for c in training.columns if c.startswith("f_")]
    long = training.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"f_{n}").alias("value")) for n in names])).alias("fv"),
    )
    counted = long.groupBy(F.col("fv.feature").alias("feature"), F.col("fv.value").alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("p")
    )
    stored = fresh_dir(training.sparkSession, "leakguard", "mismatch-counts")
    counted.write.parquet(stored)
    counts = training.sparkSession.read.schema(counted.schema).parquet(stored)
    # Every order has one value of each attribute, so the counts of any attribute add up to all orders.
    positive, rows = F.coalesce(F.sum("p"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))
    base = counts.filter(F.col("feature") == names[0]).agg(F.log((positive + 1.0) / (rows - positive + 1.0))).scalar()
    rate = F.lit(1.0) / (F.lit(1.0) + F.exp(-base))
    a = F.lit(prior_strength)
    weight = F.log((F.col("p") + a * rate) / (F.col("n") - F.col("p") + a * (F.lit(1.0) - rate))) - base
    return counts.select("feature", "value", weight.alias("weight")), base


def score_orders(featured: DataFrame, weights: DataFrame, base: Column) -> DataFrame:
    """Attach ``mismatch_score`` in [0, 1] to every featured order row."""
    names = [c[2:] for c in featured.columns if c.startswith("f_")]
    scored = featured
    for n in names:
        w = weights.filter(F.col("feature") == n).select(F.col("value").alias(f"f_{n}"), F.col("weight").alias(f"w_{n}"))
        scored = scored.join(w, f"f_{n}", "left")
    logit = base + sum((F.coalesce(F.col(f"w_{n}"), F.lit(0.0)) for n in names), F.lit(0.0))
    return scored.withColumn("mismatch_score", F.lit(1.0) / (F.lit(1.0) + F.exp(-logit)))


def discount_mismatch_classifier(silver_orders: DataFrame, train_before: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Fit on orders placed before ``train_before`` and score every order; one row per order id."""
    featured = _with_features(silver_orders)
    training = featured.filter(F.col("order_time") < F.lit(train_before).cast("timestamp_ntz"))
    weights, base = fit_mismatch_weights(training)
    scored = score_orders(featured, weights, base)
    return scored.groupBy("order_id").agg(F.max("mismatch_score").alias("mismatch_score"))


def roc_auc(scored: DataFrame, score_col: str = "mismatch_score", label_col: str = "label") -> float:
    """Area under the ROC curve, ties counted half, from per-score counts and a distributed prefix sum."""
    per_score = scored.groupBy(score_col).agg(
        F.sum(F.col(label_col)).alias("pos"), F.sum(F.lit(1) - F.col(label_col)).alias("neg")
    )
    running = prefix_sums(per_score, [], [F.col(score_col).asc()], {"neg_below": F.col("neg")}, inclusive=False)
    parts = running.agg(
        F.sum(F.col("pos") * (F.coalesce(F.col("neg_below"), F.lit(0)) + F.col("neg") * F.lit(0.5))).alias("u"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    ).first()
    if not parts["p"] or not parts["n"]:
        return math.nan
    return float(parts["u"]) / (float(parts["p"]) * float(parts["n"]))


def holdout_auc(silver_orders: DataFrame, train_before: dt.date = dt.date(2026, 7, 1)) -> float:
    """AUC of the classifier on the orders placed on or after ``train_before``."""
    featured = _with_features(silver_orders)
    training = featured.filter(F.col("order_time") < F.lit(train_before).cast("timestamp_ntz"))
    weights, base = fit_mismatch_weights(training)
    test = score_orders(featured.filter(F.col("order_time") >= F.lit(train_before).cast("timestamp_ntz")), weights, base)
    return roc_auc(test)
