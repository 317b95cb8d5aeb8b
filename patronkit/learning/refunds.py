"""Refund risk model, trained on settled orders created before a cutoff."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log, when

from patronkit.functions.keys import profile_key
from patronkit.functions.statuses import is_payable, is_refund
from patronkit.functions.values import is_present, or_zero, parse_timestamp_ntz
from patronkit.learning.logistic import LogisticModel
from patronkit.operators.joins import skew_join
from patronkit.storage.workspace import materialize

FEATURES = ("log_payment", "odd_payment", "by_guest", "promoter_risk", "buyer_risk")

# Payments outside this range are data entry errors or vouchers, so the amount is uninformative.
TYPICAL_PAYMENT_RANGE = (5, 100_000)
# Smooth each rate with this many pseudo-orders at the global rate to down-weight small samples.
PRIOR_ORDERS = 20


def build_order_features(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Build `FEATURES` for paid and refunded orders, with the `is_refund` label and a `past` flag.

    To avoid target leakage, refund rates use only pre-cutoff orders and exclude the order itself.
    """
    is_typical_payment = coalesce(
        col("payment").between(*TYPICAL_PAYMENT_RANGE), lit(False)
    )
    settled = orders.where(
        (is_payable() | is_refund()) & col("created_at").isNotNull()
    ).select(
        col("id").alias("order_id"),
        is_refund().alias("is_refund"),
        (col("created_at") < parse_timestamp_ntz(cutoff.isoformat())).alias("past"),
        when(is_typical_payment, log("payment")).otherwise(0.0).alias("log_payment"),
        (~is_typical_payment).cast("double").alias("odd_payment"),
        (~is_present("customer_id")).cast("double").alias("by_guest"),
        col("promoter_id").alias("promoter"),
        profile_key("customer_id", "guest_id").alias("buyer"),
    )
    history = materialize(
        settled.groupBy("promoter", "buyer").agg(
            count("*").alias("count"),
            count_if("past").alias("seen"),
            count_if(col("past") & col("is_refund")).alias("refunds"),
        )
    )
    sum_exprs = [
        or_zero(F.sum(name)).alias(name) for name in ("count", "seen", "refunds")
    ]
    totals = history.agg(*sum_exprs).first()
    global_rate = (totals.refunds + 1) / (totals.seen + 2)
    self_count = col("past").cast("int")
    refunds = or_zero(col("refunds") - self_count * col("is_refund").cast("int"))
    rate = (refunds + PRIOR_ORDERS * global_rate) / (
        or_zero(col("seen") - self_count) + PRIOR_ORDERS
    )

    features = settled
    for join_key in ("promoter", "buyer"):
        counts = materialize(history.groupBy(join_key).agg(*sum_exprs))
        features = (
            skew_join(
                features, counts, join_key, "left", spread_by="order_id", counts=counts
            )
            .withColumn(f"{join_key}_risk", -log(1 / rate - 1))
            .drop(*counts.columns)
        )
    return features


def fit_refund_model(features: DataFrame) -> LogisticModel:
    """Fit the refund model on the pre-cutoff rows from `build_order_features`."""
    return LogisticModel.fit(features.where("past"), FEATURES, "is_refund")


def score_orders(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Return the refund probability and actual label for orders on or after the cutoff."""
    holdout = features.where(~col("past"))
    return holdout.select("order_id", "is_refund", model.probability().alias("score"))
