"""Predict whether a buyer will order again within the prediction horizon.

The model trains on the last complete period before the cutoff, with features as of its start and
labels from orders placed during it. Data on or after the cutoff cannot leak into a score.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, log1p, when

from patronkit.functions.values import seconds_between, parse_timestamp_ntz
from patronkit.learning.logistic import LogisticModel
from patronkit.storage.workspace import materialize

HORIZON = timedelta(days=90)
FEATURES = (
    "idle_days",
    "log_idle_days",
    "log_tenure_days",
    "log_orders",
    "log_recent_orders",
)

_SECONDS_PER_DAY = 86_400


def build_buyer_features(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Build each buyer's `FEATURES` and `past_orders` at the cutoff, and `bought_again` label."""
    age_seconds = seconds_between(
        "created_at", parse_timestamp_ntz(cutoff.isoformat())
    ).cast("double")
    days_ago = col("days_ago")
    horizon_days = HORIZON / timedelta(days=1)
    days_before_cutoff = when(days_ago > 0, days_ago)
    return (
        orders.select("profile_key", (age_seconds / _SECONDS_PER_DAY).alias("days_ago"))
        .where(days_ago > -horizon_days)
        .groupBy("profile_key")
        .agg(
            count(days_before_cutoff).alias("past_orders"),
            bool_or(days_ago <= 0).alias("bought_again"),
            F.min(days_before_cutoff).alias("idle_days"),
            log1p(F.min(days_before_cutoff)).alias("log_idle_days"),
            log1p(F.max(days_before_cutoff)).alias("log_tenure_days"),
            log1p(count(days_before_cutoff)).alias("log_orders"),
            log1p(count_if(days_before_cutoff <= 2 * horizon_days)).alias(
                "log_recent_orders"
            ),
        )
        .where(col("past_orders") > 0)
    )


def fit_repeat_model(orders: DataFrame, cutoff: datetime) -> LogisticModel:
    """Fit the repeat purchase model on labels from the period ending at `cutoff`."""
    training = materialize(build_buyer_features(orders, cutoff - HORIZON))
    return LogisticModel.fit(training, FEATURES, "bought_again")


def score_buyers(
    orders: DataFrame, cutoff: datetime, model: LogisticModel
) -> DataFrame:
    """Return each buyer's probability of ordering within the horizon, with the actual label."""
    return build_buyer_features(orders, cutoff).select(
        "profile_key", "past_orders", "bought_again", model.probability().alias("score")
    )
