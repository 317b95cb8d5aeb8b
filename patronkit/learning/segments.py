"""Behavioural buyer segmentation using k-means on order count, spend and recency."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from patronkit.functions.statuses import is_payable
from patronkit.functions.values import money_sum


def buyer_behaviour(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute `num_orders`, payable `spend` and `idle_days` per buyer, ignoring undated orders."""
    return (
        orders.where(col("created_at").isNotNull())
        .groupBy("profile_key")
        .agg(
            count("*").alias("num_orders"),
            money_sum(when(is_payable(), col("payment"))).alias("spend"),
            datediff(lit(as_of), F.max("created_at").cast("date")).alias("idle_days"),
        )
    )


def _feature_columns() -> list[Column]:
    return [
        log1p("num_orders"),
        log1p(greatest("spend", lit(0))),
        col("idle_days").cast("double"),
    ]


def _standardise_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(_feature_columns(), means, stddevs)
    ]


@dataclass(frozen=True)
class Segmentation:
    """A k-means model: feature means, standard deviations (`spreads`) and standardised centres."""

    means: Sequence[float]
    spreads: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, buyers: DataFrame, k: int, seed: int = 0) -> Segmentation:
        """Fit up to `k` centres on `buyer_behaviour` output, in ascending order count."""
        features = _feature_columns()
        means, stddevs = buyers.agg(
            array(*map(avg, features)), array(*map(stddev_pop, features))
        ).first()
        if not any(stddevs):
            return cls(means, stddevs, [[0.0] * len(features)])
        vectors = array_to_vector(array(*_standardise_features(means, stddevs))).alias(
            "features"
        )
        model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(
            buyers.select(vectors)
        )
        return cls(
            means, stddevs, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest cluster centre."""
        scaled_features = _standardise_features(self.means, self.spreads)
        distances = [
            struct(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centre)).alias(
                    "distance"
                ),
                lit(segment_id).alias("segment"),
            )
            for segment_id, centre in enumerate(self.centres)
        ]
        return buyers.withColumn("segment", array_min(array(*distances))["segment"])
