"""Approximate aggregations using compact, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from patronkit.analytics.lifecycle import filter_dated_orders, filter_paid_orders
from patronkit.functions.keys import key_kind
from patronkit.functions.values import (
    is_present,
    money_sum,
    month_start,
    named_map,
    or_zero,
)
from patronkit.operators.combining import with_subtotals

# 2^14 registers give a standard error of 0.8% in at most 8 kB per sketch.
SKETCH_PRECISION = 14
PERCENTILE_ACCURACY = 10_000
BUYER_ID_COLUMNS = {"customer": "customer_id", "guest": "guest_id"}


def build_reach_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers per promoter id and month."""
    return (
        filter_dated_orders(orders)
        .where(col("promoter_id").isNotNull())
        .groupBy("promoter_id", month_start("created_at").alias("order_month"))
        .agg(
            count("*").alias("num_orders"),
            hll_sketch_agg("profile_key", SKETCH_PRECISION).alias("buyers"),
        )
    )


def estimate_reach_totals(sketches: DataFrame) -> DataFrame:
    """Return order counts and estimated distinct buyers per promoter and month, with subtotals."""
    return with_subtotals(
        sketches,
        "promoter_id",
        "order_month",
        or_zero(F.sum("num_orders")).alias("num_orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def estimate_spend_percentiles(
    orders: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate lifetime spend percentiles per buyer kind. Each is an actual buyer's spend."""
    buyers = (
        filter_paid_orders(orders)
        .groupBy("profile_key")
        .agg(money_sum("payment").alias("spend"))
        .select(
            key_kind().alias("kind"),
            "spend",
            col("spend").cast("double").alias("rough"),
        )
    )
    approx_percentiles = percentile_approx(
        "rough", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    estimates = (
        buyers.groupBy("kind")
        .agg(count("*").alias("buyers"), approx_percentiles.alias("estimates"))
        .select("kind", "buyers", explode(percentile_map).alias("percentile", "rough"))
    )
    # The sketch stores doubles, so join back its one row per kind and percentile for exact cents.
    return (
        buyers.join(broadcast(estimates), ["kind", "rough"])
        .groupBy("kind", "percentile", "buyers")
        .agg(F.min("spend").alias("spend"))
    )


def find_heavy_hitter_ids(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the raw customer and guest ids that appear on at least `min_share` of all orders.

    A frequent-items sketch yields at most 2 / `min_share` candidates per column, with no false
    negatives. Only the candidates are counted, so no shuffle grows with the number of buyers.
    """
    frequent_items = orders.freqItems(
        list(BUYER_ID_COLUMNS.values()), min_share / 2
    ).first()
    candidates = {
        kind: when(is_present(column) & col(column).isin(values), col(column))
        for (kind, column), values in zip(BUYER_ID_COLUMNS.items(), frequent_items)
    }
    return (
        orders.select(explode(named_map(candidates)).alias("id_kind", "id_value"))
        .where(col("id_value").isNotNull())
        .groupBy("id_kind", "id_value")
        .agg(count("*").alias("approx_orders"))
        .where(col("approx_orders") / orders.agg(count("*")).scalar() >= min_share)
    )
