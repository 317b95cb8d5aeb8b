"""Buyer acquisition, retention and churn metrics. Inputs are buyer orders.

Orders are aggregated to one row per buyer, or per buyer and month, before any window function runs,
so window size is bounded by the number of months rather than a buyer's order count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lower,
    median,
    months_between,
    struct,
    when,
)

from patronkit.functions.statuses import is_abandoned, is_payable, is_refund
from patronkit.functions.values import epoch_seconds, is_present, money_sum, month_start
from patronkit.operators.quantiles import with_quantile_buckets
from patronkit.operators.sequences import forward_asof_join
from patronkit.profiles.metrics import with_promoters
from patronkit.storage.workspace import materialize


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null `created_at`."""
    return orders.where(col("created_at").isNotNull())


def filter_paid_orders(orders: DataFrame) -> DataFrame:
    """Return payable orders with a non-null `payment`."""
    return orders.where(is_payable() & col("payment").isNotNull())


def compute_monthly_promoter_metrics(
    orders: DataFrame, promoters: DataFrame
) -> DataFrame:
    """Compute orders, buyers, new buyers, revenue and refund share per promoter name and month."""
    group_cols = [
        lower("username").alias("promoter_name"),
        month_start("created_at").alias("order_month"),
    ]
    buyer_first_order = F.min("first_order").over(Window.partitionBy("profile_key"))
    return (
        with_promoters(filter_dated_orders(orders), promoters)
        .groupBy("profile_key", *group_cols)
        .agg(
            count("*").alias("orders"),
            count_if(is_refund()).alias("refunds"),
            F.sum(when(is_payable(), col("payment"))).alias("revenue"),
            F.min(struct("created_at", "id")).alias("first_order"),
        )
        .withColumn("is_new", col("first_order") == buyer_first_order)
        .where(col("promoter_name").isNotNull())
        .groupBy("promoter_name", "order_month")
        .agg(
            F.sum("orders").alias("num_orders"),
            count("*").alias("buyers"),
            count_if("is_new").alias("new_buyers"),
            money_sum("revenue").alias("revenue"),
            (F.sum("refunds") / F.sum("orders")).alias("refund_share"),
        )
    )


def compute_rfm_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each paying buyer's recency, frequency and spend by quantile bucket."""
    buyers = materialize(
        filter_paid_orders(filter_dated_orders(orders))
        .groupBy("profile_key")
        .agg(
            F.max("created_at").alias("last_order_at"),
            count("*").alias("num_orders"),
            money_sum("payment").alias("spend"),
        )
    )
    return with_quantile_buckets(
        buyers,
        num_buckets,
        recency_score=epoch_seconds("last_order_at"),
        frequency_score=col("num_orders"),
        spend_score=col("spend"),
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute the share of each month's first-time buyers who order again in each later month."""
    cohort_window = Window.partitionBy("cohort_month")
    months_since = months_between("month", "cohort_month").cast("int")
    return (
        filter_dated_orders(orders)
        .groupBy("profile_key")
        .agg(collect_set(month_start("created_at")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_buyers"))
        .withColumn("cohort_size", F.max("active_buyers").over(cohort_window))
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def compute_guest_conversion(orders: DataFrame) -> DataFrame:
    """Compute guest-to-account conversions and median days to convert, by first order month."""
    has_account = is_present("customer_id")
    first_order = struct("created_at", "id", has_account.alias("with_account"))
    days_to_convert = datediff("registered_on", col("first.created_at").cast("date"))
    return (
        filter_dated_orders(orders)
        .groupBy("profile_key")
        .agg(
            F.min(first_order).alias("first"),
            F.min(when(has_account, col("created_at").cast("date"))).alias(
                "registered_on"
            ),
        )
        .where(~col("first.with_account"))
        .groupBy(month_start("first.created_at").alias("first_month"))
        .agg(
            count("*").alias("guests"),
            count("registered_on").alias("converted"),
            # The exact median keeps one counter per distinct number of days.
            median(days_to_convert).alias("median_days"),
        )
    )


def match_abandoned_checkouts(
    orders: DataFrame, within: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Match each abandoned order to the buyer's next payable order in the time limit, if any."""
    abandoned_orders = orders.where(is_abandoned()).withColumnRenamed("id", "order_id")
    probes = materialize(
        abandoned_orders.select("order_id", "profile_key", "deleted_at")
    )
    follow_ups = orders.where(is_payable()).select(
        "profile_key",
        col("id").alias("next_order_id"),
        col("created_at").alias("next_order_at"),
        col("payment").alias("next_payment"),
    )
    matched = forward_asof_join(
        probes,
        follow_ups,
        "profile_key",
        probe_time="deleted_at",
        candidate_time="next_order_at",
        within=within,
        inclusive=False,
        spread_by="order_id",
    )
    return matched.select(*probes.columns, *follow_ups.columns[1:])
