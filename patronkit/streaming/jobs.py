"""Jobs that backfill a streaming pipeline by replaying stored tables through it.

Rerunning a job with the same `out_dir` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronkit.delivery.senders import Sender, accept_all
from patronkit.delivery.targets import ServiceTarget
from patronkit.profiles.identity import guest_aliases
from patronkit.sources.shop import read_table
from patronkit.storage.workspace import materialize, resolve_output_folder
from patronkit.streaming.deliveries import AcknowledgementTracker, FailureRateMonitor
from patronkit.streaming.flow import replay_table
from patronkit.streaming.orders import CheckoutSessions, StatusTotals
from patronkit.streaming.profiles import (
    BuyerMetrics,
    CustomerUpserts,
    FeedDelivery,
    GuestReattribution,
)


def _read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(guest_aliases(read_table(spark, data_dir, "shop_customers")))


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert base profiles from customer rows that may arrive out of order."""
    folder = f"{resolve_output_folder(spark, out_dir)}/customer_upserts"
    customers = replay_table(spark, data_dir, "shop_customers", folder)
    return CustomerUpserts(folder, customers).catch_up()


def stream_profile_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each buyer's order count, status counters and payment total."""
    folder = f"{resolve_output_folder(spark, out_dir)}/buyer_metrics"
    orders = replay_table(spark, data_dir, "shop_orders", folder)
    promoters = read_table(spark, data_dir, "promoters")
    return BuyerMetrics(
        folder, orders, _read_aliases(spark, data_dir), promoters
    ).catch_up()


def stream_guest_reattribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reattribute a guest's earlier orders to their account when the registration arrives."""
    folder = f"{resolve_output_folder(spark, out_dir)}/guest_reattribution"
    orders = replay_table(spark, data_dir, "shop_orders", folder)
    customers = replay_table(spark, data_dir, "shop_customers", folder)
    return GuestReattribution(folder, orders, customers).catch_up()


def stream_feed_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = accept_all,
) -> DataFrame:
    """Deliver prebuilt profiles to the CRM table as their JSON lines arrive."""
    folder = f"{resolve_output_folder(spark, out_dir)}/feed_delivery"
    feed = replay_table(spark, data_dir, "profile_feed", folder)
    target = ServiceTarget(sender, spark.sparkContext.defaultParallelism)
    pipeline = FeedDelivery(
        folder, feed, read_table(spark, data_dir, "crm_users"), target
    )
    return pipeline.catch_up().select(
        "profile_key", "line_id", "name", "email", "phone"
    )


def stream_order_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update order counts and amounts per status from the order CDC stream."""
    folder = f"{resolve_output_folder(spark, out_dir)}/status_totals"
    changes = replay_table(spark, data_dir, "order_changes", folder)
    return StatusTotals(
        folder, changes, read_table(spark, data_dir, "shop_orders")
    ).catch_up()


def stream_order_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each buyer's incoming orders so that checkout retries count as one session."""
    folder = f"{resolve_output_folder(spark, out_dir)}/checkout_sessions"
    orders = replay_table(spark, data_dir, "shop_orders", folder)
    return CheckoutSessions(folder, orders, _read_aliases(spark, data_dir)).catch_up()


def stream_delivery_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the delivery failure rate over sliding one-hour windows and flag outages."""
    folder = f"{resolve_output_folder(spark, out_dir)}/failure_windows"
    receipts = replay_table(spark, data_dir, "delivery_receipts", folder)
    return FailureRateMonitor(folder, receipts).catch_up()


def stream_delivery_acks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag the staged profiles that were not acknowledged within an hour."""
    folder = f"{resolve_output_folder(spark, out_dir)}/acknowledgements"
    entries = replay_table(spark, data_dir, "outbox_entries", folder)
    receipts = replay_table(spark, data_dir, "delivery_receipts", folder)
    return AcknowledgementTracker(folder, entries, receipts).catch_up()
