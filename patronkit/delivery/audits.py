"""Audits of delivery receipts. Duplicate receipt rows count as a single send."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from patronkit.delivery.backlog import PAYLOAD_KEY, get_latest_entries, is_failure
from patronkit.functions.contacts import normalize_text
from patronkit.operators.joins import skew_join


def summarize_failure_causes(receipts: DataFrame) -> DataFrame:
    """Count failures and affected profiles by day and cause, with the share of that day's sends."""
    sends = receipts.select(
        "receipt_id",
        "profile_key",
        col("sent_at").cast("date").alias("sent_on"),
        when(is_failure(), coalesce(normalize_text("error"), lit("unknown"))).alias(
            "cause"
        ),
    ).distinct()
    daily_totals = sends.groupBy("sent_on").agg(count("*").alias("sends"))
    failure_counts = (
        sends.where(col("cause").isNotNull())
        .groupBy("sent_on", "cause")
        .agg(
            count("*").alias("failures"),
            count_distinct("profile_key").alias("profiles"),
        )
    )
    joined = skew_join(failure_counts, daily_totals, "sent_on", spread_by="cause")
    return joined.withColumn("share", col("failures") / col("sends")).drop("sends")


def find_duplicate_sends(receipts: DataFrame) -> DataFrame:
    """Find payloads that were sent again after the target had accepted them."""
    send_order = struct("sent_at", "receipt_id")
    first_accepted = (
        receipts.where("ok")
        .groupBy(*PAYLOAD_KEY)
        .agg(F.min(send_order).alias("first_ok"))
    )
    sends = receipts.select(*PAYLOAD_KEY, "receipt_id", "sent_at", "ok").distinct()
    return (
        skew_join(sends, first_accepted, PAYLOAD_KEY, spread_by="receipt_id")
        .where(send_order > col("first_ok"))
        .groupBy(*PAYLOAD_KEY)
        .agg(
            F.min("first_ok.sent_at").alias("first_ok_at"),
            count("*").alias("needless_sends"),
            count_if("ok").alias("accepted_again"),
        )
    )


def find_stale_records(entries: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find keys whose last accepted payload differs from the current payload.

    `overwritten` flags keys whose current payload was accepted earlier, so the backlog
    incorrectly reports them as delivered.
    """
    accepted = (
        receipts.where("ok")
        .groupBy(*PAYLOAD_KEY)
        .agg(F.max(struct("sent_at", "receipt_id")).alias("moment"))
    )
    current_hashes = get_latest_entries(entries).select(
        "profile_key", col("payload_hash").alias("current_hash")
    )
    return (
        skew_join(accepted, current_hashes, "profile_key", spread_by="payload_hash")
        .groupBy("profile_key", "current_hash")
        .agg(
            max_by("payload_hash", "moment").alias("held_hash"),
            F.max("moment.sent_at").alias("held_since"),
            bool_or(col("payload_hash") == col("current_hash")).alias("overwritten"),
        )
        .where(col("held_hash") != col("current_hash"))
    )
