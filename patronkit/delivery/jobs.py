"""Jobs for the backlog that earlier runs left in `outbox_entries` and `delivery_receipts`.

Both tables are read-only: jobs that stage or send work on a copy in their output folder.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from patronkit.delivery import audits, backlog
from patronkit.delivery.outbox import Outbox
from patronkit.delivery.senders import Sender, accept_eventually, accept_profiles
from patronkit.delivery.targets import ServiceTarget, TableTarget
from patronkit.functions.json_values import parse_json_object, json_string
from patronkit.operators.combining import classify_upsert_actions
from patronkit.profiles.customers import short_profiles
from patronkit.sources.schemas import BACKLOG_TABLES
from patronkit.sources.shop import read_table, read_tables
from patronkit.storage.tables import TableGroup
from patronkit.storage.workspace import resolve_output_folder

MAX_ATTEMPTS = 6
DRY_RUN_RETRY_DELAY = timedelta(milliseconds=10)


def _read_backlog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, *BACKLOG_TABLES)


def outbox_stage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the customers' short profiles, upserting them into the backlog by key."""
    customers, entries = read_tables(
        spark, data_dir, "shop_customers", "outbox_entries"
    )
    profiles = short_profiles(customers)
    outbox = Outbox(spark, f"{resolve_output_folder(spark, out_dir)}/outbox").adopt(
        entries
    )
    outbox.stage(profiles)
    staged = outbox.entries()
    actions = classify_upsert_actions(
        entries.select("profile_key").distinct(), profiles, "profile_key"
    )
    return staged.join(
        actions.replace("inserted", "new", "action"), "profile_key"
    ).select(
        "profile_key",
        col("action").alias("origin"),
        json_string(parse_json_object("payload", spark)["email"]).alias("email"),
        "payload",
        "payload_hash",
    )


def outbox_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unacknowledged staged profiles with their send count and last error."""
    entries, receipts = _read_backlog(spark, data_dir)
    return backlog.get_pending_entries(
        backlog.get_latest_entries(entries), receipts
    ).select(
        "profile_key", "entry_id", "payload_hash", "staged_at", "sends", "last_error"
    )


def delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery progress and whether the delivery is complete."""
    entries, receipts = _read_backlog(spark, data_dir)
    orphan_count = backlog.count_orphan_receipts(entries, receipts)
    return backlog.progress(backlog.get_latest_entries(entries), receipts).select(
        "staged",
        "delivered",
        "failed",
        "unsent",
        orphan_count.alias("stray_receipts"),
        "complete",
    )


def outbox_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = accept_profiles,
) -> DataFrame:
    """Resend the unacknowledged payloads once and report what the target received."""
    folder = resolve_output_folder(spark, out_dir)
    outbox = Outbox(spark, f"{folder}/outbox").adopt(*_read_backlog(spark, data_dir))
    target = TableTarget(spark, f"{folder}/target", sender)
    receipts = outbox.deliver(target)
    received = target.read().select(
        "profile_key", parse_json_object("payload", spark).alias("members")
    )
    return (
        outbox.entries()
        .join(receipts, "profile_key")
        .join(received, "profile_key", "left")
        .select(
            "profile_key",
            "entry_id",
            "attempt",
            "ok",
            *(
                json_string(col("members")[field]).alias(field)
                for field in ("name", "email")
            ),
        )
    )


def retry_until_drained(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = accept_eventually,
    pause: timedelta = DRY_RUN_RETRY_DELAY,
) -> DataFrame:
    """Retry the backlog until each profile is delivered or reaches `MAX_ATTEMPTS`."""
    folder = f"{resolve_output_folder(spark, out_dir)}/outbox"
    outbox = Outbox(spark, folder).adopt(*_read_backlog(spark, data_dir))
    prior_attempts = outbox.pending().select(
        *backlog.PAYLOAD_KEY, col("last_attempt").alias("earlier")
    )
    outbox.drain(
        ServiceTarget(sender, spark.sparkContext.defaultParallelism),
        MAX_ATTEMPTS,
        pause,
    )
    receipt_summary = backlog.summarize_receipts(outbox.receipts())
    return prior_attempts.join(receipt_summary, backlog.PAYLOAD_KEY).select(
        "profile_key",
        (col("last_attempt") - col("earlier")).alias("sends"),
        "last_attempt",
        when(col("acknowledged"), "delivered")
        .otherwise("dead_letter")
        .alias("outcome"),
    )


def outbox_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the outbox and its receipts to one row per profile, preserving pending status."""
    tables = TableGroup(
        spark, f"{resolve_output_folder(spark, out_dir)}/compacted_outbox"
    )
    compacted = tables.publish(backlog.compact_backlog(*_read_backlog(spark, data_dir)))
    joined = compacted["entries"].join(
        compacted["receipts"], backlog.PAYLOAD_KEY, "left"
    )
    return joined.select("profile_key", "entry_id", "receipt_id", "attempt", "ok")


def delivery_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of failed sends and affected profiles by day and cause."""
    return audits.summarize_failure_causes(
        read_table(spark, data_dir, "delivery_receipts")
    )


def duplicate_send_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads that were sent again after the target had accepted them."""
    return audits.find_duplicate_sends(read_table(spark, data_dir, "delivery_receipts"))


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles whose payload in the target differs from the current payload."""
    return audits.find_stale_records(*_read_backlog(spark, data_dir))


def stale_record_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = accept_profiles,
) -> DataFrame:
    """Resend profiles overwritten by a late retry, which a replay would skip as acknowledged."""
    folder = resolve_output_folder(spark, out_dir)
    outbox = Outbox(spark, f"{folder}/outbox").adopt(*_read_backlog(spark, data_dir))
    receipts = outbox.repair(TableTarget(spark, f"{folder}/target", sender))
    return receipts.select(*backlog.PAYLOAD_KEY, "attempt", "ok")
