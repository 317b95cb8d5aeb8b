"""End-to-end jobs.

The migration jobs deliver to a keyed table in their output folder and simulate a partial outage in
which every key ending in '0' is rejected. To deliver to a service, use `Migration` with a
`ServiceTarget`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, struct, when

from patronkit.delivery.senders import (
    Sender,
    accept_all,
    accept_profiles,
    make_failing_sender,
)
from patronkit.delivery.targets import ServiceTarget, TableTarget
from patronkit.functions.values import parse_timestamp_ntz
from patronkit.operators.combining import union_by_name
from patronkit.operators.joins import split_by_bloom_filter
from patronkit.plans.migration import Migration
from patronkit.plans.refresh import ProfileStore
from patronkit.plans.rollback import Rollback
from patronkit.profiles.customers import flatten_profiles
from patronkit.profiles.settings import DEFAULT_SETTINGS, ProfileSettings
from patronkit.sources.changes import apply_changes, get_latest_changes
from patronkit.sources.feed import PROFILE_SCHEMA
from patronkit.sources.schemas import BACKLOG_TABLES
from patronkit.sources.shop import has_table, read_shop, read_table, read_tables
from patronkit.storage.tables import Table
from patronkit.storage.workspace import materialize, resolve_output_folder

PARTIAL_OUTAGE = make_failing_sender("0")
REFRESHED_METRICS = ("num_orders", "status_num_refunded", "total_payment")
SECOND_SYNC_AT = "2025-01-08"

_PROFILE_SUMMARY_SCHEMA = "name string, email string, custom_attributes struct<num_orders: bigint, total_payment: bigint>"


def full_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = PARTIAL_OUTAGE,
) -> DataFrame:
    """Build, stage and send all profiles once, and return each one's summary and delivery state."""
    folder = resolve_output_folder(spark, out_dir)
    migration = Migration(spark, folder)
    target = TableTarget(spark, f"{folder}/target", sender)
    migration.start_from_shop(partial(read_shop, spark, data_dir), target)
    dfs_by_state = {"delivered": target.read(), "pending": migration.outbox.pending()}
    profile = from_json("payload", _PROFILE_SUMMARY_SCHEMA).alias("profile")
    summaries = union_by_name(
        df.select("profile_key", lit(state).alias("state"), profile)
        for state, df in dfs_by_state.items()
    )
    return flatten_profiles(summaries.select("profile_key", "state", "profile.*"))


def resumable_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run one migration three times: during an outage, after recovery, and with no work left."""
    folder = resolve_output_folder(spark, out_dir)
    reports = []
    for start_no, sender in enumerate(
        [PARTIAL_OUTAGE, accept_profiles, accept_profiles], 1
    ):
        report = Migration(spark, folder).start_from_shop(
            partial(read_shop, spark, data_dir),
            TableTarget(spark, f"{folder}/target", sender),
        )
        reports.append(report.select(lit(start_no).alias("start_no"), "*"))
    return union_by_name(reports)


def ready_profile_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deliver the feed's profiles across an outage and a restart, and return the target's rows."""
    folder = resolve_output_folder(spark, out_dir)
    load_feed = partial(read_table, spark, data_dir, "profile_feed")
    for sender in (PARTIAL_OUTAGE, accept_profiles):
        target = TableTarget(spark, f"{folder}/target", sender)
        Migration(spark, folder).start_from_feed(load_feed, target)
    delivered = target.read().withColumn(
        "profile", from_json("payload", PROFILE_SCHEMA)
    )
    return delivered.select(
        "profile.*", "profile.custom_attributes.*", col("attempt").alias("attempts")
    ).drop("custom_attributes")


def order_change_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log's inserts, updates and deletes to the exported orders and publish them."""
    orders, changes = read_tables(spark, data_dir, "shop_orders", "order_changes")
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/orders")
    return table.publish(apply_changes(orders, get_latest_changes(changes)))


def incremental_profile_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored profiles from the order changes and stage those that changed.

    Profiles are staged in full, so project and category tags are also built if their source tables
    exist. The result contains three metrics and a `changed` flag that is true if any of them changed.
    """
    settings = DEFAULT_SETTINGS
    if not all(has_table(spark, data_dir, table) for table in settings.tables()):
        settings = ProfileSettings(tag_sets=("promoters",))
    shop = read_shop(spark, data_dir, tables=settings.tables())
    store = ProfileStore(spark, resolve_output_folder(spark, out_dir), settings)

    def read_stored_metrics(alias: str) -> DataFrame:
        metrics = struct(
            *(f"custom_attributes.{metric}" for metric in REFRESHED_METRICS)
        )
        return store.profiles.read().select("profile_key", metrics.alias(alias))

    store.build(shop)
    before = read_stored_metrics("before")
    store.refresh(shop, read_table(spark, data_dir, "order_changes"))
    changed = (col("after") != col("before")).alias("changed")
    return before.join(read_stored_metrics("after"), "profile_key").select(
        "profile_key", "after.*", changed
    )


def recurring_crm_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = accept_all,
) -> DataFrame:
    """Sync the export and then two weeks of changes, and return the delivered profiles."""
    folder = resolve_output_folder(spark, out_dir)
    shop = read_shop(spark, data_dir)
    changes = read_table(spark, data_dir, "order_changes")
    first_week = changes.where(col("changed_at") < parse_timestamp_ntz(SECOND_SYNC_AT))
    target = TableTarget(spark, f"{folder}/target", sender)
    receipts = [
        ProfileStore(spark, folder)
        .sync(shop, batch, target)
        .withColumn("sync_no", lit(sync_no))
        for sync_no, batch in enumerate([None, first_week, changes], 1)
    ]
    sends = (
        union_by_name(receipts)
        .groupBy("profile_key")
        .agg(count("*").cast("int").alias("sends"), F.max("sync_no").alias("last_sync"))
    )
    template_df = (
        ProfileStore(spark, folder).profiles.read().drop("profile_key", "revision")
    )
    return _with_sends(
        flatten_profiles(_parse_target_payloads(target, template_df)), sends
    )


def backlog_takeover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = accept_all,
) -> DataFrame:
    """Import an interrupted run's backlog, report status, resume, send a feed and report again."""
    folder = resolve_output_folder(spark, out_dir)
    Migration(spark, folder).outbox.adopt(
        *read_tables(spark, data_dir, *BACKLOG_TABLES)
    )
    target = ServiceTarget(
        sender, spark.sparkContext.defaultParallelism, only_profiles=True
    )
    feed = read_table(spark, data_dir, "profile_feed")
    reports = [
        ("status", Migration(spark, folder).status()),
        ("resume", Migration(spark, folder).resume(target)),
        ("feed", Migration(spark, folder).add_feed(feed, target)),
        ("status", Migration(spark, folder).status()),
    ]
    return union_by_name(
        report.select(
            lit(command_no).alias("command_no"), lit(command).alias("command"), "*"
        )
        for command_no, (command, report) in enumerate(reports, 1)
    )


def migration_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: Sender = accept_all,
) -> DataFrame:
    """Roll back an interrupted migration: restore or delete what it may have sent, cancel the rest."""
    folder = resolve_output_folder(spark, out_dir)
    rollback = Rollback(spark, folder)
    target = TableTarget(spark, f"{folder}/target", sender)
    rollback.migration.adopt(*read_tables(spark, data_dir, *BACKLOG_TABLES))
    rollback.run(read_table(spark, data_dir, "crm_users"), target)
    plan = rollback.plan.read()
    fields = ("user_id", "name", "email", "phone", "custom_attributes.*", "tags")
    return (
        plan.drop("record")
        .join(
            _parse_target_payloads(target, plan.select("record")), "profile_key", "left"
        )
        .select(
            "profile_key",
            "action",
            "confirmed",
            *(f"record.{field}" for field in fields),
        )
    )


def _with_sends(profiles: DataFrame, sends: DataFrame) -> DataFrame:
    """Left-join `sends`, avoiding a shuffle of profiles that were sent only in the first sync."""
    send_stats = profiles.select("profile_key").join(sends, "profile_key", "left")
    is_first_sync_only = col("sends").eqNullSafe(1) & col("last_sync").eqNullSafe(1)
    non_default_stats = materialize(
        send_stats.where(~is_first_sync_only).withColumn("_listed", lit(True))
    )
    candidates, unmatched = split_by_bloom_filter(
        profiles, non_default_stats, "profile_key"
    )
    joined = union_by_name(
        [candidates.join(non_default_stats, "profile_key", "left"), unmatched]
    )
    stat_exprs = {
        name: when(col("_listed"), col(name)).otherwise(1)
        for name in ("sends", "last_sync")
    }
    return joined.withColumns(stat_exprs).drop("_listed")


def _parse_target_payloads(target: TableTarget, template_df: DataFrame) -> DataFrame:
    """Return the target's payloads by key, parsed with the schema of `template_df`."""
    parsed = target.read().withColumn(
        "parsed", from_json("payload", template_df.schema)
    )
    return parsed.select("profile_key", "parsed.*")
