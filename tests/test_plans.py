"""Tests for the end-to-end pipelines and their persisted output."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patronkit.delivery.targets import TableTarget
from patronkit.operators import joins
from patronkit.plans import jobs
from patronkit.plans.migration import Migration
from patronkit.plans.refresh import ProfileStore
from patronkit.plans.rollback import Rollback
from patronkit.profiles.build import build_profiles
from patronkit.sources.changes import apply_changes, get_latest_changes
from patronkit.sources.shop import read_shop, read_table
from tests.support import (
    bag,
    index_by_key,
    measured_writes,
    rows_scanned,
    run_reference_sql,
)


def unreachable_source():
    pytest.fail("a resumed migration must not open its source")


def test_migration_stages_full_profiles_and_resumes_without_source(
    spark, awkward_dir, out
):
    num_pending = (
        jobs.full_migration(spark, awkward_dir, out).where("state = 'pending'").count()
    )
    migration = Migration(spark, out)
    target = TableTarget(spark, f"{out}/target")
    report = migration.start_from_shop(unreachable_source, target).first()
    assert num_pending and (report.mode, report.sent, report.complete) == (
        "resume",
        num_pending,
        True,
    )

    profiles, orphans = build_profiles(read_shop(spark, awkward_dir))
    delivered = {
        key: {"profile_key": key, **json.loads(row.payload)}
        for key, row in index_by_key(target.read()).items()
    }
    assert delivered == {
        key: row.asDict(recursive=True) for key, row in index_by_key(profiles).items()
    }
    assert bag(migration.rejects.read()) == bag(orphans)
    assert migration.outbox.receipts().count() == len(delivered) + num_pending


def test_feed_migration_quarantines_invalid_lines_and_resumes_without_source(
    spark, awkward_dir, out
):
    migration = Migration(spark, out)
    read_feed = partial(read_table, spark, awkward_dir, "profile_feed")
    migration.start_from_feed(
        read_feed, TableTarget(spark, f"{out}/target", jobs.PARTIAL_OUTAGE)
    )
    report = migration.start_from_feed(
        unreachable_source, TableTarget(spark, f"{out}/target")
    )
    assert report.first().complete
    invalid_lines = run_reference_sql(awkward_dir, "sources", "invalid_feed_lines")
    assert bag(migration.rejects.read().select("line_id", "body")) == bag(invalid_lines)


def test_apply_changes_is_idempotent(spark, awkward_dir):
    latest_changes = get_latest_changes(read_table(spark, awkward_dir, "order_changes"))
    updated_orders = apply_changes(
        read_table(spark, awkward_dir, "shop_orders"), latest_changes
    )
    assert bag(apply_changes(updated_orders, latest_changes)) == bag(updated_orders)


def rebuild_profiles(shop, changes) -> tuple[dict[str, dict], Counter]:
    """Apply `changes`, run a full build and return the profiles by key and the orphan orders."""
    orders = apply_changes(shop.orders, get_latest_changes(changes)).drop(
        "last_change_id"
    )
    profiles, orphans = build_profiles(replace(shop, orders=orders))
    return {key: row.asDict(True) for key, row in index_by_key(profiles).items()}, bag(
        orphans
    )


def payloads_by_key(df) -> dict[str, dict]:
    keyed_rows = index_by_key(df).items()
    return {
        key: {"profile_key": key, **json.loads(row.payload)} for key, row in keyed_rows
    }


def test_refresh_after_migration_matches_full_rebuild(spark, small_dir, out):
    shop = read_shop(spark, small_dir)
    changes = read_table(spark, small_dir, "order_changes")
    migration = Migration(spark, out)
    target = TableTarget(spark, f"{out}/target")
    migration.start_from_shop(lambda: shop, target)
    before, (after, _) = payloads_by_key(target.read()), rebuild_profiles(shop, changes)

    result = index_by_key(jobs.incremental_profile_refresh(spark, small_dir, out))
    flagged_keys = {key for key, row in result.items() if row.changed}
    modified_keys = {key for key in after if after[key] != before[key]}
    assert set() < flagged_keys <= modified_keys < result.keys()
    assert index_by_key(migration.outbox.deliver(target)).keys() == modified_keys
    assert payloads_by_key(target.read()) == after
    rerun_df = jobs.incremental_profile_refresh(spark, small_dir, out)
    assert bag(rerun_df) == bag((*row[:-1], False) for row in result.values())


def test_incremental_refreshes_match_full_rebuild(spark, awkward_dir, out, monkeypatch):
    shop = read_shop(spark, awkward_dir)
    changes = read_table(spark, awkward_dir, "order_changes")
    store = ProfileStore(spark, out)
    max_change_id = changes.agg(F.max("change_id")).first()[0]
    store.build(shop)
    store.outbox.stage(store.profiles.read().drop("revision"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.outbox, "stage", lambda _: 1 / 0)
        store.refresh(shop, changes.where(col("change_id") <= 200))
    assert store.refresh(shop, changes.where(col("change_id") < max_change_id)) > 20
    assert store.refresh(shop, changes) <= 2
    assert store.refresh(shop, changes) == 0
    assert (
        payloads_by_key(store.outbox.entries()),
        bag(store.rejects.read()),
    ) == rebuild_profiles(shop, changes)


def test_refresh_limits_table_scans_with_saturated_bloom_filter(
    spark, awkward_dir, out, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    shop = read_shop(spark, awkward_dir)
    store = ProfileStore(spark, out)
    changes = read_table(spark, awkward_dir, "order_changes").where("change_id <= 200")
    store.build(shop)

    def get_scanned_tables(df) -> list[str]:
        tables = ("shop_orders", "order_details")
        return [table for table in tables for _ in rows_scanned(df, table)]

    with measured_writes(get_scanned_tables) as scans:
        store.refresh(shop, changes)
    assert Counter(scans) == {"shop_orders": 2, "order_details": 1}
    stored_rows = index_by_key(store.profiles.read().drop("revision"))
    profiles = {key: row.asDict(True) for key, row in stored_rows.items()}
    assert (profiles, bag(store.rejects.read())) == rebuild_profiles(shop, changes)


def test_each_sync_sends_exactly_the_changed_profiles(spark, small_dir):
    shop = read_shop(spark, small_dir)
    changes = read_table(spark, small_dir, "order_changes")
    first_week = changes.where(f"changed_at < TIMESTAMP_NTZ '{jobs.SECOND_SYNC_AT}'")
    snapshots = [
        {},
        *(
            rebuild_profiles(shop, log)[0]
            for log in (changes.limit(0), first_week, changes)
        ),
    ]
    expected = {}
    for key, profile in snapshots[-1].items():
        syncs = [n for n in (1, 2, 3) if snapshots[n][key] != snapshots[n - 1].get(key)]
        expected[key] = {**profile, "sends": len(syncs), "last_sync": syncs[-1]}
        expected[key] |= expected[key].pop("custom_attributes")
    delivered = index_by_key(jobs.recurring_crm_sync(spark, small_dir))
    assert {key: row.asDict() for key, row in delivered.items()} == expected
    assert {row.sends for row in delivered.values()} == {1, 2, 3}


def test_rollback_cancels_pending_entries_and_is_idempotent(spark, awkward_dir, out):
    first_run = index_by_key(jobs.migration_rollback(spark, awkward_dir, out))
    assert index_by_key(jobs.migration_rollback(spark, awkward_dir, out)) == first_run
    rollback = Rollback(spark, out)
    reverted_keys = {key for key, row in first_run.items() if row.action != "cancel"}
    assert (
        reverted_keys
        and index_by_key(rollback.outbox.receipts()).keys() == reverted_keys
    )
    assert rollback.migration.pending().isEmpty()
