"""Tests for the published output and idempotency of the CRM jobs."""

from __future__ import annotations

import pytest

from patronkit.crm import jobs, merges
from patronkit.delivery.outbox import Outbox
from patronkit.sources.feed import parse_lines, valid_profiles
from patronkit.sources.shop import read_table
from patronkit.storage.tables import Table, TableGroup
from tests.support import bag, index_by_key, run_reference_sql


@pytest.fixture
def records(spark, awkward_dir):
    return read_table(spark, awkward_dir, "crm_users")


def test_upsert_preserves_schema_and_unaffected_records(
    spark, awkward_dir, records, out
):
    actions = index_by_key(jobs.profile_upsert(spark, awkward_dir, out))
    published = Table(spark, f"{out}/crm_users").read()
    assert published.dtypes == records.dtypes
    before = index_by_key(records)
    after = index_by_key(published)
    unchanged_keys = [key for key, row in actions.items() if row.action == "kept"]
    assert unchanged_keys and all(after[key] == before[key] for key in unchanged_keys)


def test_partial_update_changes_only_contact_fields(spark, awkward_dir, records, out):
    jobs.crm_partial_update(spark, awkward_dir, out)
    published = TableGroup(spark, f"{out}/crm_update")
    updated, quarantine = published.read("crm_users", "quarantine").values()
    assert bag(records.drop(*merges.CONTACT_FIELDS)) < bag(
        updated.drop(*merges.CONTACT_FIELDS)
    )
    invalid_lines = run_reference_sql(awkward_dir, "sources", "invalid_feed_lines")
    assert bag(quarantine.select("line_id", "body")) == bag(invalid_lines)

    valid_lines = valid_profiles(
        parse_lines(read_table(spark, awkward_dir, "profile_feed"))
    )
    assert bag(
        merges.upsert_contact_fields(
            updated, merges.get_latest_contact_fields(valid_lines)
        )
    ) == bag(updated)


def test_guest_merge_retires_guests_and_preserves_tags(
    spark, awkward_dir, records, out
):
    jobs.crm_guest_merge(spark, awkward_dir, out)
    published = TableGroup(spark, f"{out}/guest_merge").read(
        "crm_users", "retired_guests"
    )
    assert published["crm_users"].dtypes == records.dtypes
    before = index_by_key(records)
    after = index_by_key(published["crm_users"])
    guest_to_account = dict(published["retired_guests"].collect())
    assert guest_to_account and guest_to_account.keys() == before.keys() - after.keys()
    for key, original in before.items():
        merged = after[guest_to_account.get(key, key)]
        assert set(original.tags or []) <= set(merged.tags or [])
        if key in guest_to_account:
            assert merged.profile_key == f"uid{merged.user_id}"
        elif key not in guest_to_account.values():
            assert merged == original


def test_add_tags_is_idempotent(spark, records):
    new_tags = spark.createDataFrame([("uid1", "b"), ("uid1", "a"), ("uid3", "jazz")])
    tagged = merges.add_tags(records, new_tags)
    assert index_by_key(tagged)["uid1"].tags[:2] == ["a", "b"]
    assert bag(merges.add_tags(tagged, new_tags)) == bag(tagged)


def test_reconciliation_stages_only_missing_and_changed_profiles(spark, small_dir, out):
    states = index_by_key(jobs.crm_reconciliation(spark, small_dir, out))
    assert {row.state for row in states.values()} == {
        "missing",
        "extra",
        "changed",
        "same",
    }
    expected_keys = {
        key for key, row in states.items() if row.state in ("missing", "changed")
    }
    assert (
        index_by_key(Outbox(spark, f"{out}/outbox").pending()).keys() == expected_keys
    )
