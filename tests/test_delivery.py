"""Tests for outbox staging, delivery and recovery, with failures injected at each step."""

from __future__ import annotations

import json
import time
from datetime import UTC, datetime, timedelta
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, concat, lit

from patronkit.delivery import audits, backlog, jobs
from patronkit.delivery.outbox import Outbox
from patronkit.delivery.senders import (
    Message,
    accept_all,
    accept_eventually,
    accept_profiles,
    make_failing_sender,
)
from patronkit.delivery.targets import ServiceTarget, TableTarget
from patronkit.operators import joins
from patronkit.profiles.steps import profile_json
from patronkit.sources.schemas import SCHEMAS
from patronkit.sources.shop import read_tables
from patronkit.storage.tables import Table
from tests.support import (
    bag,
    index_by_key,
    measured_writes,
    rows_shuffled,
    capture_scans,
    run_reference_sql,
)

# Synthetic profiles.
PROFILES = [
    ("uid1", "a@x.example"),
    ("uid2", ""),
    ("gid2", None),
    ("gid9", "é\n@x.example"),
]
# Synthetic entries with duplicate and null IDs, keys, payloads and hashes.
EDGE_CASE_ENTRIES = [
    (1, "uid1", "{}", "a", None),
    (1, "uid2", "{}", "a", None),
    (None, "gid1", "{}", "a", None),
    (None, "gid2", None, "a", None),
    (2, None, "{}", "a", None),
    (3, "uid3", "{}", None, None),
]
EDGE_CASE_RECEIPTS = [
    (1, "uid1", "a", 1, True, None, None),
    (2, "gid1", "a", 1, True, None, None),
    (3, None, "a", 1, True, None, None),
    *[(4, "uid2", "a", 1, None, None, None)] * 2,
]
EDGE_CASE_SENDS = [("uid2", 2), ("gid2", 1), (None, 1), ("uid3", 1)]


@pytest.fixture
def profiles(spark):
    return spark.createDataFrame(PROFILES, "profile_key string, email string")


@pytest.fixture
def outbox(spark, profiles, out):
    staged_outbox = Outbox(spark, out)
    staged_outbox.stage(profiles)
    return staged_outbox


@pytest.fixture
def odd_outbox(spark, out, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    delivered_entries = [(n, f"uid{n}", "{}", "a", None) for n in range(10, 200)]
    success_receipts = [
        (n, key, "a", 1, True, None, None) for n, key, *_ in delivered_entries
    ]
    return Outbox(spark, out).adopt(
        spark.createDataFrame(
            EDGE_CASE_ENTRIES + delivered_entries, SCHEMAS["outbox_entries"]
        ),
        spark.createDataFrame(
            EDGE_CASE_RECEIPTS + success_receipts, SCHEMAS["delivery_receipts"]
        ),
    )


class InterruptingSender:
    def __init__(self, target):
        self._target, self._sends = target, 0

    def send(self, messages):
        self._sends += 1
        if self._sends == 3:
            raise KeyboardInterrupt
        return self._target.send(messages)


def short_profiles_by_key(data_dir: str) -> dict[str, dict]:
    return dict(run_reference_sql(data_dir, "profiles", "short_profiles"))


def test_profiles_serialize_to_json_with_explicit_nulls(spark, data_dir):
    payloads = {
        key: json.loads(text) for key, text in profile_json(spark, data_dir).collect()
    }
    assert payloads == short_profiles_by_key(data_dir)


def test_staging_upserts_into_existing_backlog(spark, data_dir):
    staged = index_by_key(jobs.outbox_stage(spark, data_dir))
    incoming_profiles = short_profiles_by_key(data_dir)
    existing_payloads = dict(
        run_reference_sql(data_dir, "delivery", "current_payloads")
    )
    assert staged.keys() == incoming_profiles.keys() | existing_payloads.keys()
    for key, row in staged.items():
        assert row.payload_hash == sha256(row.payload.encode()).hexdigest()
        if key in incoming_profiles:
            assert row.origin == ("replaced" if key in existing_payloads else "new")
            assert json.loads(row.payload) == incoming_profiles[key]
        else:
            assert (row.origin, row.payload) == ("kept", existing_payloads[key])
        try:
            email = Message(key, row.payload, 1).profile().get("email")
        except ValueError:
            email = None
        assert row.email == (email if isinstance(email, str) else None)


def test_deliver_retries_only_failed_entries(spark, outbox, out):
    target_path = f"{out}/target"
    first_receipts = outbox.deliver(
        TableTarget(spark, target_path, make_failing_sender("2"))
    )
    assert {key: row.ok for key, row in index_by_key(first_receipts).items()} == {
        "uid1": True,
        "uid2": False,
        "gid2": False,
        "gid9": True,
    }
    assert (
        index_by_key(outbox.pending())["uid2"].last_error
        == "Rejected: rehearsed outage"
    )
    assert tuple(outbox.progress().first()) == (4, 2, 2, 0, False)

    retry_receipts = outbox.deliver(TableTarget(spark, target_path))
    assert bag(retry_receipts.select("profile_key", "attempt")) == bag(
        [("uid2", 2), ("gid2", 2)]
    )
    assert outbox.deliver(TableTarget(spark, target_path)).isEmpty()
    assert outbox.progress().first().complete
    assert len(index_by_key(outbox.receipts(), "receipt_id")) == 6
    stored = index_by_key(TableTarget(spark, target_path).read())
    assert {
        key: json.loads(row.payload)["email"] for key, row in stored.items()
    } == dict(PROFILES)


def test_restaging_marks_only_changed_profiles_pending(spark, outbox, profiles, out):
    outbox.deliver(TableTarget(spark, f"{out}/target"))
    entries_before = outbox.entries()
    assert bag(outbox.stage(profiles)) == bag(entries_before)
    outbox.stage(profiles.fillna("new@x.example"))
    pending = index_by_key(outbox.pending())
    assert list(pending) == ["gid2"]
    assert pending["gid2"].entry_id > max(index_by_key(entries_before, "entry_id"))


def test_sync_resends_reverted_profile(spark, profiles, out):
    outbox = Outbox(spark, out)
    target = TableTarget(spark, f"{out}/target")
    sent_counts = []
    for email in ("a@x.example", "b@x.example", "a@x.example"):
        outbox.stage(profiles.fillna(email))
        sent_counts.append(outbox.sync(target).count())
    assert sent_counts == [4, 1, 1] and outbox.sync(target).isEmpty()
    assert json.loads(index_by_key(target.read())["gid2"].payload) == {
        "email": "a@x.example"
    }


def test_incremental_sync_shuffles_and_writes_only_changed_payloads(
    spark, as_on_large_tables, out
):
    outbox = Outbox(spark, out)
    target = TableTarget(spark, f"{out}/target")
    profiles = spark.range(500).withColumn("profile_key", concat(lit("uid"), "id"))
    outbox.stage(profiles)
    outbox.sync(target)

    def count_payload_rows(df) -> list[int]:
        return [
            *rows_shuffled(df, "payload"),
            df.count() if "payload" in df.columns else 0,
        ]

    with measured_writes(count_payload_rows) as payload_counts:
        outbox.stage(profiles.where("id < 4").withColumn("id", -col("id")))
        receipts = outbox.sync(target)
    assert index_by_key(receipts).keys() == {"uid1", "uid2", "uid3"}
    assert sum(payload_counts + rows_shuffled(target.read(), "payload")) < 50
    stored_ids = [json.loads(row.payload)["id"] for row in target.read().collect()]
    assert sorted(stored_ids) == [*range(-3, 1), *range(4, 500)]

    outbox.stage(profiles.where("id < 3"))
    reverted = outbox.sync(target).select("profile_key", "attempt")
    assert bag(reverted) == bag([("uid1", 2), ("uid2", 2)])
    assert (
        len(index_by_key(outbox.entries()))
        == len(index_by_key(outbox.entries(), "entry_id"))
        == 500
    )


def test_sync_finds_edge_case_entries_in_two_scans(odd_outbox, as_on_large_tables):
    with capture_scans("/entries/") as scans:
        receipts = odd_outbox.sync(ServiceTarget(accept_all, 1))
    assert bag(receipts.select("profile_key", "attempt")) == bag(EDGE_CASE_SENDS)
    assert len(scans) == 2


def test_resume_sends_edge_case_entries_once(odd_outbox, as_on_large_tables):
    assert tuple(odd_outbox.progress().first()) == (196, 192, 1, 3, False)
    receipts = odd_outbox.deliver(ServiceTarget(accept_all, 1))
    assert bag(receipts.select("profile_key", "attempt")) == bag(EDGE_CASE_SENDS)


def test_resume_shuffles_only_pending_payloads(spark, as_on_large_tables, out):
    outbox = Outbox(spark, out)
    outbox.stage(spark.range(500).withColumn("profile_key", concat(lit("uid"), "id")))
    outbox.deliver(TableTarget(spark, f"{out}/target", make_failing_sender("0")))
    with measured_writes(lambda df: rows_shuffled(df, "payload")) as payload_counts:
        receipts = outbox.deliver(TableTarget(spark, f"{out}/target"))
    assert sum(payload_counts) == receipts.count() == 50
    assert len(rows_shuffled(outbox.progress(), "payload_hash")) == 2


def test_receipts_record_per_message_send_time(outbox):
    def timeout_sender(message):
        time.sleep(0.05)
        raise TimeoutError("no answer")

    started_at = datetime.now(UTC).replace(tzinfo=None)
    receipts = outbox.deliver(ServiceTarget(timeout_sender, max_parallel=1))
    times = sorted(row.sent_at for row in receipts.collect())
    assert started_at <= times[0] <= started_at + timedelta(minutes=10)
    assert all(
        later - earlier >= timedelta(seconds=0.05) for earlier, later in pairwise(times)
    )
    assert (
        sum(
            row.failures
            for row in audits.summarize_failure_causes(outbox.receipts()).collect()
        )
        == 4
    )


def test_failed_staging_commits_nothing(spark, profiles, out):
    outbox = Outbox(spark, out)
    with pytest.raises(PySparkException):
        outbox.stage(profiles.where(assert_true(col("profile_key") != "gid9").isNull()))
    assert not outbox.is_staged()


def test_interrupt_before_receipt_write_resends_without_duplicate_keys(
    spark, outbox, out
):
    class InterruptingTarget(TableTarget):
        def send(self, messages):
            super().send(messages)
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        outbox.deliver(InterruptingTarget(spark, f"{out}/target"))
    target = TableTarget(spark, f"{out}/target")
    assert outbox.deliver(target).count() == len(index_by_key(target.read())) == 4


def test_service_target_sends_each_message_once_within_connection_limit(
    spark, out, tmp_path
):
    log_dir = str(tmp_path)

    class RecordingSender:
        def __enter__(self):
            self.log = open(f"{log_dir}/{uuid4().hex}.calls", "w")

        def __exit__(self, *_):
            self.log.close()

        def __call__(self, message):
            print(message.profile()["id"], file=self.log)

    outbox = Outbox(spark, out)
    outbox.stage(spark.range(300).withColumn("profile_key", concat(lit("uid"), "id")))
    receipts = outbox.deliver(ServiceTarget(RecordingSender(), max_parallel=2))
    assert receipts.count() == receipts.where("ok").count() == 300
    ids_per_connection = [
        path.read_text().split() for path in Path(log_dir).glob("*.calls")
    ]
    assert len(ids_per_connection) == 2
    assert sorted(map(int, ids_per_connection[0] + ids_per_connection[1])) == list(
        range(300)
    )


def test_interrupt_between_batches_preserves_progress(spark, out):
    outbox = Outbox(spark, out, instalment_size=75)
    service = ServiceTarget(accept_profiles, 2)
    outbox.stage(spark.range(300).withColumn("profile_key", concat(lit("uid"), "id")))
    with pytest.raises(KeyboardInterrupt):
        outbox.deliver(InterruptingSender(service))
    delivered_count = outbox.progress().first().delivered
    assert 100 < delivered_count < 200
    assert outbox.deliver(service).count() == 300 - delivered_count
    assert outbox.deliver(service).isEmpty()
    assert (
        len(index_by_key(outbox.receipts()))
        == len(index_by_key(outbox.receipts(), "receipt_id"))
        == 300
    )


def test_drain_resumes_from_stored_receipts(spark, outbox, out, monkeypatch):
    service = ServiceTarget(accept_eventually, 2)
    backoff_delays = []
    monkeypatch.setattr(
        "patronkit.delivery.outbox.time", SimpleNamespace(sleep=backoff_delays.append)
    )
    with pytest.raises(KeyboardInterrupt):
        outbox.drain(InterruptingSender(service), 4)
    Outbox(spark, out).drain(service, 4)
    assert backoff_delays == [0, 30, 60, 0, 30]

    attempt_counts = {"uid1": 1, "uid2": 2, "gid2": 2, "gid9": 4}
    expected = [
        (key, n) for key, count in attempt_counts.items() for n in range(1, count + 1)
    ]
    assert bag(outbox.receipts().select("profile_key", "attempt")) == bag(expected)
    dead_letters = index_by_key(Table(spark, f"{out}/dead_letters").read())
    assert [
        (key, json.loads(row.payload)["email"]) for key, row in dead_letters.items()
    ] == PROFILES[3:]


def test_second_replay_resends_only_failed_entries(spark, awkward_dir, out):
    first_run = index_by_key(jobs.outbox_replay(spark, awkward_dir, out))
    second_run = index_by_key(jobs.outbox_replay(spark, awkward_dir, out))
    expected_retries = {
        key: row.attempt + 1 for key, row in first_run.items() if not row.ok
    }
    assert (
        expected_retries
        and {key: row.attempt for key, row in second_run.items()} == expected_retries
    )


def test_stale_record_repair_skips_already_repaired_records(spark, medium_dir, out):
    repaired = index_by_key(
        jobs.stale_record_repair(spark, medium_dir, out).where("ok")
    )
    second_run = index_by_key(jobs.stale_record_repair(spark, medium_dir, out))
    assert repaired and not repaired.keys() & second_run.keys()


def test_compaction_preserves_pending_entries_and_is_idempotent(spark, awkward_dir):
    entries, receipts = read_tables(
        spark, awkward_dir, "outbox_entries", "delivery_receipts"
    )
    compacted = backlog.compact_backlog(entries, receipts)
    assert [df.columns for df in compacted.values()] == [
        entries.columns,
        receipts.columns,
    ]
    state_columns = ["entry_id", "last_attempt"]
    assert bag(
        backlog.get_pending_entries(*compacted.values()).select(state_columns)
    ) == bag(
        backlog.get_pending_entries(
            backlog.get_latest_entries(entries), receipts
        ).select(state_columns)
    )
    assert list(map(bag, backlog.compact_backlog(**compacted).values())) == list(
        map(bag, compacted.values())
    )
