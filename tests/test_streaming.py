"""Tests for streaming failure recovery and late or out-of-order data."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from patronkit.catalog import JOBS
from patronkit.delivery.audits import summarize_failure_causes
from patronkit.delivery.senders import accept_eventually
from patronkit.delivery.targets import ServiceTarget
from patronkit.equivalent_sql import get_equivalent_sql
from patronkit.sources.schemas import SCHEMAS
from patronkit.sources.shop import read_table
from patronkit.storage.keyed import KeyedTable
from patronkit.storage.tables import AppendLog
from patronkit.storage.workspace import get_checkpoint_root
from patronkit.streaming import jobs
from patronkit.streaming.deliveries import AcknowledgementTracker, FailureRateMonitor
from patronkit.streaming.flow import read_parquet_stream
from patronkit.streaming.orders import CheckoutSessions, StatusTotals
from patronkit.streaming.profiles import FeedDelivery, GuestReattribution
from tests.support import (
    assert_matches_sql,
    bag,
    index_by_key,
    capture_scans,
    run_reference_sql,
)


def timestamp_at(minutes: int) -> datetime:
    return datetime(2024, 5, 1) + timedelta(minutes=minutes)


def order(order_id, account=None, guest=None, minutes=0, status="paid"):
    return (
        order_id,
        account,
        guest,
        status,
        None,
        None,
        Decimal(10),
        timestamp_at(minutes),
    )


class FileStreamSource:
    """A directory-backed streaming source that tests can append rows to."""

    def __init__(self, spark, root, table: str):
        (root / table).mkdir()
        self._spark = spark
        self._path = str(root / table)
        self._schema = SCHEMAS[table]
        self.stream = read_parquet_stream(spark, self._path, table, files_per_batch=100)

    def add(self, *rows: tuple) -> None:
        batch_df = self._spark.createDataFrame(list(rows), self._schema)
        batch_df.write.mode("append").parquet(self._path)


@pytest.fixture
def interrupt(spark, awkward_dir, out, monkeypatch):
    """Return a runner that fails a job after the first upsert of its second micro-batch."""

    def run_until_failure(job) -> None:
        original_upsert = KeyedTable.upsert

        def upsert_then_fail(table, rows, version=None, **options):
            result = original_upsert(table, rows, version, **options)
            if version == 2:
                raise RuntimeError("power cut")
            return result

        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(spark, awkward_dir, out)

    return run_until_failure


@pytest.mark.parametrize(
    "job", [job for job in JOBS.values() if job.__module__ == jobs.__name__]
)
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, out, interrupt, job
):
    interrupt(job)
    assert_matches_sql(
        job(spark, awkward_dir, out), get_equivalent_sql(job), awkward_dir
    )


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path, out):
    customers = read_table(spark, awkward_dir, "shop_customers")
    customers.repartition(7).write.parquet(str(tmp_path / "shop_customers.parquet"))
    job = jobs.stream_customer_upsert
    assert_matches_sql(
        job(spark, str(tmp_path), out), get_equivalent_sql(job), awkward_dir
    )
    assert list(AppendLog(spark, f"{out}/customer_upserts/rejects").complete()) == [
        1,
        2,
        3,
    ]
    assert not list(tmp_path.rglob("replayed"))


def test_customers_without_keys_are_rejected_once(spark, awkward_dir, out, interrupt):
    interrupt(jobs.stream_customer_upsert)
    jobs.stream_customer_upsert(spark, awkward_dir, out)
    expected = run_reference_sql(awkward_dir, "streaming", "keyless_customers")
    assert bag(
        AppendLog(spark, f"{out}/customer_upserts/rejects").read().select("seq")
    ) == bag(expected)


def test_feed_lines_are_quarantined_or_acknowledged_once(
    spark, awkward_dir, out, interrupt
):
    interrupt(jobs.stream_feed_delivery)
    delivered_df = jobs.stream_feed_delivery(spark, awkward_dir, out).dropna(
        subset="line_id"
    )
    invalid_lines = run_reference_sql(awkward_dir, "sources", "invalid_feed_lines")
    quarantine = AppendLog(spark, f"{out}/feed_delivery/quarantine").read()
    assert bag(quarantine.select("line_id", "body")) == bag(invalid_lines)
    receipts = AppendLog(spark, f"{out}/feed_delivery/receipts").read()
    assert (
        index_by_key(delivered_df, "line_id").keys()
        <= index_by_key(receipts, "line_id").keys()
    )


def test_rejected_feed_line_is_retried_in_next_batch(spark, empty_dir, tmp_path, out):
    feed = FileStreamSource(spark, tmp_path, "profile_feed")
    crm_users = read_table(spark, empty_dir, "crm_users")
    flow = FeedDelivery(
        out, feed.stream, crm_users, ServiceTarget(accept_eventually, 2)
    )
    feed.add(
        (1, timestamp_at(0), '{"user_id":"1"}'), (2, timestamp_at(0), '{"user_id":"2"}')
    )
    assert index_by_key(flow.catch_up()).keys() == {"uid1"}
    feed.add((3, timestamp_at(1), '{"user_id":"10"}'))
    assert index_by_key(flow.catch_up()).keys() == {"uid1", "uid2", "uid10"}
    causes = summarize_failure_causes(flow.receipts.read()).select("cause", "failures")
    assert bag(causes) == bag([("rejected: rehearsed rate limit", 1)])


def test_guest_orders_are_reattributed_to_latest_linked_account(spark, tmp_path, out):
    orders, customers = (
        FileStreamSource(spark, tmp_path, name)
        for name in ("shop_orders", "shop_customers")
    )

    def link_guest_and_count_orders(
        seq: int, account: int, guest: int
    ) -> dict[str, int]:
        customers.add((seq, account, guest, *[None] * 8))
        buyers = GuestReattribution(out, orders.stream, customers.stream).catch_up()
        return {key: row.num_orders for key, row in index_by_key(buyers).items()}

    orders.add(order(1, guest=7), order(2, guest=7), order(3, account=1))
    assert link_guest_and_count_orders(1, 4, 99) == {"gid7": 2, "uid1": 1}
    assert link_guest_and_count_orders(5, 1, 7) == {"uid1": 3}
    assert link_guest_and_count_orders(9, 2, 7) == {"uid1": 1, "uid2": 2}
    assert link_guest_and_count_orders(6, 3, 7) == {"uid1": 1, "uid2": 2}


def test_late_order_merges_two_sessions(spark, tmp_path, out):
    orders = FileStreamSource(spark, tmp_path, "shop_orders")
    empty_aliases = spark.createDataFrame([], "guest_id long, profile_key string")
    flow = CheckoutSessions(out, orders.stream, empty_aliases)
    orders.add(order(1, 1, minutes=0), order(2, 1, minutes=60), order(3, 1, minutes=91))
    assert flow.catch_up().count() == 3
    orders.add(order(4, 1, minutes=30))
    expected = [
        ("uid1", timestamp_at(0), timestamp_at(60), 3, 0),
        ("uid1", timestamp_at(91), timestamp_at(91), 1, 0),
    ]
    assert bag(flow.catch_up()) == bag(expected)


def test_late_update_does_not_restore_deleted_order(spark, tmp_path, out):
    changes = FileStreamSource(spark, tmp_path, "order_changes")
    initial_orders = spark.createDataFrame([order(1), order(2)], SCHEMAS["shop_orders"])
    flow = StatusTotals(out, changes.stream, initial_orders)
    changes.add((9, "delete", timestamp_at(0), 1, *[None] * 7))
    assert bag(flow.catch_up()) == bag([("paid", 1, 10)])
    changes.add(
        (3, "update", timestamp_at(1), *order(1)),
        (4, "update", timestamp_at(1), *order(2, status="closed")),
    )
    assert bag(flow.catch_up()) == bag([("closed", 1, 10)])


def test_single_key_batch_scans_small_fraction_of_large_state(
    spark, as_on_large_tables, tmp_path, out
):
    changes = FileStreamSource(spark, tmp_path, "order_changes")
    payment = lit(10).cast("decimal(18,2)")
    columns = {"status": lit("paid"), "deleted_at": lit(None), "payment": payment}
    flow = StatusTotals(
        out, changes.stream, spark.range(0, 300_000, 1, 2).withColumns(columns)
    )
    flow.seed()
    changes.add((1, "update", timestamp_at(0), *order(123_456, status="closed")))
    with capture_scans("/orders/changes/v0000000000") as scans:
        totals = flow.catch_up()
    assert bag(totals) == bag([("paid", 299_999, 2_999_990), ("closed", 1, 10)])
    assert 0 < sum(scans) < 10_000


def test_very_late_receipts_are_counted_once(spark, tmp_path, out):
    receipts = FileStreamSource(spark, tmp_path, "delivery_receipts")
    flow = FailureRateMonitor(out, receipts.stream)
    first_receipt, late_receipt = (
        (n, "uid1", "h", 1, False, None, timestamp_at(0)) for n in (1, 2)
    )
    receipts.add(first_receipt, (3, "uid1", "h", 2, True, None, timestamp_at(10_000)))
    flow.catch_up()
    receipts.add(first_receipt, late_receipt)
    assert index_by_key(flow.catch_up(), "window_start")[timestamp_at(0)].sends == 2


def test_receipt_matches_outbox_entry_regardless_of_arrival_order(spark, tmp_path, out):
    entries, receipts = (
        FileStreamSource(spark, tmp_path, n)
        for n in ("outbox_entries", "delivery_receipts")
    )
    flow = AcknowledgementTracker(out, entries.stream, receipts.stream)
    initial_checkpoints = set(Path(get_checkpoint_root(spark)).glob("patronkit/step-*"))
    receipts.add((1, "uid1", "h", 1, True, None, timestamp_at(70)))
    entries.add((2, "uid2", "{}", "h", timestamp_at(10)))
    assert bag(flow.catch_up()) == bag([(2, "uid2", None, True)])
    receipts.add((2, "uid2", "h", 1, True, None, timestamp_at(10)))
    entries.add((1, "uid1", "{}", "h", timestamp_at(10)))
    assert bag(flow.catch_up()) == bag(
        [(1, "uid1", timestamp_at(70), False), (2, "uid2", timestamp_at(10), False)]
    )
    assert (
        set(Path(get_checkpoint_root(spark)).glob("patronkit/step-*"))
        == initial_checkpoints
    )
