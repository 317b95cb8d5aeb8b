"""An outbox for deliveries that can be interrupted at any point and resumed.

All state is stored in the staged entries and an append-only receipt log. Pending entries are
always derived from those two, so there is no status flag that could become stale.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from patronkit.delivery import backlog
from patronkit.delivery.audits import find_stale_records
from patronkit.delivery.targets import Target
from patronkit.operators.joins import prefilter_for_join, anti_join_wide_rows
from patronkit.sources.schemas import SCHEMAS
from patronkit.storage.keyed import KeyedTable
from patronkit.storage.tables import AppendLog, Table
from patronkit.storage.workspace import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    temporary_steps,
)

BATCH_SIZE = 5_000_000
INITIAL_RETRY_DELAY = timedelta(seconds=30)


class Outbox:
    """An outbox stored in a single folder.

    Entries are sent in batches of about `instalment_size`. Each batch persists its receipts
    before the next begins, so at most one batch is resent after an interruption.
    """

    def __init__(
        self, spark: SparkSession, folder: str, instalment_size: int = BATCH_SIZE
    ):
        self._instalment_size = instalment_size
        self._entries = Table(
            spark, f"{folder}/entries", options=COMPACT_PARQUET_OPTIONS
        )
        self._receipts = AppendLog(
            spark, f"{folder}/receipts", SCHEMAS["delivery_receipts"]
        )
        self._dead_letters = Table(spark, f"{folder}/dead_letters")

    def is_staged(self) -> bool:
        """Return whether entries were fully staged; a partial write does not count."""
        return self._entries.exists()

    def entries(self) -> DataFrame:
        """Return the staged entries, one per key."""
        entries = self._entries.read(SCHEMAS["outbox_entries"])
        restaged = self._restaged()
        if not restaged.exists():
            return entries
        updates = restaged.scan()
        return anti_join_wide_rows(entries, updates, "profile_key").unionByName(updates)

    def receipts(self) -> DataFrame:
        """Return the receipts stored so far."""
        return self._receipts.read()

    def pending(self) -> DataFrame:
        """Return the latest entries that are unacknowledged at the time of the call."""
        return backlog.get_pending_entries(self.entries(), self.receipts())

    def progress(self) -> DataFrame:
        """Return a one-row summary of delivery progress at the time of the call."""
        return backlog.progress(self.entries(), self.receipts())

    def stage(self, profiles: DataFrame) -> DataFrame:
        """Upsert profiles, unique by `profile_key`, into the outbox and return all entries."""
        payloads = backlog.serialize_profiles(profiles)
        if not self.is_staged():
            return self._entries.publish(backlog.build_initial_entries(payloads))
        with temporary_steps(profiles.sparkSession):
            payloads = materialize(payloads, **COMPACT_PARQUET_OPTIONS)
            self._restaged().upsert(
                backlog.build_changed_entries(self._all_entries(), payloads)
            )
        # Unlike `entries`, this is fully lazy and costs nothing unless it is evaluated.
        return backlog.get_latest_entries(self._all_entries())

    def adopt(self, entries: DataFrame, receipts: DataFrame | None = None) -> Outbox:
        """Initialize from a copy of an external backlog, unless this outbox is already staged."""
        if not self.is_staged():
            if receipts is not None:
                self._receipts.append(receipts, 0)
            self._entries.publish(backlog.get_latest_entries(entries))
        return self

    def withdraw_pending(self) -> None:
        """Remove the pending entries, so that no later delivery sends them."""
        states = backlog.get_entry_states(self.entries(), self.receipts())
        self._entries.publish(
            states.where("acknowledged").select(*backlog.ENTRY_COLUMNS)
        )

    def deliver(self, target: Target) -> DataFrame:
        """Send every pending entry once and return the new receipts."""
        if not self._receipts.exists():
            return self._send(self.entries().withColumn("last_attempt", lit(0)), target)
        with temporary_steps(self._entries.spark):
            # Compute the pending keys once, without payloads, so only pending payloads are shuffled.
            pending = backlog.with_entry_key(self.pending()).select(
                "entry_key", "last_attempt"
            )
            pending = materialize(pending)
            entries = prefilter_for_join(
                backlog.with_entry_key(self._all_entries()), pending, "entry_key"
            )
            return self._send(
                entries.join(pending, "entry_key"), target, pending.count()
            )

    def sync(self, target: Target) -> DataFrame:
        """Send each entry that is out of sync with the target once and return the new receipts.

        Unlike `deliver`, this also sends profiles that reverted to a previously accepted payload.
        """
        if not self._receipts.exists():
            return self.deliver(target)
        with temporary_steps(self._entries.spark):
            out_of_sync = backlog.get_out_of_sync_entries(
                self._all_entries(), self.receipts()
            )
            return self._send(out_of_sync, target)

    def resend(self, keys: DataFrame, target: Target) -> DataFrame:
        """Send the entry of each `profile_key` in `keys` once, even if it is acknowledged."""
        entries = self.entries().join(keys, "profile_key", "left_semi")
        return self._send(backlog.get_entry_states(entries, self.receipts()), target)

    def drain(
        self,
        target: Target,
        max_attempts: int,
        initial_delay: timedelta = INITIAL_RETRY_DELAY,
    ) -> DataFrame:
        """Retry until every entry is delivered or reaches `max_attempts`; return the dead letters.

        Retries back off exponentially from `initial_delay`, so one outage does not exhaust all
        attempts. Each pass persists its receipts before the next begins, so they survive a restart.
        Only the first pass scans the whole outbox; later passes retry the previous pass's failures.
        """
        can_retry = col("last_attempt") < max_attempts
        pending = initial_pending = materialize(self.pending().where(can_retry))
        delay = timedelta(0)
        while not pending.isEmpty():
            time.sleep(delay.total_seconds())
            delay = max(2 * delay, initial_delay)
            failures = self._send(pending, target).where(backlog.is_failure())
            failed_attempts = failures.select(
                "profile_key", col("attempt").alias("last_attempt")
            )
            pending = initial_pending.drop("last_attempt").join(
                failed_attempts.where(can_retry), "profile_key"
            )
        return self._dead_letters.publish(self.pending())

    def repair(self, target: Target) -> DataFrame:
        """Resend acknowledged entries that a late-arriving older payload overwrote in the target."""
        stale = find_stale_records(self.entries(), self.receipts())
        return self.resend(materialize(stale.where("overwritten")), target)

    def _all_entries(self) -> DataFrame:
        """Read all stored entries, including superseded ones, in a single scan."""
        entries = self._entries.read(SCHEMAS["outbox_entries"])
        restaged = self._restaged()
        return (
            entries.unionByName(restaged.unfolded()) if restaged.exists() else entries
        )

    def _restaged(self) -> KeyedTable:
        """Return the table of entries staged since the last full write of the outbox."""
        path = f"{self._entries.path}/restaged-before-{self._entries.next_number()}"
        return KeyedTable(
            self._entries.spark, path, "profile_key", options=COMPACT_PARQUET_OPTIONS
        )

    def _send(
        self, entries: DataFrame, target: Target, row_count: int | None = None
    ) -> DataFrame:
        attempt = (col("last_attempt") + 1).alias("attempt")
        entries = entries.select(*backlog.PAYLOAD_KEY, "payload", attempt)
        first_batch_id = self._receipts.next_number()
        previous_receipts = self.receipts() if first_batch_id else None
        for batch in self._instalments(
            entries, entries.count() if row_count is None else row_count
        ):
            receipts = target.send(batch).select(
                backlog.generate_unique_id(previous_receipts, "receipt_id").alias(
                    "receipt_id"
                ),
                *backlog.PAYLOAD_KEY,
                "attempt",
                "ok",
                "error",
                "sent_at",
            )
            previous_receipts = self._receipts.append(
                receipts, **COMPACT_PARQUET_OPTIONS
            )
        return self._receipts.read_folders(
            list(self._receipts.complete(first_batch_id).values())
        )

    def _instalments(self, messages: DataFrame, row_count: int) -> Iterator[DataFrame]:
        """Hash-partition all `row_count` messages by key into independently readable batches."""
        num_batches = ceil(row_count / self._instalment_size)
        if num_batches <= 1:
            yield from [messages] * num_batches
            return
        with_batch_id = messages.withColumn(
            "part", pmod(xxhash64("profile_key"), num_batches)
        )
        partitioned = materialize(
            with_batch_id.hint("rebalance", "part"), partition_by="part"
        )
        for batch_id in range(num_batches):
            batch = partitioned.where(col("part") == batch_id).drop("part")
            if not batch.isEmpty():
                yield batch
