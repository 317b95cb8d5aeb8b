"""Streaming monitors for delivery failures and acknowledgements."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    sequence,
    window,
)

from patronkit.delivery.backlog import PAYLOAD_KEY, is_failure
from patronkit.functions.values import as_utc_instant, as_utc_timestamp_ntz, time_bucket
from patronkit.operators.combining import union_by_name
from patronkit.operators.sequences import forward_asof_join
from patronkit.storage.keyed import KeyedTable
from patronkit.storage.workspace import materialize
from patronkit.streaming.flow import MicroBatchPipeline


class FailureRateMonitor(MicroBatchPipeline):
    """Counts sends and failures per sliding window, setting `alarm` if more than half failed.

    The state store retains every receipt, so duplicates are dropped however late they arrive.
    `build_session` therefore keeps the state in RocksDB instead of on the heap.
    """

    output_mode = "update"

    def __init__(
        self,
        folder: str,
        receipts: DataFrame,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        utc_receipts = receipts.withColumn("sent_at", as_utc_instant("sent_at"))
        # Unlike dropDuplicates, an aggregation deduplicates before the shuffle. current_timestamp
        # is constant within a micro-batch, so a receipt is new if its min and max seen_at match.
        new_receipts = (
            utc_receipts.withColumn("seen_at", current_timestamp())
            .groupBy("receipt_id", "sent_at", "ok")
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
            .where("is_new")
        )
        super().__init__(folder, new_receipts)
        self.windows = KeyedTable(self.spark, f"{folder}/windows", "window_start")
        self._window = window("sent_at", length, slide)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        # Evaluate the batch even if its version is already committed, or the state won't advance.
        batch_counts = materialize(
            batch_df.groupBy(
                as_utc_timestamp_ntz(self._window["start"]).alias("window_start")
            ).agg(count("*").alias("sends"), count_if(is_failure()).alias("failures"))
        )
        totals = (
            self.windows.with_stored(batch_counts, "window_start", version)
            .groupBy("window_start")
            .agg(F.sum("sends").alias("sends"), F.sum("failures").alias("failures"))
            .withColumn("failure_rate", col("failures") / col("sends"))
            .withColumn("alarm", 2 * col("failures") > col("sends"))
        )
        self.windows.upsert(totals, version)

    def result(self) -> DataFrame:
        return self.windows.read()


class AcknowledgementTracker(MicroBatchPipeline):
    """Tracks each staged entry's first acknowledgement; `overdue` if none is within `deadline`.

    Entries and acknowledgements are stored by time bucket, so either can arrive first and still be
    matched in the same or an adjacent bucket. Matching uses an as-of join, because a range join
    would pair every entry of a frequently restaged payload with every receipt.
    """

    def __init__(
        self,
        folder: str,
        entries: DataFrame,
        receipts: DataFrame,
        deadline: timedelta = timedelta(hours=1),
    ):
        staged_entries = entries.select(
            *PAYLOAD_KEY, col("staged_at").alias("at"), "entry_id"
        )
        acks = receipts.where("ok").select(*PAYLOAD_KEY, col("sent_at").alias("at"))
        events = union_by_name([staged_entries, acks]).withColumn(
            "slot", time_bucket("at", deadline)
        )
        super().__init__(folder, events)
        self.events = KeyedTable(
            self.spark, f"{folder}/events", events.columns, zone=col("slot")
        )
        # A batch may see only some of an entry's receipts, so keep the earliest ack across batches.
        self.outcomes = KeyedTable(
            self.spark, f"{folder}/outcomes", "entry_id", [asc_nulls_last("acked_at")]
        )
        self._deadline = deadline

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_events = self.events.upsert(batch_df.distinct(), version)
        nearby_buckets = explode(sequence(col("slot") - 1, col("slot") + 1)).alias(
            "slot"
        )
        keys_df = batch_events.select(*PAYLOAD_KEY, nearby_buckets).distinct()
        candidates = materialize(self.events.lookup(keys_df, version + 1))
        is_entry = col("entry_id").isNotNull()
        matched = forward_asof_join(
            candidates.where(is_entry),
            candidates.where(~is_entry).select(
                *PAYLOAD_KEY, col("at").alias("acked_at")
            ),
            PAYLOAD_KEY,
            probe_time="at",
            candidate_time="acked_at",
            within=self._deadline,
            inclusive=True,
            spread_by="entry_id",
        )
        outcomes = matched.select("entry_id", "profile_key", "acked_at")
        self.outcomes.upsert(
            outcomes.withColumn("overdue", col("acked_at").isNull()), version
        )

    def result(self) -> DataFrame:
        return self.outcomes.read()
