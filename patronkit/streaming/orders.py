"""Streaming order aggregations: status totals and checkout sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    every,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from patronkit.functions.statuses import is_abandoned, status_label
from patronkit.functions.values import MONEY_TYPE, money_sum, time_bucket
from patronkit.operators.combining import union_by_name
from patronkit.profiles.identity import buyer_orders
from patronkit.sources.changes import get_latest_changes, is_delete
from patronkit.storage.keyed import ZONE_COLUMN, KeyedTable
from patronkit.storage.tables import Table
from patronkit.storage.workspace import materialize
from patronkit.streaming.flow import MicroBatchPipeline

_TOTALS_SCHEMA = f"bucket string, num_orders bigint, amount {MONEY_TYPE}"


class StatusTotals(MicroBatchPipeline):
    """Maintain order counts and amounts per status from an initial snapshot and a CDC stream.

    Each change retracts the order's previous state. A deleted order is kept as a tombstone with a
    null state, so that an older, late-arriving change cannot restore it.
    """

    def __init__(self, folder: str, changes: DataFrame, orders: DataFrame):
        super().__init__(folder, changes)
        self.orders = KeyedTable(
            self.spark, f"{folder}/orders", "id", zone=shiftright("id", 10)
        )
        self.totals = Table(self.spark, f"{folder}/totals")
        self._exported = orders

    def seed(self) -> None:
        orders = self._exported.select(
            "id",
            lit(None).cast("long").alias("change_id"),
            _order_state().alias("state"),
        )
        null_state = lit(None).cast(orders.schema["state"].dataType)
        self._store(orders.withColumn("replaced", null_state), 0)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        latest_changes = get_latest_changes(batch_df).select(
            "id", "change_id", when(~is_delete(), _order_state()).alias("state")
        )
        merged_orders = (
            self.orders.with_stored(latest_changes, "id", version)
            .groupBy("id")
            .agg(
                F.max(struct("change_id", "state")).alias("latest"),
                F.max(when(F.col("stored"), F.col("state"))).alias("replaced"),
            )
        )
        self._store(merged_orders.select("id", "latest.*", "replaced"), version)

    def _store(self, orders: DataFrame, version: int) -> None:
        """Upsert the orders, then add their new states to the totals and retract the old ones."""
        upserted = self.orders.upsert(orders, version)
        if self.totals.find(version):
            return
        delta_cols = [
            struct(
                F.col(state_col)["bucket"].alias("bucket"),
                lit(sign).alias("num_orders"),
                (F.col(state_col)["payment"] * sign).alias("amount"),
            )
            for state_col, sign in (("state", 1), ("replaced", -1))
        ]
        deltas = upserted.select(inline(array(*delta_cols))).where(
            F.col("bucket").isNotNull()
        )
        self.totals.publish(
            union_by_name([deltas, self.result()] if version else [deltas])
            .groupBy("bucket")
            .agg(
                F.sum("num_orders").alias("num_orders"),
                money_sum("amount").alias("amount"),
            )
            .where(F.col("num_orders") > 0)
        )

    def result(self) -> DataFrame:
        return self.totals.read(_TOTALS_SCHEMA)


def _order_state() -> Column:
    return struct(status_label().alias("bucket"), "payment")


class CheckoutSessions(MicroBatchPipeline):
    """Sessionize each buyer's orders, starting a new session when inactivity exceeds `gap`.

    Spark's session windows emit only after the watermark passes and shuffle all of a buyer's orders
    to one task. Instead, orders are pre-aggregated by buyer and time bucket of width `gap`, within
    which they always share a session. Buckets are merged only with adjacent stored sessions, so a
    buyer's task receives at most four rows per bucket in which the batch has orders.
    """

    def __init__(
        self,
        folder: str,
        orders: DataFrame,
        aliases: DataFrame,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(folder, orders.where(F.col("created_at").isNotNull()))
        # A session's end time never decreases, so pruning earlier zones cannot skip a newer version.
        self.sessions = KeyedTable(
            self.spark,
            f"{folder}/sessions",
            ["profile_key", "first_order_at"],
            zone=time_bucket("last_order_at", gap),
        )
        self._aliases = aliases
        self._gap = gap

    def apply(self, batch_df: DataFrame, version: int) -> None:
        buckets = (
            buyer_orders(batch_df, self._aliases)
            .groupBy("profile_key", time_bucket("created_at", self._gap).alias("slot"))
            .agg(
                F.min("created_at").alias("first_order_at"),
                F.max("created_at").alias("last_order_at"),
                count("*").alias("num_orders"),
                count_if(is_abandoned()).alias("abandoned"),
            )
        )
        intervals = buckets.withColumn("stored", lit(False))
        if self.sessions.exists(version):
            intervals = materialize(intervals)
            intervals = union_by_name(
                [
                    intervals,
                    self._next_to(intervals, version).withColumn("stored", lit(True)),
                ]
            )
        self.sessions.upsert(
            self._merge(intervals.drop("slot")), version, delete_if="absorbed"
        )

    def _next_to(self, buckets: DataFrame, version: int) -> DataFrame:
        """Return stored sessions that overlap a buyer's time `buckets` or the adjacent buckets."""
        min_zone = buckets.agg(F.min("slot") - 1).first()[0]
        buyers = buckets.select("profile_key").distinct()
        candidates = self.sessions.lookup(
            buyers, version, zones=F.col(ZONE_COLUMN) >= lit(min_zone)
        )
        first_bucket, last_bucket = (
            time_bucket(col, self._gap) for col in ("first_order_at", "last_order_at")
        )
        return (
            candidates.withColumn(
                "slot", explode(sequence(first_bucket - 1, last_bucket + 1))
            )
            .join(buckets, ["profile_key", "slot"], "left_semi")
            .drop("slot")
            .distinct()
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals into new or updated sessions, flagging superseded ones as `absorbed`."""
        buyer_window = Window.partitionBy("profile_key").orderBy(
            "first_order_at", "stored"
        )
        max_prev_end = F.max("last_order_at").over(
            buyer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = coalesce(
            F.col("first_order_at") > max_prev_end + lit(self._gap), lit(True)
        )
        session_start = F.max(when(F.col("opens"), F.col("first_order_at"))).over(
            buyer_window
        )
        session_window = Window.partitionBy("profile_key", "start")
        session_cols = {
            "last_order_at": F.max("last_order_at").over(session_window),
            "num_orders": F.sum("num_orders").over(session_window),
            "abandoned": F.sum("abandoned").over(session_window),
            "unchanged": every("stored").over(session_window),
            "absorbed": F.col("stored") & (F.col("first_order_at") != F.col("start")),
        }
        return (
            intervals.withColumn("opens", is_session_start)
            .withColumn("start", session_start)
            .withColumns(session_cols)
            .where(~F.col("unchanged") & (F.col("opens") | F.col("absorbed")))
            .drop("stored", "opens", "start", "unchanged")
        )

    def result(self) -> DataFrame:
        return self.sessions.read()
