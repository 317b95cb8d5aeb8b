"""Streaming pipelines that update profiles and metrics from customers, orders and feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    every,
    explode,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)

from patronkit.delivery.backlog import is_failure
from patronkit.delivery.targets import Target
from patronkit.functions.json_values import to_lossless_json
from patronkit.functions.keys import (
    account_key,
    guest_key,
    is_account_key,
    is_from_guest,
    profile_key,
)
from patronkit.functions.values import alias_columns, or_zero
from patronkit.operators.combining import union_by_name
from patronkit.operators.ranking import first_per_key, latest_per_key
from patronkit.profiles.customers import (
    contact_fields,
    get_latest_customers,
    with_profile_key,
)
from patronkit.profiles.identity import buyer_orders
from patronkit.profiles.metrics import status_counter_names, aggregate_order_metrics
from patronkit.sources.feed import invalid_lines, parse_lines, valid_profiles
from patronkit.storage.keyed import KeyedTable
from patronkit.storage.tables import AppendLog
from patronkit.streaming.flow import MicroBatchPipeline

_SEND_RESULT_COLUMNS = ("ok", "error", "sent_at")


class CustomerUpserts(MicroBatchPipeline):
    """Upsert base profiles from customer rows that may arrive out of order.

    The table deduplicates by highest `seq`, so a batch is written without reading existing rows.
    """

    def __init__(self, folder: str, customers: DataFrame):
        super().__init__(folder, customers)
        self.profiles = KeyedTable(
            self.spark, f"{folder}/profiles", "profile_key", [desc("seq")]
        )
        self.rejects = AppendLog(self.spark, f"{folder}/rejects")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        null_key_rows = with_profile_key(batch_df).where(col("profile_key").isNull())
        self.rejects.append(null_key_rows.drop("profile_key"), version)
        fields = contact_fields()
        profiles = get_latest_customers(batch_df).select(
            "profile_key",
            "seq",
            *(fields[name].alias(name) for name in ("name", "email", "phone")),
            is_from_guest().alias("is_from_guest"),
        )
        self.profiles.upsert(profiles, version)

    def result(self) -> DataFrame:
        return self.profiles.read()


class BuyerMetrics(MicroBatchPipeline):
    """Incrementally update each buyer's order count, payment total and status counters."""

    def __init__(
        self, folder: str, orders: DataFrame, aliases: DataFrame, promoters: DataFrame
    ):
        super().__init__(folder, orders)
        self.metrics = KeyedTable(self.spark, f"{folder}/metrics", "profile_key")
        self._aliases = aliases
        self._promoters = promoters

    def apply(self, batch_df: DataFrame, version: int) -> None:
        all_totals_non_null = every(col("total_payment").isNotNull())
        agg_exprs = {
            "num_orders": F.sum("num_orders"),
            "total_payment": when(all_totals_non_null, F.sum("total_payment")),
            **{name: F.sum(name) for name in status_counter_names()},
        }
        batch_metrics = aggregate_order_metrics(
            buyer_orders(batch_df, self._aliases), self._promoters
        )
        partial_metrics = self.metrics.with_stored(
            batch_metrics.select("profile_key", *agg_exprs), "profile_key", version
        )
        self.metrics.upsert(
            partial_metrics.groupBy("profile_key").agg(*alias_columns(agg_exprs)),
            version,
        )

    def result(self) -> DataFrame:
        return self.metrics.read()


class GuestReattribution(MicroBatchPipeline):
    """Maintain order counts per buyer, reattributing them when an account later claims a guest ID.

    Orders are aggregated by `checkout` key (account or guest) and stored with that key's latest
    claim. A new claim reassigns this single row to another buyer, regardless of its order count.
    """

    def __init__(self, folder: str, orders: DataFrame, customers: DataFrame):
        order_events = orders.select(
            profile_key("customer_id", "guest_id").alias("checkout"),
            lit(1).alias("num_orders"),
            col("created_at").alias("last_order_at"),
        )
        claims = customers.select(
            guest_key("guest_id").alias("checkout"),
            struct("seq", account_key("id").alias("owner")).alias("claim"),
        ).where(col("claim.owner").isNotNull())
        super().__init__(
            folder,
            union_by_name([order_events, claims]).where(col("checkout").isNotNull()),
        )
        # Store the totals twice to support lookups both by checkout key and by buyer.
        self.checkouts = KeyedTable(self.spark, f"{folder}/checkouts", "checkout")
        self.holdings = KeyedTable(
            self.spark, f"{folder}/holdings", ["profile_key", "checkout"]
        )
        self.buyers = KeyedTable(self.spark, f"{folder}/buyers", "profile_key")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        attribution_changes = self._moves(batch_df, version)
        upserted = self.holdings.upsert(
            attribution_changes, version, delete_if="moved_away"
        )
        affected_keys = upserted.select("profile_key").distinct()
        guest_order_count = when(~is_account_key("checkout"), col("num_orders"))
        totals = (
            union_by_name(
                [affected_keys, self.holdings.lookup(affected_keys, version + 1)]
            )
            .groupBy("profile_key")
            .agg(
                or_zero(F.sum("num_orders")).alias("num_orders"),
                or_zero(F.sum(guest_order_count)).alias("guest_orders"),
                F.max("last_order_at").alias("last_order_at"),
            )
            .withColumn("empty", col("num_orders") == 0)
        )
        self.buyers.upsert(totals, version, delete_if="empty")

    def _moves(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Upsert the affected checkouts and return a row for each one's current buyer.

        A reassigned checkout also gets a row for its previous buyer, flagged as `moved_away`.
        """
        agg_exprs = [
            F.sum("num_orders").alias("num_orders"),
            F.max("last_order_at").alias("last_order_at"),
            F.max("claim").alias("claim"),
        ]
        owner = coalesce("claim.owner", "checkout")
        affected_owners = array_distinct(array(owner, coalesce("former", owner)))
        merged_checkouts = (
            self.checkouts.with_stored(
                batch_df.groupBy("checkout").agg(*agg_exprs), "checkout", version
            )
            .groupBy("checkout")
            .agg(F.max(when(col("stored"), owner)).alias("former"), *agg_exprs)
        )
        return (
            self.checkouts.upsert(merged_checkouts, version)
            .withColumn("profile_key", explode(affected_owners))
            .withColumn("moved_away", col("profile_key") != owner)
            .drop("former")
        )

    def result(self) -> DataFrame:
        return self.buyers.read()


class FeedDelivery(MicroBatchPipeline):
    """Send prebuilt profiles to `target` and upsert the accepted ones into `records`.

    Lines older than the stored record are skipped. A failed line is retried in each subsequent
    batch until it is accepted or superseded by a newer line.
    """

    def __init__(
        self, folder: str, feed: DataFrame, initial_records: DataFrame, target: Target
    ):
        super().__init__(folder, feed.select("line_id", "body"))
        self.records = KeyedTable(self.spark, f"{folder}/records", "profile_key")
        self.quarantine = AppendLog(self.spark, f"{folder}/quarantine")
        self.receipts = AppendLog(self.spark, f"{folder}/receipts")
        self._sends = AppendLog(self.spark, f"{folder}/sends")
        self._initial = initial_records
        self._target = target

    def seed(self) -> None:
        self.records.upsert(
            self._initial.withColumn("line_id", lit(None).cast("long")), 0
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        parsed_lines = parse_lines(batch_df)
        self.quarantine.append(invalid_lines(parsed_lines), version)
        if not self._sends.find(version):
            self._sends.append(
                self._target.send(self._due(parsed_lines, version)), version
            )
        send_results = self._sent_in(version)
        receipts = send_results.select(
            xxhash64("line_id", "attempt").alias("receipt_id"),
            "profile_key",
            sha2("payload", 256).alias("payload_hash"),
            "attempt",
            *_SEND_RESULT_COLUMNS,
            "line_id",
        )
        self.receipts.append(receipts, version)
        self.records.upsert(
            send_results.where("ok").drop("payload", "attempt", *_SEND_RESULT_COLUMNS),
            version,
        )

    def _due(self, parsed_lines: DataFrame, version: int) -> DataFrame:
        """Build a message from the latest new or failed line per key, skipping stale lines."""
        lines = valid_profiles(parsed_lines).withColumn("attempt", lit(0))
        if self._sends.find(version - 1):
            failed_lines = self._sent_in(version - 1).where(is_failure())
            lines = lines.unionByName(failed_lines.select(*lines.columns))
        latest_lines = latest_per_key(lines, "profile_key", ["line_id", "attempt"])
        candidates = self.records.with_stored(latest_lines, "profile_key", version)
        latest_records = first_per_key(
            candidates, "profile_key", [desc("line_id"), desc("stored")]
        )
        payload = to_lossless_json(
            struct("user_id", "name", "email", "phone", "custom_attributes")
        )
        return (
            latest_records.where(~col("stored"))
            .withColumns({"payload": payload, "attempt": col("attempt") + 1})
            .drop("stored")
        )

    def _sent_in(self, version: int) -> DataFrame:
        return self._sends.read_folders([self._sends.find(version)])

    def result(self) -> DataFrame:
        return self.records.read()
