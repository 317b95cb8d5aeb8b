"""Rollback of a partially completed migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from patronkit.delivery.outbox import Outbox
from patronkit.delivery.targets import Target
from patronkit.operators.combining import union_by_name
from patronkit.storage.tables import Table


class Rollback:
    """Rolls back the migration in `folder`, using its own `plan` table and `outbox`.

    Each message payload contains the `action` ('restore' or 'delete') and the `record` to restore.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.migration = Outbox(spark, f"{folder}/outbox")
        self.plan = Table(spark, f"{folder}/rollback/plan")
        self.outbox = Outbox(spark, f"{folder}/rollback/outbox")

    def run(self, snapshot: DataFrame, target: Target) -> DataFrame:
        """Restore the target to its pre-migration `snapshot` and return the receipts.

        The first run persists the plan. Later runs only resend messages that were not accepted.
        """
        if not self.plan.exists():
            entries = self.migration.entries()
            receipts = self.migration.receipts()
            self.plan.publish(build_rollback_plan(snapshot, entries, receipts))
        if not self.outbox.is_staged():
            self.migration.withdraw_pending()
            self.outbox.stage(
                self.plan.read().where(col("action") != "cancel").drop("confirmed")
            )
        return self.outbox.deliver(target)


def build_rollback_plan(
    snapshot: DataFrame, entries: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return each key's `action`, whether its delivery is `confirmed`, and the `record` to restore.

    An unacknowledged send may have been delivered, so it is rolled back like an accepted one. Keys
    that were only staged or rejected are cancelled.
    """
    possibly_delivered = receipts.where(~col("ok").eqNullSafe(False)).select(
        "profile_key", col("ok").eqNullSafe(True).alias("confirmed")
    )
    delivery_status = (
        union_by_name([entries.select("profile_key"), possibly_delivered])
        .groupBy("profile_key")
        .agg(bool_or("confirmed").alias("confirmed"))
    )
    original_records = snapshot.select(
        "profile_key", struct("*").dropFields("profile_key").alias("record")
    )
    needs_rollback = isnotnull("confirmed")
    action = (
        when(~needs_rollback, "cancel")
        .when(isnull("record"), "delete")
        .otherwise("restore")
    )
    return delivery_status.join(original_records, "profile_key", "left").select(
        "profile_key",
        action.alias("action"),
        coalesce("confirmed", lit(False)).alias("confirmed"),
        when(needs_rollback, col("record")).alias("record"),
    )
