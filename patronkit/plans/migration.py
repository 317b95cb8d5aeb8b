"""Resumable migration of profiles to a target."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from patronkit.delivery.outbox import BATCH_SIZE, Outbox
from patronkit.delivery.senders import INVALID_PAYLOAD_ERROR
from patronkit.delivery.targets import Target
from patronkit.operators.ranking import latest_per_key
from patronkit.profiles.build import build_profiles
from patronkit.profiles.settings import DEFAULT_SETTINGS, ProfileSettings
from patronkit.sources.feed import invalid_lines, parse_lines, valid_profiles
from patronkit.sources.shop import Shop
from patronkit.storage.tables import AppendLog, Table
from patronkit.storage.workspace import materialize


class Migration:
    """A resumable migration that stores all of its state in one folder.

    If the outbox is not fully staged, `start` extracts, stages and sends the profiles. Otherwise it
    only resends pending entries and never reads the source. Each call to `start` returns one
    row: `mode` ('fresh' or 'resume'), `sent`, `delivered`, `pending` and `complete`. The other
    commands return the same report with `staged` instead of `mode`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, instalment_size: int = BATCH_SIZE
    ):
        self.outbox = Outbox(spark, f"{folder}/outbox", instalment_size)
        self.rejects = Table(spark, f"{folder}/rejects")
        self.quarantine = AppendLog(spark, f"{folder}/quarantine")

    def start_from_shop(
        self,
        load_shop: Callable[[], Shop],
        target: Target,
        settings: ProfileSettings = DEFAULT_SETTINGS,
    ) -> DataFrame:
        """Migrate a shop's profiles. Orders that match no profile go to `rejects`."""
        return self.start(lambda: build_profiles(load_shop(), settings), target)

    def start_from_feed(
        self, load_feed: Callable[[], DataFrame], target: Target
    ) -> DataFrame:
        """Migrate each user's latest valid feed line. Invalid lines go to `rejects`."""
        return self.start(lambda: _split_feed(load_feed()), target)

    def start(
        self, extract: Callable[[], tuple[DataFrame, DataFrame]], target: Target
    ) -> DataFrame:
        """Migrate from any source. `extract` returns profiles (unique by key) and rejected rows."""
        is_fresh_run = not self.outbox.is_staged()
        if is_fresh_run:
            profiles, rejected = extract()
            # Publish rejects first: once the outbox is staged, later runs skip extraction.
            self.rejects.publish(rejected)
            self.outbox.stage(profiles)
        mode = lit("fresh" if is_fresh_run else "resume").alias("mode")
        return self.resume(target).select(
            mode, "sent", "delivered", "pending", "complete"
        )

    def status(self) -> DataFrame:
        """Report on the backlog without sending or writing anything."""
        return self._report(lit(0).cast("long"))

    def resume(self, target: Target) -> DataFrame:
        """Send pending entries without reading the source."""
        return self.report_on(self.outbox.deliver(target))

    def add_feed(self, feed: DataFrame, target: Target) -> DataFrame:
        """Upsert each user's latest valid feed line into the outbox and send it, even if it was
        previously accepted. Invalid lines go to `quarantine`."""
        profiles, invalid = _split_feed(feed)
        self.quarantine.append(invalid)
        profiles = materialize(profiles)
        self.outbox.stage(profiles)
        return self.report_on(self.outbox.resend(profiles, target))

    def report_on(self, receipts: DataFrame) -> DataFrame:
        """Report on the backlog after the delivery attempts recorded in `receipts`."""
        return self._report(
            receipts.agg(
                count_if(~col("error").eqNullSafe(INVALID_PAYLOAD_ERROR))
            ).scalar()
        )

    def _report(self, sent_count: Column) -> DataFrame:
        return self.outbox.progress().select(
            sent_count.alias("sent"),
            "staged",
            "delivered",
            (col("failed") + col("unsent")).alias("pending"),
            "complete",
        )


def _split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = parse_lines(feed.select("line_id", "body"))
    latest = latest_per_key(valid_profiles(parsed), "profile_key", "line_id")
    return latest.drop("line_id"), invalid_lines(parsed)
