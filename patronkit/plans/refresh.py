"""Incrementally refresh full profiles from post-export order changes and sync them to a target."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, sha2, unhex

from patronkit.delivery.outbox import Outbox
from patronkit.delivery.targets import Target
from patronkit.functions.json_values import to_lossless_json
from patronkit.operators.combining import union_by_name, upsert
from patronkit.operators.joins import (
    prefilter_for_join,
    split_by_bloom_filter,
    skew_join,
    anti_join_wide_rows,
)
from patronkit.operators.sizing import fits_broadcast
from patronkit.profiles import identity
from patronkit.profiles.build import build_profiles
from patronkit.profiles.customers import (
    CONTACT_COLUMNS,
    with_export_order,
    with_profile_key,
)
from patronkit.profiles.settings import DEFAULT_SETTINGS, ProfileSettings
from patronkit.sources.changes import (
    apply_changes,
    get_upserted_orders,
    get_latest_changes,
)
from patronkit.sources.shop import Shop
from patronkit.storage.keyed import KeyedTable
from patronkit.storage.workspace import (
    COMPACT_PARQUET_OPTIONS,
    run_concurrently,
    materialize,
    temporary_steps,
)

_ORDER_BUYER_COLUMNS = ["id", "customer_id", "guest_id"]


class ProfileStore:
    """Profiles built from a shop export and the changes applied so far, stored in one folder.

    `profiles` holds each profile with the `revision` that last changed it (0 for the export).
    `applied` holds the latest applied change per order, and `rejects` holds orders with no matching
    profile. If the folder belongs to a migration, its outbox is reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ProfileSettings = DEFAULT_SETTINGS,
    ):
        self.profiles = KeyedTable(
            spark, f"{folder}/profiles", "profile_key", options=COMPACT_PARQUET_OPTIONS
        )
        self.applied = KeyedTable(spark, f"{folder}/applied_changes", "id")
        self.rejects = KeyedTable(spark, f"{folder}/orphan_orders", "order_id")
        self.outbox = Outbox(spark, f"{folder}/outbox")
        self._spark = spark
        self._settings = settings

    def build(self, shop: Shop) -> None:
        """Build and store the export's profiles, unless the initial build is already complete."""
        if self.profiles.exists() and self.rejects.exists():
            return
        with temporary_steps(self._spark):
            profiles, orphans = build_profiles(shop, self._settings)
            run_concurrently(
                self._spark,
                lambda: self.profiles.upsert(
                    profiles.withColumn("revision", lit(0)), 0
                ),
                lambda: self.rejects.upsert(orphans, 0),
            )

    def refresh(self, shop: Shop, changes: DataFrame) -> int:
        """Apply new changes, stage changed profiles in full and return the number recomputed.

        `shop` is the export, and `changes` may include previously applied changes. Only profiles
        that a newly changed order belongs or belonged to are recomputed. Changes are recorded last,
        so an interrupted refresh is safe to rerun.
        """
        with temporary_steps(self._spark):
            new_changes = materialize(self._unapplied(changes))
            if new_changes.isEmpty():
                return 0
            latest_changes = materialize(get_latest_changes(new_changes))
            recomputed, _ = run_concurrently(
                self._spark,
                lambda: self._recompute(shop, new_changes, latest_changes),
                lambda: self._update_rejects(shop.customers, latest_changes),
            )
            self._store_and_stage(recomputed, self.applied.next_version() + 1)
            self.applied.upsert(latest_changes)
            return recomputed.count()

    def sync(self, shop: Shop, changes: DataFrame | None, target: Target) -> DataFrame:
        """Send each profile that is missing or outdated in the target once, and return receipts."""
        self.build(shop)
        if not self.outbox.is_staged():
            self.outbox.stage(self.profiles.scan().drop("revision"))
        if changes is not None:
            self.refresh(shop, changes)
        return self.outbox.sync(target)

    def _unapplied(self, changes: DataFrame) -> DataFrame:
        if not self.applied.exists():
            return changes
        applied_changes = self._applied_to(changes.select("id").distinct())
        high_water_marks = applied_changes.select(
            "id", col("change_id").alias("reached")
        )
        return (
            skew_join(changes, high_water_marks, "id", "left", spread_by="change_id")
            .where(isnull("reached") | (col("change_id") > col("reached")))
            .select(*changes.columns)
        )

    def _applied_to(self, order_ids: DataFrame) -> DataFrame:
        # A large id set spans every zone, so zone pruning would only add two more scans of the ids.
        return self.applied.lookup(
            order_ids, zones=None if fits_broadcast(order_ids) else lit(True)
        )

    def _recompute(
        self, shop: Shop, new_changes: DataFrame, latest_changes: DataFrame
    ) -> DataFrame:
        """Rebuild the profiles of the changed orders' previous, intermediate and current buyers."""
        ranked_customers = with_export_order(shop.customers, self._settings.order_by)
        aliases = materialize(identity.guest_aliases(ranked_customers))
        cumulative_changes = latest_changes
        if self.applied.exists():
            cumulative_changes = materialize(
                upsert(self.applied.read(), latest_changes, "id")
            )
        candidate_orders, unchanged_orders = split_by_bloom_filter(
            shop.orders, cumulative_changes, "id"
        )
        candidate_orders = materialize(candidate_orders)
        current_orders = union_by_name(
            [unchanged_orders, apply_changes(candidate_orders, cumulative_changes)]
        ).select(*shop.orders.columns)

        order_versions = union_by_name(
            [
                self._states_before(candidate_orders, latest_changes),
                new_changes.select(*_ORDER_BUYER_COLUMNS),
            ]
        )
        checkouts = (
            identity.with_checkout(order_versions)
            .select("checkout")
            .dropna()
            .distinct()
        )
        buyers = identity.attribute_checkouts(checkouts, aliases)
        affected_keys = materialize(buyers.select("profile_key").distinct())
        affected_aliases = materialize(
            skew_join(
                aliases, affected_keys, "profile_key", "left_semi", spread_by="guest_id"
            )
        )
        shop_subset = self._part_of(
            replace(shop, orders=current_orders), affected_keys, affected_aliases
        )
        rebuilt = build_profiles(
            shop_subset, self._settings, aliases=affected_aliases, with_orphans=False
        )
        return materialize(rebuilt.profiles, **COMPACT_PARQUET_OPTIONS)

    def _states_before(
        self, exported_orders: DataFrame, latest_changes: DataFrame
    ) -> DataFrame:
        """Return each changed order's previous buyer, from applied changes or `exported_orders`."""
        order_ids = latest_changes.select("id")
        exported_buyers = exported_orders.select(*_ORDER_BUYER_COLUMNS).join(
            order_ids, "id", "left_semi"
        )
        if not self.applied.exists():
            return exported_buyers
        return upsert(
            exported_buyers,
            self._applied_to(order_ids).select(*_ORDER_BUYER_COLUMNS),
            "id",
        )

    def _part_of(self, shop: Shop, keys: DataFrame, aliases: DataFrame) -> Shop:
        """Filter the shop's customers, orders and details to `keys` and their `aliases`.

        Orders and details are each filtered in a single pass. Bloom filter false positives are
        dropped by the profile build's joins, which start from the customers.
        """
        guest_checkouts = identity.aliases_by_checkout(aliases).select("checkout")
        checkouts = keys.toDF("checkout").union(guest_checkouts)
        candidate_orders, _ = split_by_bloom_filter(
            identity.with_checkout(shop.orders), checkouts, "checkout"
        )
        if self._settings.fail_on_orphans:
            # Remove Bloom filter false positives, which would otherwise be reported as orphans.
            candidate_orders = skew_join(
                candidate_orders, checkouts, "checkout", "left_semi", spread_by="id"
            )
        orders = materialize(
            candidate_orders.select(*shop.orders.columns), **COMPACT_PARQUET_OPTIONS
        )
        candidate_customers = prefilter_for_join(
            with_profile_key(shop.customers), keys, "profile_key"
        )
        customers = skew_join(
            candidate_customers,
            keys,
            "profile_key",
            "left_semi",
            spread_by=CONTACT_COLUMNS,
        )
        shop_subset = replace(
            shop, customers=customers.drop("profile_key"), orders=orders
        )
        if shop.details is None or "order_details" not in self._settings.tables():
            return shop_subset
        join_key = self._settings.detail_order_column
        all_details = shop.details.select(join_key, "project_id", "project_slug")
        details, _ = split_by_bloom_filter(
            all_details, orders.select(col("id").alias(join_key)), join_key
        )
        return replace(
            shop_subset, details=materialize(details, **COMPACT_PARQUET_OPTIONS)
        )

    def _store_and_stage(self, recomputed: DataFrame, revision: int) -> None:
        def hash_attributes(profiles: DataFrame) -> DataFrame:
            digest = unhex(sha2(to_lossless_json("custom_attributes"), 256))
            return profiles.select("profile_key", digest.alias("digest"))

        stored, _ = split_by_bloom_filter(
            self.profiles.scan(), recomputed, "profile_key"
        )
        # Rows at the current revision come from an interrupted refresh and may not have been staged.
        committed = stored.where(col("revision") < revision)
        unchanged = hash_attributes(recomputed).join(
            hash_attributes(committed), ["profile_key", "digest"], "left_semi"
        )
        changed = anti_join_wide_rows(
            recomputed, materialize(unchanged.drop("digest")), "profile_key"
        )
        updates = changed.to(recomputed.schema).withColumn("revision", lit(revision))
        self.outbox.stage(self.profiles.upsert(updates).drop("revision"))

    def _update_rejects(self, customers: DataFrame, latest_changes: DataFrame) -> None:
        orphans = identity.find_orphans(get_upserted_orders(latest_changes), customers)
        if self._settings.fail_on_orphans:
            identity.require_no_orphans(orphans)
        reject_updates = latest_changes.select(col("id").alias("order_id")).join(
            orphans, "order_id", "left"
        )
        self.rejects.upsert(
            reject_updates.withColumn("fine", isnull("reason")), delete_if="fine"
        )
