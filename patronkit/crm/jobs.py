"""Jobs for the CRM table `crm_users`. Jobs that modify it publish a new version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from patronkit.crm import comparisons, merges
from patronkit.crm.merges import CONTACT_FIELDS
from patronkit.delivery.outbox import Outbox
from patronkit.functions.tags import format_tags
from patronkit.functions.values import null_if_empty, or_zero
from patronkit.operators.combining import upsert, classify_upsert_actions
from patronkit.profiles.build import with_metrics
from patronkit.profiles.customers import profile_keys, short_profiles
from patronkit.profiles.identity import buyer_orders, guest_aliases, read_buyer_orders
from patronkit.profiles.purchases import buyer_purchases, count_orders
from patronkit.sources.feed import invalid_lines, parse_lines, valid_profiles
from patronkit.sources.shop import read_tables
from patronkit.storage.tables import Table, TableGroup
from patronkit.storage.workspace import materialize, resolve_output_folder


def profile_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the shop's profiles into the CRM table, replacing whole records by key."""
    customers, orders, records = read_tables(
        spark, data_dir, "shop_customers", "shop_orders", "crm_users"
    )
    order_counts = count_orders(buyer_orders(orders, guest_aliases(customers)))
    profiles = with_metrics(
        short_profiles(customers),
        order_counts.withColumnRenamed("num_orders", "purchase_times"),
        {"purchase_times": lit(0)},
    )
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/crm_users")
    published = table.publish(upsert(records, profiles, "profile_key"))
    actions = classify_upsert_actions(records, profile_keys(customers), "profile_key")
    return published.join(actions, "profile_key").select(
        "profile_key", "action", "user_id", *CONTACT_FIELDS, "custom_attributes.*"
    )


def crm_partial_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the CRM table by field, keeping stored values where the feed has none."""
    feed, records = read_tables(spark, data_dir, "profile_feed", "crm_users")
    parsed = parse_lines(feed)
    updates = materialize(merges.get_latest_contact_fields(valid_profiles(parsed)))
    published = TableGroup(
        spark, f"{resolve_output_folder(spark, out_dir)}/crm_update"
    ).publish(
        {
            "crm_users": merges.upsert_contact_fields(records, updates),
            "quarantine": invalid_lines(parsed),
        }
    )
    return (
        published["crm_users"]
        .join(updates.select("profile_key", "num_lines"), "profile_key", "left")
        .select("profile_key", *CONTACT_FIELDS, or_zero("num_lines").alias("num_lines"))
    )


def crm_guest_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge CRM guest records into the accounts those guests have since registered."""
    records, customers = read_tables(spark, data_dir, "crm_users", "shop_customers")
    retired_guests = materialize(
        merges.retired_guests(records, guest_aliases(customers))
    )
    published = TableGroup(
        spark, f"{resolve_output_folder(spark, out_dir)}/guest_merge"
    ).publish(
        {
            "crm_users": merges.merge_guest_records(records, retired_guests),
            "retired_guests": retired_guests,
        }
    )
    guest_counts = (
        published["retired_guests"].groupBy(col("new_key").alias("profile_key")).count()
    )
    return (
        published["crm_users"]
        .join(guest_counts, "profile_key", "left")
        .select(
            "profile_key",
            or_zero("count").alias("merged_guests"),
            "custom_attributes.purchase_times",
            null_if_empty("email").alias("email"),
        )
    )


def merge_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each customer's purchased projects to their existing CRM tags, without duplicates."""
    records, details = read_tables(spark, data_dir, "crm_users", "order_details")
    purchases = buyer_purchases(
        read_buyer_orders(spark, data_dir), details, "project_slug"
    )
    tagged = merges.add_tags(records, purchases)
    return tagged.select("profile_key", "tags", format_tags("tags").alias("tag_string"))


def crm_match_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match feed lines without a user id to CRM records by email address."""
    feed, records = read_tables(spark, data_dir, "profile_feed", "crm_users")
    lines_without_id = parse_lines(feed).where(col("verdict") == "no_user_id")
    return comparisons.match_by_email(
        lines_without_id.select("line_id", "profile.email"), records
    )


def crm_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the shop's customers with the CRM and stage only the missing and changed ones."""
    customers, records = read_tables(spark, data_dir, "shop_customers", "crm_users")
    profiles = short_profiles(customers)
    states = materialize(comparisons.reconcile(profiles, records))
    to_send = states.where(col("state").isin("missing", "changed"))
    outbox = Outbox(spark, f"{resolve_output_folder(spark, out_dir)}/outbox")
    outbox.stage(profiles.join(to_send, "profile_key", "left_semi"))
    return states
