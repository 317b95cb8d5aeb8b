"""Jobs that find duplicate customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronkit.matching.clusters import build_checkout_clusters, build_golden_records
from patronkit.matching.contacts import (
    explode_contacts,
    find_email_typo_pairs,
    find_shared_contacts,
)
from patronkit.matching.linkage import merge_candidates
from patronkit.profiles.customers import get_latest_customers
from patronkit.profiles.identity import read_buyer_orders
from patronkit.profiles.purchases import buyer_purchases
from patronkit.sources.shop import read_table, read_tables
from patronkit.storage.tables import Table
from patronkit.storage.workspace import materialize, resolve_output_folder


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_customers(read_table(spark, data_dir, "shop_customers"))


def duplicate_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the email addresses and phone numbers that would collide in the CRM."""
    return find_shared_contacts(explode_contacts(_read_profiles(spark, data_dir)))


def near_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of customer email addresses at edit distance 1."""
    return find_email_typo_pairs(_read_profiles(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts and guest IDs that are transitively linked by shared checkouts."""
    return build_checkout_clusters(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders")
    )


def golden_customer_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge profiles that share an email or phone, and publish each profile's surviving key."""
    survivors = Table(spark, f"{resolve_output_folder(spark, out_dir)}/survivors")
    return survivors.publish(build_golden_records(_read_profiles(spark, data_dir)))


def probabilistic_customer_matching(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a guest-to-account record linkage model and publish the ranked merge candidates."""
    order_details = read_table(spark, data_dir, "order_details")
    purchases = materialize(
        buyer_purchases(read_buyer_orders(spark, data_dir), order_details)
    )
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/merge_candidates")
    return table.publish(merge_candidates(_read_profiles(spark, data_dir), purchases))
