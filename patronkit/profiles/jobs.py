"""Jobs that build profiles and attribute orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from patronkit.functions.statuses import STATUS_BUCKETS
from patronkit.functions.tags import format_tags
from patronkit.functions.values import or_zero
from patronkit.profiles import identity
from patronkit.profiles.build import build_profiles, publish_profiles
from patronkit.profiles.customers import (
    build_base_profiles,
    build_contact_history,
    flatten_profiles,
    count_provider_usage,
    with_export_order,
)
from patronkit.profiles.metrics import (
    aggregate_order_metrics,
    promoted_orders,
    status_attributes,
)
from patronkit.profiles.purchases import summarize_purchases
from patronkit.profiles.settings import DEFAULT_SETTINGS, ProfileSettings
from patronkit.sources.shop import read_shop, read_table, read_tables
from patronkit.storage.tables import Table, TableGroup
from patronkit.storage.workspace import materialize, resolve_output_folder

EXACT_SETTINGS = ProfileSettings(
    status_buckets=(*STATUS_BUCKETS, "drawing"),
    tag_sets=("projects",),
    require_promoter=False,
    truncate_payments=False,
    skip_bad_payments=True,
    keep_null_tags=False,
)
RANKED_BY_CREATION = ProfileSettings(order_by=("created_at", "id", "guest_id", "email"))


def customer_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ProfileSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and publish every customer's CRM profile, attributing guest orders to their account."""
    folder = f"{resolve_output_folder(spark, out_dir)}/profile_build"
    return flatten_profiles(
        publish_profiles(read_shop(spark, data_dir), folder, settings).profiles
    )


def profiles_with_exact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profile metrics for accounting: all orders, exact amounts and a bad payment count."""
    shop = read_shop(spark, data_dir, tables=EXACT_SETTINGS.tables())
    return flatten_profiles(build_profiles(shop, EXACT_SETTINGS).profiles).select(
        "profile_key",
        "num_orders",
        "status_num_paid",
        "status_num_drawing",
        "total_payment",
        "bad_payments",
        "project_slug_string",
    )


def normalize_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ProfileSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish one keyed base profile per account or guest."""
    profiles = build_base_profiles(
        read_table(spark, data_dir, "shop_customers"), settings
    )
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/base_profiles")
    return flatten_profiles(table.publish(profiles))


def login_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the third-party login providers and count the profiles linked to each."""
    return count_provider_usage(read_table(spark, data_dir, "shop_customers"))


def customer_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the history of contact details, since profiles keep only the latest version."""
    history = build_contact_history(read_table(spark, data_dir, "shop_customers"))
    return Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/contact_history"
    ).publish(history)


def guest_aliases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the mapping from each guest id to the account its orders are attributed to."""
    aliases = identity.guest_aliases(read_table(spark, data_dir, "shop_customers"))
    return Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/guest_aliases"
    ).publish(aliases)


def resolve_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every order to a profile key and show how the key was resolved."""
    orders, customers = read_tables(spark, data_dir, "shop_orders", "shop_customers")
    attributed = identity.attribute_orders(orders, identity.guest_aliases(customers))
    return attributed.select(col("id").alias("order_id"), "profile_key", "route")


def orphan_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ProfileSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish orders that match no profile, then fail if any exist and `fail_on_orphans` is set."""
    orders, customers = read_tables(spark, data_dir, "shop_orders", "shop_customers")
    orphan_table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/orphan_orders"
    )
    orphans = orphan_table.publish(identity.find_orphans(orders, customers))
    if settings.fail_on_orphans:
        identity.require_no_orphans(orphans)
    return orphans


def unordered_export_resolution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ProfileSettings = RANKED_BY_CREATION,
) -> DataFrame:
    """Resolve profiles and guest orders without `seq`, and report sensitivity to the ranking."""
    orders, customers = read_tables(spark, data_dir, "shop_orders", "shop_customers")
    customers = customers.drop("seq")
    counts = materialize(identity.with_checkout(orders).groupBy("checkout").count())
    published = TableGroup(
        spark, f"{resolve_output_folder(spark, out_dir)}/resolution"
    ).publish(
        {
            "profiles": build_base_profiles(customers, settings),
            "aliases": identity.guest_aliases(
                with_export_order(customers, settings.order_by)
            ),
            "orphans": identity.find_orphans(orders, customers, counts),
        }
    )
    counts_by_profile = identity.attribute_checkouts(
        counts, published["aliases"]
    ).groupBy("profile_key")
    sensitivity = identity.measure_ranking_sensitivity(customers, counts)
    return (
        published["profiles"]
        .join(
            counts_by_profile.agg(F.sum("count").alias("num_orders")),
            "profile_key",
            "left",
        )
        .select("profile_key", "email", or_zero("num_orders").alias("num_orders"))
        .join(sensitivity, "profile_key")
    )


def either_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to every customer row that shares its account id or its guest id."""
    orders, customers = read_tables(spark, data_dir, "shop_orders", "shop_customers")
    return identity.match_on_either_id(orders, customers)


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise orders, projects and categories per raw pair of customer id and guest id."""
    tables = ("shop_orders", "order_details", "project_categories", "categories")
    return summarize_purchases(*read_tables(spark, data_dir, *tables))


def order_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every promoted order with its buyer ids, status, promoter name and payment."""
    return promoted_orders(*read_tables(spark, data_dir, "shop_orders", "promoters"))


def status_attribute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each buyer's promoted orders by status, flagging statuses that have no counter."""
    promoters = read_table(spark, data_dir, "promoters")
    return status_attributes(identity.read_buyer_orders(spark, data_dir), promoters)


def promoter_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each buyer's promoter names, including every name of a joint promoter."""
    metrics = aggregate_order_metrics(
        identity.read_buyer_orders(spark, data_dir),
        read_table(spark, data_dir, "promoters"),
        ProfileSettings(promoter_name_lists=True),
    )
    return metrics.where(col("promoted_orders") > 0).select(
        "profile_key",
        size("promoters").cast("long").alias("num_names"),
        format_tags("promoters").alias("promoter_username_string"),
    )
