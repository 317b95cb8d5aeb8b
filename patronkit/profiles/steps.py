"""Individual profile build steps, for tracing an unexpected value back to its source rows.

Each job applies one build rule to full tables and returns the result with its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, struct

from patronkit.functions import statuses, tags, values
from patronkit.functions.json_values import to_lossless_json
from patronkit.functions.values import alias_columns
from patronkit.profiles import build, customers, metrics, purchases
from patronkit.profiles.customers import flatten_profiles
from patronkit.profiles.identity import read_buyer_orders
from patronkit.profiles.settings import DEFAULT_SETTINGS
from patronkit.sources.shop import read_table, read_tables


def _read_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_customers")


def _read_derived_fields(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    fields = {**customers.contact_fields(), **customers.guest_fields()}
    return _read_customer_rows(spark, data_dir).select(
        "seq", *(fields[n].alias(n) for n in names)
    )


def _read_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    promoters = read_table(spark, data_dir, "promoters")
    return metrics.aggregate_order_metrics(
        read_buyer_orders(spark, data_dir), promoters
    )


def _build_tag_sets(
    spark: SparkSession, data_dir: str, orders: DataFrame, by: str
) -> DataFrame:
    details, links, categories = read_tables(
        spark, data_dir, "order_details", "project_categories", "categories"
    )
    return purchases.aggregate_purchase_tags(
        purchases.with_details(orders, details), links, categories, by
    )


def _read_orders_with_id_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.with_id_pair(read_table(spark, data_dir, "shop_orders"))


def is_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which id and contact fields are populated in each customer row."""
    columns = ("id", "guest_id", *customers.CONTACT_COLUMNS)
    return _read_customer_rows(spark, data_dir).select(
        "seq", *(values.is_present(name).alias(f"has_{name}") for name in columns)
    )


def id_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer row's ids as the strings sent to the CRM."""
    return _read_derived_fields(spark, data_dir, "user_id", "guest_id")


def guest_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which customer rows came from a guest checkout."""
    return _read_derived_fields(spark, data_dir, "is_from_guest")


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer row's full name."""
    return _read_derived_fields(spark, data_dir, "name")


def phone_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer row's phone number, or null if the mobile field is empty."""
    return _read_derived_fields(spark, data_dir, "phone")


def oauth_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each customer row's third-party login flags."""
    df = _read_customer_rows(spark, data_dir)
    flags = customers.login_flags(col("logins"), DEFAULT_SETTINGS.login_providers)
    return df.withColumn("logins", customers.parse_logins(df)).select(
        "seq", *alias_columns(flags)
    )


def profile_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the profile key of each customer row that has one."""
    return customers.keyed_customers(_read_customer_rows(spark, data_dir)).select(
        "seq", "profile_key"
    )


def dedupe_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the latest customer row for each profile key."""
    return customers.get_latest_customers(_read_customer_rows(spark, data_dir))


def drop_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the top-level fields sent to the CRM after dropping the consumed source columns."""
    return customers.build_base_profiles(_read_customer_rows(spark, data_dir)).drop(
        "custom_attributes"
    )


def profile_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each profile with its default metrics, before any orders are aggregated."""
    profiles = customers.build_base_profiles(_read_customer_rows(spark, data_dir))
    return flatten_profiles(build.with_attributes(profiles, build.default_metrics()))


def profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the JSON payload staged for each short profile."""
    profiles = customers.short_profiles(_read_customer_rows(spark, data_dir))
    payload = struct(*profiles.drop("profile_key").columns)
    return profiles.select("profile_key", to_lossless_json(payload).alias("payload"))


def status_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each order's status bucket."""
    orders = read_table(spark, data_dir, "shop_orders")
    return orders.select("id", statuses.status_bucket().alias("bucket"))


def payable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders with a payable status."""
    orders = read_table(spark, data_dir, "shop_orders", ["id", "status", "payment"])
    return orders.where(statuses.is_payable())


def whole_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each payment with the truncated amount used in totals."""
    orders = read_table(spark, data_dir, "shop_orders", ["id", "payment"])
    return orders.withColumn("whole_amount", values.parse_leading_integer("payment"))


def promoter_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that match a promoter."""
    orders, promoters = read_tables(spark, data_dir, "shop_orders", "promoters")
    joined = metrics.with_promoters(orders, promoters, "inner")
    return joined.select("id", "promoter_id", "username")


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the case variants and orders for each lower-cased promoter name."""
    orders, promoters = read_tables(spark, data_dir, "shop_orders", "promoters")
    return (
        metrics.with_promoters(orders, promoters, "inner")
        .select("username", explode("promoter_names").alias("promoter_name"))
        .groupBy("promoter_name")
        .agg(
            count_distinct("username").alias("spellings"),
            count("*").alias("num_orders"),
        )
    )


def order_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each order's distinct projects, or a single null project if it has no details."""
    orders, details = read_tables(spark, data_dir, "shop_orders", "order_details")
    return purchases.with_details(orders.select("id"), details)


def project_bridge_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the categories of each order's projects, or null for a missing or unlinked project."""
    order_projects = (
        order_detail_join(spark, data_dir).select("id", "project_id").distinct()
    )
    links, categories = read_tables(spark, data_dir, "project_categories", "categories")
    joined = purchases.with_categories(order_projects, links, categories, "id")
    return joined.select("id", "project_id", "category_id", "category_slug")


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each distinct project link with its category slug, or null for an unknown category."""
    links, categories = read_tables(spark, data_dir, "project_categories", "categories")
    return purchases.with_category_slugs(purchases.distinct_links(links), categories)


def distinct_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per raw pair of customer id and guest id."""
    counts = purchases.count_orders(
        _read_orders_with_id_pair(spark, data_dir), "id_pair"
    )
    return counts.select("id_pair.*", "num_orders")


def distinct_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the distinct project slugs per raw pair of customer id and guest id."""
    tag_sets = _build_tag_sets(
        spark, data_dir, _read_orders_with_id_pair(spark, data_dir), "id_pair"
    )
    return tag_sets.select("id_pair.*", "projects")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the distinct category slugs per raw pair of customer id and guest id."""
    tag_sets = _build_tag_sets(
        spark, data_dir, _read_orders_with_id_pair(spark, data_dir), "id_pair"
    )
    return tag_sets.select("id_pair.*", "categories")


def identity_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each buyer's orders, including guest orders."""
    return purchases.count_orders(read_buyer_orders(spark, data_dir))


def identity_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each buyer's project and category slugs as sets."""
    return _build_tag_sets(
        spark, data_dir, read_buyer_orders(spark, data_dir), "profile_key"
    )


def tag_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each buyer's project and category slugs as comma-wrapped strings."""
    return identity_tag_sets(spark, data_dir).select(
        "profile_key",
        tags.format_tags("projects").alias("project_slug_string"),
        tags.format_tags("categories").alias("category_slug_string"),
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each buyer's status counters."""
    return _read_order_metrics(spark, data_dir).select(
        "profile_key", *metrics.status_counter_names()
    )


def total_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each buyer's payment total and bad payment count; any bad payment nulls the total."""
    return _read_order_metrics(spark, data_dir).select(
        "profile_key", "total_payment", "bad_payments"
    )


def promoter_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each buyer's lower-cased promoter names as a set."""
    return _read_order_metrics(spark, data_dir).select("profile_key", "promoters")


def attach_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each profile's order count and total (zero if no orders, null if any payment is bad)."""
    defaults = build.default_metrics()
    selected_defaults = {
        name: defaults[name] for name in ("num_orders", "total_payment")
    }
    profiles = customers.short_profiles(_read_customer_rows(spark, data_dir))
    enriched = build.with_metrics(
        profiles, _read_order_metrics(spark, data_dir), selected_defaults
    )
    return flatten_profiles(enriched).select("profile_key", "name", *selected_defaults)
