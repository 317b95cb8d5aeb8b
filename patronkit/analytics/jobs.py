"""Buyer analytics jobs for marketing campaigns and business reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronkit.analytics import audiences, lifecycle, sketches
from patronkit.analytics.baskets import get_top_co_purchased_projects
from patronkit.analytics.lookalikes import find_similar_audiences
from patronkit.analytics.transitions import compute_status_transitions
from patronkit.operators.joins import skew_join
from patronkit.profiles.customers import get_latest_customers
from patronkit.profiles.identity import read_buyer_orders
from patronkit.profiles.purchases import (
    buyer_purchases,
    distinct_links,
    valid_category_links,
    orders_by_category,
    with_category_slugs,
)
from patronkit.sources.shop import read_table, read_tables
from patronkit.storage.tables import Table
from patronkit.storage.workspace import materialize, resolve_output_folder

TOP_BUYERS = 10
TOP_PARTNERS = 5
SPEND_PERCENTILES = (25, 50, 75, 90, 99)


def _read_details_and_links(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    details, links, categories = read_tables(
        spark, data_dir, "order_details", "project_categories", "categories"
    )
    return details, valid_category_links(links, categories)


def category_audiences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store, for each category slug, the profiles that have ordered in it."""
    customers, details, links, categories = read_tables(
        spark,
        data_dir,
        "shop_customers",
        "order_details",
        "project_categories",
        "categories",
    )
    links_with_slugs = with_category_slugs(distinct_links(links), categories, "inner")
    valid_links = materialize(links_with_slugs.where(col("category_slug") != ""))
    orders = read_buyer_orders(spark, data_dir)
    category_orders = orders_by_category(orders, details, valid_links, "category_slug")
    members = audiences.build_category_audiences(
        category_orders, get_latest_customers(customers)
    )
    store = audiences.AudienceStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/audiences"
    )
    return store.publish(members)


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure buyer overlap between each pair of categories, for cross-selling."""
    details, links = _read_details_and_links(spark, data_dir)
    purchases = buyer_purchases(read_buyer_orders(spark, data_dir), details)
    buyer_categories = skew_join(
        purchases, links, "project_id", spread_by="profile_key"
    )
    return audiences.compute_audience_overlap(buyer_categories)


def top_buyers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyers by spend in each category."""
    orders = lifecycle.filter_paid_orders(read_buyer_orders(spark, data_dir))
    category_orders = orders_by_category(
        orders, *_read_details_and_links(spark, data_dir)
    )
    return audiences.get_top_spenders(category_orders, TOP_BUYERS)


def promoter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, buyers, new buyers, revenue and refund share per promoter and month."""
    promoters = read_table(spark, data_dir, "promoters")
    return lifecycle.compute_monthly_promoter_metrics(
        read_buyer_orders(spark, data_dir), promoters
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every paying buyer from 1 to 5 on recency, frequency and spend."""
    return lifecycle.compute_rfm_scores(read_buyer_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each cohort of first-time buyers."""
    return lifecycle.compute_cohort_retention(read_buyer_orders(spark, data_dir))


def guest_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many buyers who began as guests later ordered with an account, and how soon."""
    return lifecycle.compute_guest_conversion(read_buyer_orders(spark, data_dir))


def abandoned_order_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match abandoned orders to the next paid order within a week, to find win-back targets."""
    return lifecycle.match_abandoned_checkouts(read_buyer_orders(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transition counts and the mean time since the previous change."""
    return compute_status_transitions(
        *read_tables(spark, data_dir, "shop_orders", "order_changes")
    )


def projects_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """List for each project the five projects most often bought in the same order."""
    return get_top_co_purchased_projects(
        read_table(spark, data_dir, "order_details"), TOP_PARTNERS
    )


def similar_project_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of projects with similar audiences, for look-alike campaigns."""
    details = read_table(spark, data_dir, "order_details")
    return find_similar_audiences(
        buyer_purchases(read_buyer_orders(spark, data_dir), details)
    )


def approx_promoter_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a buyer sketch per promoter and month, and estimate all totals from the sketches."""
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/reach_sketches")
    stored_sketches = table.publish(
        sketches.build_reach_sketches(read_buyer_orders(spark, data_dir))
    )
    return sketches.estimate_reach_totals(stored_sketches)


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of lifetime spend for guests and registered buyers, to set tiers."""
    return sketches.estimate_spend_percentiles(
        read_buyer_orders(spark, data_dir), SPEND_PERCENTILES
    )


def hot_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared accounts and kiosk guest ids with too many orders to be one person."""
    return sketches.find_heavy_hitter_ids(read_table(spark, data_dir, "shop_orders"))
