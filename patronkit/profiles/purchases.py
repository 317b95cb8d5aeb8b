"""Join orders to the projects and categories purchased.

Order details have one row per ticket, so they are deduplicated before every join. This limits
fan-out: an order matches at most one row per project and slug.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from patronkit.functions.tags import collect_sorted_tags
from patronkit.operators.joins import distinct_by_key, join_small_lookup, skew_join
from patronkit.operators.sizing import fits_broadcast
from patronkit.sources.schemas import validate_schema


def distinct_links(links: DataFrame) -> DataFrame:
    """Return the distinct pairs of `project_id` and `category_id`."""
    return links.select("project_id", "category_id").distinct()


def with_category_slugs(
    df: DataFrame, categories: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `category_slug` to rows that have a `project_id` and a `category_id`."""
    slugs = categories.select("id", "slug").toDF("category_id", "category_slug")
    return join_small_lookup(df, slugs, "category_id", how, spread_by="project_id")


def valid_category_links(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the distinct project links that reference an existing category."""
    return with_category_slugs(distinct_links(links).dropna(), categories, "left_semi")


def with_details(
    orders: DataFrame,
    details: DataFrame,
    order_id_col: str = "id",
    hot: Sequence | None = None,
) -> DataFrame:
    """Left-join orders to their distinct `project_id` and `project_slug`.

    Passing `hot`, the skewed order ids that have many detail rows, avoids a shuffle.
    """
    validate_schema(details, "order_details", order_id_col)
    tickets = details.select(
        col(order_id_col).alias("id"), "project_id", "project_slug"
    )
    return orders.join(_deduplicate(tickets, "id", hot), "id", "left")


def _deduplicate(df: DataFrame, key: str, hot: Sequence | None) -> DataFrame:
    return df.distinct() if hot is None else distinct_by_key(df, key, hot)


def with_categories(
    purchases: DataFrame,
    links: DataFrame,
    categories: DataFrame,
    by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join purchases to each `category_id` and `category_slug` of their project.

    `by` identifies the buyer or order. `counts` estimates the rows per project, as for `skew_join`.
    """
    links = distinct_links(links)
    joined = skew_join(
        purchases, links, "project_id", "left", spread_by=by, counts=counts
    )
    return with_category_slugs(joined, categories)


def aggregate_purchase_tags(
    purchases: DataFrame,
    links: DataFrame | None,
    categories: DataFrame | None,
    by: str,
    keep_null: bool = True,
    counts: DataFrame | None = None,
    hot: Sequence | None = None,
) -> DataFrame:
    """Collect the sorted sets `projects` and, if `links` is given, `categories` per `by` key.

    `purchases` is the output of `with_details`. If `keep_null` is set, unknown projects or
    categories add a single null. Purchases are deduplicated across all tasks first, so a buyer's
    task receives only distinct values. If `by` is never null, skewed buyer keys can be passed as
    `hot` to limit that extra shuffle to their rows.
    """
    deduplicated = _deduplicate(
        purchases.select(by, "project_id", "project_slug"), by, hot
    )
    project_tags = collect_sorted_tags("project_slug", keep_null).alias("projects")
    if links is None:
        return deduplicated.groupBy(by).agg(project_tags)
    grouped = with_categories(deduplicated, links, categories, by, counts).groupBy(by)
    category_tags = collect_sorted_tags("category_slug", keep_null).alias("categories")
    if hot is None or fits_broadcast(links):
        return grouped.agg(project_tags, category_tags)
    # Aggregate projects separately to keep their long slugs out of the links join's shuffle.
    return (
        deduplicated.groupBy(by).agg(project_tags).join(grouped.agg(category_tags), by)
    )


def count_orders(orders: DataFrame, by: str = "profile_key") -> DataFrame:
    """Compute `num_orders` per `by` key. Call this before any join that can fan out rows."""
    return orders.groupBy(by).agg(count("*").alias("num_orders"))


def with_id_pair(orders: DataFrame) -> DataFrame:
    """Add `id_pair`, a null-safe composite key of the raw customer id and guest id."""
    return orders.withColumn("id_pair", struct("customer_id", "guest_id"))


def summarize_purchases(
    orders: DataFrame, details: DataFrame, links: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the order count, project slugs and category slugs per raw customer/guest id pair."""
    keyed_orders = with_id_pair(orders)
    tags = aggregate_purchase_tags(
        with_details(keyed_orders, details), links, categories, "id_pair"
    )
    return (
        count_orders(keyed_orders, "id_pair")
        .join(tags, "id_pair", "left")
        .select(
            "id_pair.*",
            "num_orders",
            col("projects").alias("project_slug_string"),
            col("categories").alias("category_slug_string"),
        )
    )


def distinct_order_items(details: DataFrame, item_col: str = "project_id") -> DataFrame:
    """Return the distinct pairs of order `id` and `item_col` where neither is null."""
    return details.select("id", item_col).dropna().distinct()


def buyer_purchases(
    orders: DataFrame, details: DataFrame, item_col: str = "project_id"
) -> DataFrame:
    """Return the distinct pairs of `profile_key` and non-null `item_col` for buyers' orders."""
    purchases = orders.select("id", "profile_key").join(
        distinct_order_items(details, item_col), "id"
    )
    return purchases.select("profile_key", item_col).distinct()


def orders_by_category(
    orders: DataFrame,
    details: DataFrame,
    links: DataFrame,
    category_col: str = "category_id",
) -> DataFrame:
    """Return one row per order and distinct `category_col` value linked to its projects."""
    project_categories = links.select("project_id", category_col)
    order_categories = skew_join(
        distinct_order_items(details), project_categories, "project_id", spread_by="id"
    )
    return orders.join(order_categories.select("id", category_col).distinct(), "id")
