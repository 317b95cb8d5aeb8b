"""Build complete profiles by enriching base profiles with order metrics and tags."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, struct, when

from patronkit.functions.tags import format_tags
from patronkit.functions.values import MONEY_TYPE, alias_columns
from patronkit.operators.joins import find_frequent_keys
from patronkit.operators.sizing import fits_broadcast
from patronkit.profiles.customers import build_base_profiles, with_export_order
from patronkit.profiles.identity import (
    attribute_checkouts,
    buyer_orders,
    find_orphans,
    guest_aliases,
    require_no_orphans,
    with_checkout,
)
from patronkit.profiles.metrics import (
    status_counter_names,
    merge_order_metrics,
    aggregate_order_metrics,
)
from patronkit.profiles.purchases import aggregate_purchase_tags, with_details
from patronkit.profiles.settings import DEFAULT_SETTINGS, ProfileSettings
from patronkit.sources.schemas import validate_schema
from patronkit.sources.shop import Shop
from patronkit.storage.tables import TableGroup
from patronkit.storage.workspace import materialize

# Maps each CRM attribute to the tag set it holds.
TAG_ATTRIBUTES = {
    "project_slug_string": "projects",
    "category_slug_string": "categories",
    "promoter_username_string": "promoters",
}


class ProfileBuildResult(NamedTuple):
    """Nested profiles and, if requested, the orders that match no profile."""

    profiles: DataFrame
    orphans: DataFrame | None


def default_metrics(settings: ProfileSettings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """Return the default metric attributes for a profile with no orders."""
    zero = lit(0).cast("long")
    defaults = {
        "num_orders": zero,
        "total_payment": zero if settings.truncate_payments else zero.cast(MONEY_TYPE),
        **dict.fromkeys(_tag_attributes(settings), lit("")),
        **dict.fromkeys(status_counter_names(settings), zero),
    }
    if settings.skip_bad_payments:
        defaults["bad_payments"] = zero
    return defaults


def with_attributes(profiles: DataFrame, attributes: dict[str, Column]) -> DataFrame:
    """Append fields to the profiles' `custom_attributes` struct."""
    extended = struct("custom_attributes.*", *alias_columns(attributes))
    return profiles.withColumn("custom_attributes", extended)


def with_metrics(
    profiles: DataFrame, metrics: DataFrame, defaults: dict[str, Column]
) -> DataFrame:
    """Add the metrics named in `defaults` to the profiles' attributes.

    Defaults apply only to profiles with no row in `metrics`. Null metric values are preserved.
    """
    metrics_col = col("_metrics")
    nested_metrics = metrics.select("profile_key", struct("*").alias("_metrics"))
    attributes = {
        name: when(metrics_col["profile_key"].isNull(), default).otherwise(
            metrics_col[name]
        )
        for name, default in defaults.items()
    }
    joined = profiles.join(nested_metrics, "profile_key", "left")
    return with_attributes(joined, attributes).drop("_metrics")


def build_profiles(
    shop: Shop,
    settings: ProfileSettings = DEFAULT_SETTINGS,
    *,
    aliases: DataFrame | None = None,
    with_orphans: bool = True,
) -> ProfileBuildResult:
    """Build a shop's profiles. Pass `aliases` to reuse a result of `guest_aliases`.

    Orders are first aggregated by checkout. Aliases, hot keys and unknown keys are all identified
    on those totals, so only tags and orphans require rescanning the orders.
    Base profiles, metrics and tags each end up partitioned by `profile_key` with one row per key,
    so joining them needs no further shuffle and has no key skew.
    """
    shop = shop.only(settings.tables())
    if aliases is None:
        aliases = materialize(
            guest_aliases(with_export_order(shop.customers, settings.order_by))
        )
    checkout_metrics = aggregate_order_metrics(
        with_checkout(shop.orders), shop.promoters, settings, "checkout"
    )
    totals = materialize(attribute_checkouts(checkout_metrics, aliases))
    order_counts = totals.select("checkout", col("num_orders").alias("count"))
    orphans = None
    if with_orphans or settings.fail_on_orphans:
        orphans = find_orphans(shop.orders, shop.customers, order_counts)
    if settings.fail_on_orphans:
        orphans = materialize(orphans)
        require_no_orphans(orphans)

    metrics = merge_order_metrics(totals, settings)
    if shop.details is not None:
        tags = _build_buyer_tags(shop, aliases, totals, order_counts, settings)
        metrics = metrics.join(tags, "profile_key", "left")
    tag_strings = {
        name: format_tags(tag_set)
        for name, tag_set in _tag_attributes(settings).items()
    }
    profiles = with_metrics(
        build_base_profiles(shop.customers, settings),
        metrics.withColumns(tag_strings),
        default_metrics(settings),
    )
    return ProfileBuildResult(profiles, orphans)


def publish_profiles(
    shop: Shop, folder: str, settings: ProfileSettings = DEFAULT_SETTINGS
) -> ProfileBuildResult:
    """Publish the profiles and rejected orders together, and return both as read from storage."""
    tables = TableGroup(shop.orders.sparkSession, folder)
    return ProfileBuildResult(
        **tables.publish(build_profiles(shop, settings)._asdict())
    )


def _tag_attributes(settings: ProfileSettings) -> dict[str, str]:
    return {
        name: tag_set
        for name, tag_set in TAG_ATTRIBUTES.items()
        if tag_set in settings.tag_sets
    }


def _build_buyer_tags(
    shop: Shop,
    aliases: DataFrame,
    totals: DataFrame,
    order_counts: DataFrame,
    settings: ProfileSettings,
) -> DataFrame:
    join_key = settings.detail_order_column
    hot_order_ids = None
    hot_buyer_keys = None
    if not fits_broadcast(shop.details):
        hot_order_ids = find_frequent_keys(
            validate_schema(shop.details, "order_details", join_key), join_key
        )
        hot_buyer_keys = _top_buyer_keys(totals)
    return aggregate_purchase_tags(
        with_details(
            buyer_orders(shop.orders, aliases, order_counts),
            shop.details,
            join_key,
            hot_order_ids,
        ),
        shop.links,
        shop.categories,
        "profile_key",
        settings.keep_null_tags,
        counts=shop.details.groupBy("project_id").count(),
        hot=hot_buyer_keys,
    )


def _top_buyer_keys(totals: DataFrame) -> list[str]:
    """Return the top 100 keys by order count, so that no remaining key has over 1% of the orders."""
    buyers = totals.where(isnotnull("profile_key")).groupBy("profile_key")
    ranked_buyers = buyers.agg(F.sum("num_orders").alias("count")).orderBy(
        desc("count"), "profile_key"
    )
    return [row.profile_key for row in ranked_buyers.take(100)]
