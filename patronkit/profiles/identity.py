"""Identity resolution: attribute orders to customer profiles.

An order with an account id is attributed to that account. A guest order is attributed to the
account most recently linked to its guest id, falling back to the guest. Attribution is not
transitive: two accounts that share a guest id are not merged.

An order's `checkout` is its profile key before alias resolution. Arguments named `counts` hold the
precomputed `count` of orders per checkout, if available, and avoid an extra scan of the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from patronkit.functions.keys import account_key, guest_key, is_account_key, profile_key
from patronkit.functions.values import is_present, or_zero
from patronkit.operators.combining import union_by_name
from patronkit.operators.joins import grid_join, skew_join
from patronkit.operators.sizing import fits_broadcast
from patronkit.profiles.customers import keyed_customers, with_export_order
from patronkit.sources.shop import read_tables
from patronkit.storage.workspace import materialize


class OrphanOrdersError(ValueError):
    """Raised when orders match no profile and the caller chose to fail on orphans."""


def guest_aliases(customers: DataFrame) -> DataFrame:
    """Map each `guest_id` to the `profile_key` of the account most recently linked to it.

    Superseded customer rows are included, so an account keeps the guest ids of its earlier rows.
    """
    return (
        with_export_order(customers)
        .where(is_present("id") & is_present("guest_id"))
        .groupBy("guest_id")
        .agg(max_by("id", "seq").alias("id"))
        .select("guest_id", account_key("id").alias("profile_key"))
    )


def is_guest_order() -> Column:
    """Return whether an order has a guest id but no account id."""
    return ~is_present("customer_id") & is_present("guest_id")


def with_checkout(orders: DataFrame) -> DataFrame:
    """Add `checkout`, which is null for an order without ids."""
    return orders.withColumn("checkout", profile_key("customer_id", "guest_id"))


def aliases_by_checkout(aliases: DataFrame) -> DataFrame:
    """Return the aliases as a lookup table from `checkout` to `_owner`."""
    return aliases.select(guest_key("guest_id"), "profile_key").toDF(
        "checkout", "_owner"
    )


def attribute_checkouts(checkouts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the buyer's `profile_key` to a table with one row per `checkout`."""
    joined = checkouts.join(aliases_by_checkout(aliases), "checkout", "left")
    return joined.withColumn("profile_key", coalesce("_owner", "checkout")).drop(
        "_owner"
    )


def attribute_orders(
    orders: DataFrame, aliases: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Add each order's `profile_key` and attribution `route`: customer, alias, guest or none.

    If the alias table is too large to broadcast, only the guest orders are shuffled for the join.
    """
    keyed_orders = with_checkout(orders)
    alias_lookup = aliases_by_checkout(aliases)
    if fits_broadcast(alias_lookup):
        joined = keyed_orders.join(alias_lookup, "checkout", "left")
    else:
        guest_orders = keyed_orders.where(is_guest_order())
        other_orders = keyed_orders.where(~is_guest_order())
        guest_joined = skew_join(
            guest_orders,
            alias_lookup,
            "checkout",
            "left",
            spread_by="id",
            counts=counts,
        )
        joined = union_by_name([guest_joined, other_orders])
    route = (
        when(is_present("customer_id"), "customer")
        .when(isnotnull("_owner"), "alias")
        .when(isnotnull("checkout"), "guest")
        .otherwise("none")
    )
    attributed = joined.withColumns(
        {"profile_key": coalesce("_owner", "checkout"), "route": route}
    )
    return attributed.drop("checkout", "_owner")


def buyer_orders(
    orders: DataFrame, aliases: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Keep orders with a buyer id and add `profile_key`, whether or not that profile exists."""
    with_buyer = orders.where(is_present("customer_id") | is_present("guest_id"))
    return attribute_orders(with_buyer, aliases, counts).drop("route")


def read_buyer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders and customers from `data_dir` and return their `buyer_orders`."""
    orders, customers = read_tables(spark, data_dir, "shop_orders", "shop_customers")
    return buyer_orders(orders, guest_aliases(customers))


def find_orphans(
    orders: DataFrame, customers: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Return the orders that match no profile, each with a `reason`.

    Every id in a customer row resolves to a profile, so aliases are not needed. If there are too
    many ids to broadcast, the few unknown checkouts are computed first and used to filter orders.
    """
    keyed_orders = with_checkout(orders)
    known_keys = customers.select(
        _explode_profile_keys("id").alias("checkout")
    ).distinct()
    if fits_broadcast(known_keys):
        orphans = keyed_orders.join(known_keys, "checkout", "left_anti")
    else:
        counts = keyed_orders.groupBy("checkout").count() if counts is None else counts
        join_key = coalesce("checkout", lit("")).alias("key")
        unknown_keys = materialize(
            counts.join(known_keys, "checkout", "left_anti").select(join_key, "count")
        )
        candidates = keyed_orders.select(
            "id", "customer_id", "guest_id", "checkout", join_key
        )
        orphans = skew_join(
            candidates,
            unknown_keys,
            "key",
            "left_semi",
            spread_by="id",
            counts=unknown_keys,
        )
    reason = (
        when(isnull("checkout"), "no_ids")
        .when(is_account_key("checkout"), "unknown_customer")
        .otherwise("unknown_guest")
    )
    return orphans.select(
        col("id").alias("order_id"),
        "customer_id",
        "guest_id",
        col("checkout").alias("profile_key"),
        reason.alias("reason"),
    )


def require_no_orphans(orphans: DataFrame) -> None:
    """Raise `OrphanOrdersError` if there are any orphan orders."""
    count, example_id = orphans.agg(F.count("*"), F.min("order_id")).first()
    if count:
        raise OrphanOrdersError(
            f"{count} orders belong to no profile, such as order {example_id}"
        )


def match_on_either_id(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join orders to all customer rows that share their account id or their guest id.

    Spark would plan an OR condition as a nested loop join. Instead, explode both sides to one row
    per id, run a single equi-join and union the result with the unmatched orders.
    """

    def explode_join_keys(
        df: DataFrame, row_id: Column, account_id_col: str, output_col: str
    ) -> DataFrame:
        composite_key = concat(
            account_key(account_id_col), guest_key("guest_id")
        ).alias(output_col)
        return df.select(
            row_id, composite_key, _explode_profile_keys(account_id_col).alias("key")
        )

    order_keys = explode_join_keys(
        orders, col("id").alias("order_id"), "customer_id", "ours"
    )
    customer_keys = explode_join_keys(
        customers, col("seq").alias("customer_seq"), "id", "theirs"
    )
    counts = order_keys.groupBy("key").count()
    spread_options = {"spread_left": "order_id", "spread_right": "customer_seq"}
    joined = grid_join(
        order_keys, customer_keys, "key", **spread_options, left_counts=counts
    )
    both_ids_match = coalesce(col("ours") == col("theirs"), lit(False))
    match_type = (
        when(both_ids_match, "both")
        .when(is_account_key("key"), "customer")
        .otherwise("guest")
    )
    matched = joined.where(is_account_key("key") | ~both_ids_match).withColumn(
        "matched_on", match_type
    )
    unmatched = orders
    known_keys = customer_keys.select("key").distinct()
    for join_key in (account_key("customer_id"), guest_key("guest_id")):
        # Replace null keys with a unique, non-matching placeholder to avoid skew.
        keyed_orders = unmatched.withColumn(
            "key", coalesce(join_key, concat(lit("none"), "id"))
        )
        unmatched = skew_join(
            keyed_orders, known_keys, "key", "left_anti", spread_by="id", counts=counts
        )
    unmatched_rows = unmatched.select(
        col("id").alias("order_id"), lit("none").alias("matched_on")
    )
    return union_by_name([matched, unmatched_rows]).select(
        "order_id", "customer_seq", "matched_on"
    )


def measure_ranking_sensitivity(customers: DataFrame, counts: DataFrame) -> DataFrame:
    """Measure, per `profile_key`, how much the result depends on the ranking of customer rows.

    `possible_emails` counts the distinct emails in its rows. An account gets `max_orders` if its
    rows rank last, so that all of its guest ids resolve to it, and `min_orders` if they rank first.
    """
    guest_links = (
        customers.select(guest_key("guest_id"), account_key("id"))
        .toDF("checkout", "profile_key")
        .dropna()
        .distinct()
    )
    account_counts = guest_links.groupBy("checkout").agg(
        F.count("*").alias("claimants")
    )
    checkout_stats = counts.join(account_counts, "checkout", "left")
    direct_counts = checkout_stats.where(isnull("claimants")).withColumnRenamed(
        "checkout", "profile_key"
    )
    alias_counts = skew_join(
        guest_links, checkout_stats, "checkout", spread_by="profile_key"
    )
    emails = keyed_customers(customers).select(
        "profile_key", struct("email").alias("email")
    )
    unambiguous_count = when(or_zero("claimants") <= 1, col("count"))
    return (
        union_by_name([emails.distinct(), direct_counts, alias_counts])
        .groupBy("profile_key")
        .agg(
            F.count("email").alias("possible_emails"),
            or_zero(F.sum(unambiguous_count)).alias("min_orders"),
            or_zero(F.sum("count")).alias("max_orders"),
        )
        .where(col("possible_emails") > 0)
    )


def _explode_profile_keys(account_id_col: str) -> Column:
    """Explode the account key and guest key into separate rows, skipping nulls."""
    return explode(
        array_compact(array(account_key(account_id_col), guest_key("guest_id")))
    )
