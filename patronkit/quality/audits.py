"""Audit the profile rules for excluded payments, alias conflicts and misleading tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from patronkit.functions.keys import account_key, key_kind
from patronkit.functions.statuses import is_payable
from patronkit.functions.values import (
    is_present,
    money_sum,
    named_map,
    null_if_empty,
    or_zero,
    parse_leading_integer,
)
from patronkit.operators.combining import with_subtotals
from patronkit.operators.joins import skew_join
from patronkit.profiles.build import TAG_ATTRIBUTES
from patronkit.profiles.customers import (
    get_latest_customers,
    with_export_order,
    profile_keys,
)
from patronkit.profiles.identity import attribute_orders, guest_aliases, is_guest_order
from patronkit.profiles.metrics import with_promoters


def reconcile_payments(
    orders: DataFrame, customers: DataFrame, promoters: DataFrame
) -> DataFrame:
    """Total payable orders and amounts by `fate`: orphan, no_promoter, null_total or reported."""
    payable_orders = attribute_orders(
        orders.where(is_payable()), guest_aliases(customers)
    )
    buyer_totals = (
        with_promoters(payable_orders, promoters)
        .groupBy("profile_key", "promoted")
        .agg(
            count("*").alias("num_orders"),
            F.sum("payment").alias("exact_amount"),
            F.sum(parse_leading_integer("payment")).alias("whole_amount"),
            bool_or(col("payment").isNull()).alias("spoilt"),
        )
    )
    known_keys = profile_keys(customers).withColumn("known", lit(True))
    outcome = (
        when(col("known").isNull(), "orphan")
        .when(~col("promoted"), "no_promoter")
        .when(col("spoilt"), "null_total")
        .otherwise("reported")
    )
    return (
        buyer_totals.join(known_keys, "profile_key", "left")
        .groupBy(outcome.alias("fate"))
        .agg(
            F.sum("num_orders").alias("num_orders"),
            money_sum("exact_amount").alias("exact_amount"),
            or_zero(F.sum("whole_amount")).alias("whole_amount"),
        )
    )


def find_alias_conflicts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Find guest ids linked to multiple profiles, with the resolved key and guest order count."""
    account = col("account")
    conflicts = (
        with_export_order(customers)
        .where(is_present("guest_id"))
        .groupBy("guest_id", account_key("id").alias("account"))
        .agg(F.max("seq").alias("seq"))
        .groupBy("guest_id")
        .agg(
            count(account).alias("accounts"),
            bool_or(account.isNull()).alias("has_guest_profile"),
            max_by(account, when(account.isNotNull(), col("seq"))).alias("winner_key"),
        )
        .where(col("accounts") + col("has_guest_profile").cast("int") > 1)
    )
    guest_order_counts = orders.where(is_guest_order()).groupBy("guest_id").count()
    joined = conflicts.join(guest_order_counts, "guest_id", "left")
    return joined.withColumn("guest_orders", or_zero("count")).drop("count")


def audit_project_slugs(details: DataFrame) -> DataFrame:
    """Check each project for missing, multiple or shared slugs and for embedded tag separators."""
    slug, tickets = col("slug"), col("tickets")
    slug_counts = (
        details.where(col("project_id").isNotNull())
        .groupBy("project_id", null_if_empty("project_slug").alias("slug"))
        .agg(count("*").alias("tickets"))
    )
    shared_slugs = (
        slug_counts.groupBy("slug")
        .agg((count("*") > 1).alias("shared"))
        .where("shared")
    )
    return (
        skew_join(slug_counts, shared_slugs, "slug", "left", spread_by="project_id")
        .groupBy("project_id")
        .agg(
            F.sum(tickets).alias("tickets"),
            or_zero(F.sum(when(slug.isNull(), tickets))).alias("unnamed"),
            count(slug).alias("num_slugs"),
            min_by(slug, when(slug.isNotNull(), struct(-tickets, slug))).alias(
                "main_slug"
            ),
            (count_if(slug.contains(",")) > 0).alias("has_comma"),
            (count("shared") > 0).alias("is_shared"),
        )
    )


def find_oversized_tags(profiles: DataFrame, max_length: int) -> DataFrame:
    """Find the tag strings in built profiles that exceed `max_length` characters."""
    lengths = {name: length(col("custom_attributes")[name]) for name in TAG_ATTRIBUTES}
    exploded_lengths = explode(named_map(lengths)).alias("attribute", "characters")
    return profiles.select("profile_key", exploded_lengths).where(
        col("characters") > max_length
    )


def summarize_reachability(customers: DataFrame) -> DataFrame:
    """Count profiles by available contact channel per kind and locale, with subtotals."""
    has_email = is_present("email")
    has_phone = is_present("mobile")
    conditions = {
        "profiles": lit(True),
        "email_only": has_email & ~has_phone,
        "phone_only": has_phone & ~has_email,
        "email_and_phone": has_email & has_phone,
        "unreachable": ~has_email & ~has_phone,
    }
    locale = coalesce(null_if_empty("locale"), lit("unknown"))
    counts = (
        get_latest_customers(customers)
        .groupBy(key_kind().alias("kind"), locale.alias("locale"))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    totals = [or_zero(F.sum(name)).alias(name) for name in conditions]
    return with_subtotals(counts, "kind", "locale", *totals)
