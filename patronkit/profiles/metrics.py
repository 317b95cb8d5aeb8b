"""Order counts, status counters, payment totals and promoters per buyer.

These are aggregated at the order grain, separately from the tags, whose joins cause fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    flatten,
    lit,
    lower,
    when,
)
from pyspark.sql.types import ArrayType

from patronkit.functions.statuses import (
    COUNTER_PREFIX,
    STATUS_BUCKETS,
    is_payable,
    status_bucket,
)
from patronkit.functions.values import (
    MONEY_TYPE,
    money_sum,
    alias_columns,
    or_zero,
    parse_leading_integer,
)
from patronkit.operators.joins import join_small_lookup
from patronkit.profiles.settings import DEFAULT_SETTINGS, ProfileSettings


def promoter_names(promoters: DataFrame, name_lists: bool = False) -> Column:
    """Return a promoter's names as a tag array. Single names are lower-cased; lists are not."""
    username = col("username")
    if isinstance(promoters.schema["username"].dataType, ArrayType):
        return username
    username_array = when(username.isNotNull(), array(lower(username)))
    return coalesce("usernames", username_array) if name_lists else username_array


def with_promoters(
    orders: DataFrame, promoters: DataFrame, how: str = "left", name_lists: bool = False
) -> DataFrame:
    """Add `promoted` and the promoter's `username` and `promoter_names` to orders."""
    promoter_lookup = promoters.select(
        col("id").alias("promoter_id"),
        lit(True).alias("promoted"),
        "username",
        promoter_names(promoters, name_lists).alias("promoter_names"),
    )
    joined = join_small_lookup(
        orders, promoter_lookup, "promoter_id", how, spread_by="id"
    )
    return joined.withColumn("promoted", col("promoted").isNotNull())


def promoted_orders(orders: DataFrame, promoters: DataFrame) -> DataFrame:
    """Return the orders that have a known promoter, with the promoter's raw username."""
    return with_promoters(orders, promoters, "inner").select(
        "id",
        "customer_id",
        "guest_id",
        "status",
        "deleted_at",
        col("username").alias("promoter_username_string"),
        "payment",
    )


def status_counter_names(settings: ProfileSettings = DEFAULT_SETTINGS) -> list[str]:
    """Return the column names of the status counters."""
    return [COUNTER_PREFIX + bucket for bucket in settings.status_buckets]


def aggregate_order_metrics(
    orders: DataFrame,
    promoters: DataFrame | None,
    settings: ProfileSettings = DEFAULT_SETTINGS,
    by: str = "profile_key",
) -> DataFrame:
    """Compute order metrics per `by` key in a single aggregation with a map-side combine.

    The columns are `num_orders`, `promoted_orders`, `total_payment`, `bad_payments`, the status
    counters and the sorted set `promoters`, whose size is bounded by the promoter table.
    """
    is_eligible = col("promoted") if settings.require_promoter else lit(True)
    deleted_at = "deleted_at" if "deleted_at" in orders.columns else lit(None)
    payable = is_eligible & is_payable(settings.payable_statuses)
    exact_amount = col("payment").try_cast(MONEY_TYPE)
    amount = (
        parse_leading_integer("payment") if settings.truncate_payments else exact_amount
    )
    if promoters is None:
        null_names = lit(None).cast("array<string>")
        enriched = orders.withColumns(
            {"promoted": lit(False), "promoter_names": null_names}
        )
    else:
        enriched = with_promoters(
            orders, promoters, name_lists=settings.promoter_name_lists
        )
    order_facts = enriched.select(
        by,
        "promoted",
        "promoter_names",
        when(is_eligible, status_bucket(deleted_at)).alias("bucket"),
        when(payable, amount).alias("amount"),
        (payable & amount.isNull()).alias("bad_payment"),
    )

    bad_payment_count = count_if("bad_payment")
    bucket = col("bucket")
    names = _collect_distinct_names("promoter_names")
    metrics = {
        "num_orders": count("*"),
        "promoted_orders": count_if("promoted"),
        "total_payment": _sum_payments("amount", bad_payment_count, settings),
        "bad_payments": bad_payment_count,
        **{
            COUNTER_PREFIX + name: count_if(bucket == name)
            for name in settings.status_buckets
        },
        "promoters": names if settings.keep_null_tags else array_compact(names),
    }
    return order_facts.groupBy(by).agg(*alias_columns(metrics))


def merge_order_metrics(
    partial_metrics: DataFrame, settings: ProfileSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge partial `aggregate_order_metrics` results into one row per `profile_key`."""
    count_cols = (
        "num_orders",
        "promoted_orders",
        "bad_payments",
        *status_counter_names(settings),
    )
    return partial_metrics.groupBy("profile_key").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        _sum_payments("total_payment", F.sum("bad_payments"), settings).alias(
            "total_payment"
        ),
        _collect_distinct_names("promoters").alias("promoters"),
    )


def _sum_payments(
    amount_col: str, bad_payment_count: Column, settings: ProfileSettings
) -> Column:
    total = (
        or_zero(F.sum(amount_col))
        if settings.truncate_payments
        else money_sum(amount_col)
    )
    return total if settings.skip_bad_payments else when(bad_payment_count == 0, total)


def _collect_distinct_names(name_lists: str) -> Column:
    return array_sort(array_distinct(flatten(collect_set(name_lists))))


def status_attributes(orders: DataFrame, promoters: DataFrame) -> DataFrame:
    """Count promoted orders per buyer and status; `listed` flags statuses that have a counter."""
    bucket = col("bucket")
    return (
        with_promoters(orders, promoters, "inner")
        .groupBy("profile_key", coalesce(status_bucket(), lit("null")).alias("bucket"))
        .agg(count("*").alias("num_orders"))
        .select(
            "profile_key",
            concat(lit(COUNTER_PREFIX), bucket).alias("attribute"),
            "num_orders",
            bucket.isin(*STATUS_BUCKETS).alias("listed"),
        )
    )
