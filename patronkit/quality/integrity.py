"""Data quality checks for missing keys, referential integrity and invalid values in shop tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from patronkit.functions.json_values import parse_json_object
from patronkit.functions.values import is_present, or_zero
from patronkit.operators.combining import union_by_name
from patronkit.sources.shop import Shop


def build_integrity_report(shop: Shop) -> DataFrame:
    """Return one row per `check_name` with `rows_checked` and `rows_failed`."""
    customers = shop.customers
    orders = shop.orders
    details = shop.details
    has_id, has_guest_id, has_customer_id = map(
        is_present, ("id", "guest_id", "customer_id")
    )
    has_invalid_tpps = (
        col("tpps").isNotNull()
        & parse_json_object("tpps", customers.sparkSession).isNull()
    )
    return union_by_name(
        [
            _count_check_failures(
                customers,
                customer_without_ids=count_if(~has_id & ~has_guest_id),
                customer_id_repeated=count_if(has_id)
                - count_distinct(when(has_id, col("id"))),
                tpps_not_object=count_if(has_invalid_tpps),
            ),
            _count_check_failures(
                orders,
                order_without_buyer=count_if(~has_customer_id & ~has_guest_id),
                null_payment=count_if(col("payment").isNull()),
            ),
            _count_check_failures(
                shop.promoters, null_username=count_if(col("username").isNull())
            ),
            _check_foreign_key(
                "unknown_customer",
                orders,
                "customer_id",
                customers,
                "id",
                has_customer_id,
            ),
            _check_foreign_key(
                "unknown_guest", orders, "guest_id", customers, "guest_id", has_guest_id
            ),
            _check_foreign_key(
                "order_without_promoter", orders, "promoter_id", shop.promoters, "id"
            ),
            _check_foreign_key("order_without_detail", orders, "id", details, "id"),
            _check_foreign_key("detail_without_order", details, "id", orders, "id"),
            _check_foreign_key(
                "detail_without_link", details, "project_id", shop.links, "project_id"
            ),
            _check_foreign_key(
                "link_without_category",
                shop.links,
                "category_id",
                shop.categories,
                "id",
            ),
        ]
    )


def _count_check_failures(
    df: DataFrame, checked_count: Column | None = None, **failure_counts: Column
) -> DataFrame:
    checked_count = count("*") if checked_count is None else checked_count
    check_results = [
        struct(
            lit(check_name).alias("check_name"),
            checked_count.alias("rows_checked"),
            failure_count.alias("rows_failed"),
        )
        for check_name, failure_count in failure_counts.items()
    ]
    return df.agg(array(*check_results).alias("lines")).select(inline("lines"))


def _check_foreign_key(
    check_name: str,
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str,
    condition: Column | None = None,
) -> DataFrame:
    """Count rows with no matching parent. Both sides are reduced to one row per join key first."""
    key_counts = child_df.groupBy(foreign_key).agg(count("*").alias("rows"))
    distinct_parents = parent_df.select(col(parent_key).alias("parent")).distinct()
    is_orphan = col("parent").isNull()
    orphan_count = when(
        is_orphan if condition is None else is_orphan & condition, col("rows")
    )
    joined = key_counts.join(
        distinct_parents, col(foreign_key) == col("parent"), "left"
    )
    return _count_check_failures(
        joined, or_zero(F.sum("rows")), **{check_name: or_zero(F.sum(orphan_count))}
    )
