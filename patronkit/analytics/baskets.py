"""Market basket analysis: find the projects most often bought in the same order.

Pairs are enumerated only within small orders, which bounds the fan-out per ticket row. Projects
that appear in the same large orders form one group, which is joined to candidate partners only
until its top partners are final. The result is always exact. The cost is quadratic only in the
number of distinct groups that have too few partners appearing in all of their large orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from patronkit.operators.combining import union_by_name
from patronkit.operators.joins import grid_join, skew_join
from patronkit.operators.ranking import top_per_key
from patronkit.operators.sequences import PrecedingSum, scan
from patronkit.profiles.purchases import distinct_order_items
from patronkit.storage.workspace import materialize

PAIR_COLUMNS = ["project_id", "other_project_id"]
MAX_SMALL_ORDER_SIZE = 64
INITIAL_PARTNER_BLOCK_SIZE = 64


def get_top_co_purchased_projects(
    details: DataFrame,
    n: int,
    min_shared_orders: int = 2,
    largest_small: int = MAX_SMALL_ORDER_SIZE,
) -> DataFrame:
    """Return each project's top `n` partners by `shared_orders`, with their `confidence`."""
    items = distinct_order_items(details)
    project_counts = materialize(
        items.groupBy("project_id").count().where(col("count") >= min_shared_orders)
    )
    items = skew_join(
        items,
        project_counts,
        "project_id",
        "left_semi",
        spread_by="id",
        counts=project_counts,
    )
    order_sizes = items.groupBy("id").count().where(col("count") > 1)
    items_with_size = materialize(
        skew_join(items, order_sizes, "id", spread_by="project_id", counts=order_sizes)
    )
    small_orders = items_with_size.where(col("count") <= largest_small).drop("count")
    large_orders = items_with_size.where(col("count") > largest_small).drop("count")

    pairs = _count_pairs(
        small_orders.join(small_orders.toDF("id", "other_project_id"), "id")
    )
    if not large_orders.isEmpty():
        pairs = materialize(pairs)
        combined = union_by_name(
            [
                pairs,
                _count_shared_large_orders(
                    large_orders, pairs.select(*PAIR_COLUMNS), n
                ),
            ]
        )
        pairs = combined.groupBy(*PAIR_COLUMNS).agg(
            F.sum("shared_orders").alias("shared_orders")
        )

    frequent_pairs = pairs.where(col("shared_orders") >= min_shared_orders)
    confidence = col("shared_orders") / col("count")
    return (
        top_per_key(frequent_pairs, "project_id", _partner_sort_order(), n)
        .join(project_counts, "project_id")
        .withColumn("confidence", confidence)
        .select(
            "project_id", "place", "other_project_id", "shared_orders", "confidence"
        )
    )


def _count_pairs(co_occurrences: DataFrame) -> DataFrame:
    non_self_pairs = co_occurrences.where(col("project_id") != col("other_project_id"))
    return non_self_pairs.groupBy(*PAIR_COLUMNS).agg(count("*").alias("shared_orders"))


def _count_shared_large_orders(
    large_orders: DataFrame, known_pairs: DataFrame, n: int
) -> DataFrame:
    """Count shared large orders for every pair that could rank in a project's top `n`.

    Projects that appear in exactly the same large orders tie as partners unless a small order
    separates them, and ties are broken by lowest id. Only the first n + 1 of a group can therefore
    reach any top n on large orders alone. Pairs that share a small order are looked up separately.
    """
    order_set_hash = struct(
        *(bit_xor(xxhash64("id", lit(seed))).alias(f"hash_{seed}") for seed in (1, 2))
    )
    projects = materialize(
        large_orders.groupBy("project_id").agg(
            count("*").alias("orders"), order_set_hash.alias("kin")
        )
    )
    top_partners = _get_top_partners_per_group(large_orders, projects, n + 1)
    top_partner_pairs = (
        skew_join(projects, top_partners, "kin", spread_by="project_id")
        .where(col("project_id") != col("other_project_id"))
        .select(*PAIR_COLUMNS, "shared_orders")
    )

    weights = projects.select("project_id", struct("orders", "project_id"))
    for side, other_side in (PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
        side_weights = weights.toDF(side, f"{side}_weight")
        known_pairs = skew_join(known_pairs, side_weights, side, spread_by=other_side)
    weight_cols = [f"{side}_weight" for side in PAIR_COLUMNS]
    oriented_pairs = known_pairs.select(
        *PAIR_COLUMNS,
        least(*weight_cols)["project_id"].alias("rarer"),
        greatest(*weight_cols)["project_id"].alias("commoner"),
    )
    rarer_project_orders = large_orders.toDF("id", "rarer")
    candidates = grid_join(
        materialize(oriented_pairs),
        rarer_project_orders,
        "rarer",
        spread_left=PAIR_COLUMNS,
        spread_right="id",
    )
    co_occurrences = skew_join(
        candidates,
        large_orders.toDF("id", "commoner"),
        ["id", "commoner"],
        "left_semi",
        spread_by=PAIR_COLUMNS,
    )
    return union_by_name([top_partner_pairs, _count_pairs(co_occurrences)]).distinct()


def _get_top_partners_per_group(
    large_orders: DataFrame, projects: DataFrame, n: int
) -> DataFrame:
    """Return each `kin` group's top `n` projects by shared large orders, including its own members.

    Partners are processed in ascending id order, in exponentially growing blocks. A group stops
    early once `n` partners appear in all of its orders, since later partners could at best tie and
    would lose the tie-break.
    """
    representatives = materialize(top_per_key(projects, "kin", ["project_id"], n))
    with_constant_key = representatives.withColumn("all", lit(0))
    ranked = materialize(
        scan(with_constant_key, "all", "project_id", rank=PrecedingSum(lit(1)))
    )
    candidates = materialize(
        skew_join(large_orders, ranked, "project_id", spread_by="id")
    )
    pending_groups = candidates.where(col("place") == 1).select("id", "kin", "orders")
    top_partners = []
    start = 0
    end = INITIAL_PARTNER_BLOCK_SIZE
    total = representatives.count()
    while start < total and not pending_groups.isEmpty():
        block = candidates.where(col("rank").between(start, end - 1))
        partners = block.select("id", col("project_id").alias("other_project_id"))
        co_occurrences = grid_join(
            pending_groups,
            partners,
            "id",
            spread_left="kin",
            spread_right="other_project_id",
        )
        shared_counts = co_occurrences.groupBy("kin", "orders", "other_project_id").agg(
            count("*").alias("shared_orders")
        )
        top_partners = [
            materialize(
                top_per_key(
                    union_by_name([shared_counts, *top_partners]),
                    "kin",
                    _partner_sort_order(),
                    n,
                )
            )
        ]
        completed_groups = (
            top_partners[0]
            .where(f"place = {n} AND shared_orders = orders")
            .select("kin")
        )
        pending_groups = materialize(
            skew_join(
                pending_groups, completed_groups, "kin", "left_anti", spread_by="id"
            )
        )
        start, end = end, 2 * end
    return top_partners[0].select("kin", "other_project_id", "shared_orders")


def _partner_sort_order() -> list[Column]:
    return [desc("shared_orders"), asc("other_project_id")]
