"""Find projects with similar audiences using a set similarity join with prefix filtering.

Buyers are sorted by ascending number of projects purchased. If two audiences have a Jaccard
similarity of at least t, their overlap is at least t of the larger and 2t / (1 + t) of the smaller,
so their first shared buyer falls in a prefix of both (Xiao, Wang, Lin and Yu, 2008). Candidate
pairs are generated only from these prefixes. A box office or reseller sorts last in every audience
and generates no candidates, but still counts toward a pair's exact similarity.

Candidate generation is still quadratic in the number of audiences that have the same buyer in
their prefix, which at t = 0.5 is the first third.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct

from patronkit.operators.joins import grid_join, skew_join
from patronkit.operators.sequences import PrecedingSum, scan
from patronkit.storage.workspace import materialize

PAIR_COLUMNS = ["project_a", "project_b"]
_ROUNDING_TOLERANCE = 1e-6


def find_similar_audiences(
    purchases: DataFrame,
    min_buyers: int = 10,
    search_threshold: float = 0.5,
    report_threshold: float = 0.3,
) -> DataFrame:
    """Return similar project pairs with their exact `shared_buyers` and `jaccard`.

    Every pair at or above `search_threshold` is found. Less similar candidates are also returned if
    they reach `report_threshold`. `purchases` must have distinct (`profile_key`, `project_id`) rows.
    """
    purchases = materialize(purchases)
    candidates = materialize(
        _filter_candidate_pairs(
            find_prefix_matches(purchases, min_buyers, search_threshold),
            search_threshold,
        )
    )
    candidate_buyers = grid_join(
        purchases.withColumnRenamed("project_id", "project_a"),
        candidates,
        "project_a",
        spread_left="profile_key",
        spread_right="project_b",
    )
    purchases_b = purchases.withColumnRenamed("project_id", "project_b")
    overlap = col("shared_buyers")
    return (
        candidate_buyers.join(purchases_b, ["project_b", "profile_key"], "left_semi")
        .groupBy(*PAIR_COLUMNS, "both_sizes")
        .agg(count("*").alias("shared_buyers"))
        .select(
            *PAIR_COLUMNS,
            overlap,
            (overlap / (col("both_sizes") - overlap)).alias("jaccard"),
        )
        .where(col("jaccard") >= report_threshold)
    )


def find_prefix_matches(
    purchases: DataFrame, min_buyers: int, threshold: float
) -> DataFrame:
    """Return one row per buyer shared by the prefixes of a `smaller` and a `larger` audience."""
    members = purchases
    key_cols = ["project_id", "profile_key"]
    for key, count_col in zip(key_cols, ("size", "breadth"), strict=True):
        counts = materialize(purchases.groupBy(key).count())
        members = skew_join(
            members, counts.toDF(key, count_col), key, spread_by=key_cols, counts=counts
        )
    members = materialize(members.where(col("size") >= min_buyers))
    ranked = scan(
        members, "project_id", ["breadth", "profile_key"], rank=PrecedingSum(lit(1))
    )
    remaining = (col("size") - col("rank")).alias("remaining")

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return remaining >= min_overlap_ratio * col("size") - _ROUNDING_TOLERANCE

    prefixes = materialize(ranked.where(is_in_prefix(threshold) & (col("breadth") > 1)))
    audience = struct("size", "project_id", remaining)
    short_prefixes = prefixes.where(is_in_prefix(2 * threshold / (1 + threshold)))
    return grid_join(
        short_prefixes.select("profile_key", audience.alias("smaller")),
        prefixes.select("profile_key", audience.alias("larger")),
        "profile_key",
        spread_left="smaller",
        spread_right="larger",
    ).where(col("smaller") < col("larger"))


def _filter_candidate_pairs(prefix_matches: DataFrame, threshold: float) -> DataFrame:
    """Keep pairs that would reach `threshold` if all buyers after their last match were shared."""
    project_cols = ["smaller.project_id", "larger.project_id"]
    max_overlap = col("most_shared")
    return (
        prefix_matches.groupBy(
            least(*project_cols).alias("project_a"),
            greatest(*project_cols).alias("project_b"),
            (col("smaller.size") + col("larger.size")).alias("both_sizes"),
        )
        .agg(
            (
                count("*") + F.min(least("smaller.remaining", "larger.remaining")) - 1
            ).alias("most_shared")
        )
        .where(
            max_overlap
            >= threshold * (col("both_sizes") - max_overlap) - _ROUNDING_TOLERANCE
        )
        .select(*PAIR_COLUMNS, "both_sizes")
    )
