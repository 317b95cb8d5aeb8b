"""Suggest a project's category from its buyers' other purchases.

Each buyer has one vote per project, split across the categories of their other projects, so
high-volume accounts carry no extra weight. A project's own category links are excluded from its
votes, which makes agreement with those links a held-out quality metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    struct,
    when,
)

from patronkit.operators.joins import skew_join
from patronkit.operators.ranking import first_per_key
from patronkit.storage.workspace import materialize

# Votes are scaled to integers so that totals do not depend on summation order.
_VOTE_SCALE = 1_000_000


def suggest_categories(purchases: DataFrame, links: DataFrame) -> DataFrame:
    """Return a `suggested_category_id` per project in `purchases`, and whether its links agree.

    A project without votes falls back to the most common category among the other projects.
    `purchases` holds distinct (buyer, project) pairs and `links` distinct (project, category)
    pairs; the fixed list of categories bounds the row count per project and per buyer.
    """
    project_categories = links.groupBy("project_id").agg(
        collect_set("category_id").alias("own")
    )
    enriched_purchases = materialize(
        skew_join(
            purchases, project_categories, "project_id", "left", spread_by="profile_key"
        )
    )
    projects = enriched_purchases.select("project_id", "own").distinct()
    suggestion = coalesce("category_id", _most_common_category_excluding_self(projects))
    return (
        projects.join(_get_top_voted_category(enriched_purchases), "project_id", "left")
        .withColumn("has_category", col("own").isNotNull())
        .withColumn("suggested_category_id", suggestion)
        .withColumn(
            "agrees", when(col("has_category"), _is_linked_category(suggestion))
        )
        .drop("own", "category_id")
    )


def _is_linked_category(category: Column) -> Column:
    return coalesce(array_contains("own", category), lit(False))


def _get_top_voted_category(purchases: DataFrame) -> DataFrame:
    """Return the top-voted category for each project that received votes."""
    category_counts = (
        purchases.select("profile_key", explode("own").alias("category_id"))
        .groupBy("profile_key", "category_id")
        .agg(F.count("*").alias("in_category"))
    )
    other_counts = purchases.groupBy("profile_key").agg(
        (F.count("*") - 1).alias("others")
    )
    affinities = materialize(
        category_counts.join(other_counts.where(col("others") > 0), "profile_key")
    )
    others_in_category = col("in_category") - _is_linked_category(
        col("category_id")
    ).cast("int")
    votes = (
        skew_join(purchases, affinities, "profile_key", spread_by="project_id")
        .where(others_in_category > 0)
        .groupBy("project_id", "category_id")
        .agg(
            F.sum(ceil(_VOTE_SCALE * others_in_category / col("others"))).alias("votes")
        )
    )
    return first_per_key(votes, "project_id", [desc("votes"), "category_id"]).drop(
        "votes"
    )


def _most_common_category_excluding_self(projects: DataFrame) -> Column:
    """Return the most common category, excluding the row's own project; null if there is none."""
    counts = (
        projects.select(explode("own").alias("category_id"))
        .groupBy("category_id")
        .count()
    )
    # Excluding a project only lowers its own categories' counts, so the top max_links + 1 suffice.
    max_links = projects.agg(F.max(array_size("own"))).first()[0] or 0
    top_categories = counts.orderBy(desc("count"), "category_id").limit(max_links + 1)
    candidates = [
        struct(
            (_is_linked_category(lit(category)).cast("long") - count).alias(
                "shortfall"
            ),
            lit(category).cast("long").alias("category_id"),
        )
        for category, count in top_categories.collect()
    ]
    if not candidates:
        return lit(None)
    best = array_min(array(*candidates))
    return when(best["shortfall"] < 0, best["category_id"])
