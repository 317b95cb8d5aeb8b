"""Buyer audiences by category. Inputs are buyer orders with one row per order and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    md5,
    sort_array,
)

from patronkit.functions.values import money_sum
from patronkit.operators.ranking import top_per_key
from patronkit.storage.tables import Table
from patronkit.storage.workspace import materialize

_AUDIENCE_SCHEMA = (
    "category_slug string, profile_key string, email string, num_orders bigint, "
    "last_order_at timestamp_ntz, slug_hash string"
)


def build_category_audiences(
    category_orders: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each `category_slug`'s profiles with their order count and last order time in it."""
    return (
        category_orders.groupBy("category_slug", "profile_key")
        .agg(count("*").alias("num_orders"), F.max("created_at").alias("last_order_at"))
        .join(profiles.select("profile_key", "email"), "profile_key")
        .select("category_slug", "profile_key", "email", "num_orders", "last_order_at")
    )


class AudienceStore:
    """Audience table partitioned by category.

    The partition key is a hash of the slug, because slugs may differ only in case or contain
    characters that are unsafe in file paths.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = Table(spark, folder)

    def publish(self, members: DataFrame) -> DataFrame:
        """Overwrite all audiences and return them as read back from storage."""
        hashed = members.withColumn("slug_hash", md5("category_slug"))
        # Rebalance to write one file per small audience and split large ones across tasks.
        rebalanced = hashed.hint("rebalance", "slug_hash")
        return self._table.publish(rebalanced, partition_by=["slug_hash"]).drop(
            "slug_hash"
        )

    def read(self, slug: str) -> DataFrame:
        """Read one category's audience, using partition pruning to skip the others."""
        audiences = self._table.read(_AUDIENCE_SCHEMA)
        return audiences.where(col("slug_hash") == md5(lit(slug))).drop("slug_hash")


def compute_audience_overlap(buyer_categories: DataFrame) -> DataFrame:
    """Compute shared buyers and lift per category pair from (`profile_key`, `category_id`) rows.

    The category list is small and fixed, which bounds each buyer's category set. Buyers with the
    same set are pre-aggregated before the set is exploded into pairs.
    """
    category_sets = materialize(
        buyer_categories.groupBy("profile_key")
        .agg(sort_array(collect_set("category_id")).alias("mix"))
        .groupBy("mix")
        .agg(count("*").alias("buyers"))
    )
    exploded = category_sets.withColumn("category_a", explode("mix"))
    audience_sizes = exploded.groupBy("category_a").agg(
        F.sum("buyers").alias("buyers_a")
    )
    total_buyers = category_sets.agg(F.sum("buyers")).scalar()
    lift = col("buyers_both") / col("buyers_a") * total_buyers / col("buyers_b")
    return (
        exploded.withColumn("category_b", explode("mix"))
        .where(col("category_a") < col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("buyers").alias("buyers_both"))
        .join(audience_sizes, "category_a")
        .join(audience_sizes.toDF("category_b", "buyers_b"), "category_b")
        .select("category_a", "category_b", "buyers_a", "buyers_b", "buyers_both")
        .withColumn("lift", lift)
    )


def get_top_spenders(category_orders: DataFrame, n: int) -> DataFrame:
    """Return the top `n` buyers by spend in each category."""
    spend = category_orders.groupBy("category_id", "profile_key").agg(
        money_sum("payment").alias("spend"), count("*").alias("num_orders")
    )
    ranked = top_per_key(spend, "category_id", [desc("spend"), "profile_key"], n)
    return ranked.select("category_id", "place", "profile_key", "spend", "num_orders")
