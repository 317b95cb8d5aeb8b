"""Project recommendations based on similar buyers' purchases.

Buyers are clustered with a mixture model: each cluster has its own project popularity distribution,
and a buyer is assigned to the cluster that maximises the likelihood of their purchases. They are
then recommended the cluster's most popular projects that they have not bought. Every step is linear
in the number of purchases: buyers are never cross joined with each other or the full catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    log,
    posexplode,
    sequence,
)

from patronkit.functions.values import or_zero
from patronkit.operators.joins import skew_join
from patronkit.operators.ranking import top_per_key
from patronkit.operators.sequences import PrecedingSum, scan
from patronkit.storage.workspace import materialize

NUM_CLUSTERS = 16
NUM_REFINEMENT_ITERATIONS = 2
# Smoothing weight for global popularity, so that no project has zero probability in a cluster.
GLOBAL_POPULARITY_WEIGHT = 1 / 3

_RANKS_PER_BLOCK = 256


def recommend(history: DataFrame, n: int) -> DataFrame:
    """Return each buyer's top `n` unpurchased projects.

    `history` holds distinct (`profile_key`, `project_id`) pairs. For a buyer with k purchases, only
    the cluster's top k + n projects need to be considered, so results are exact for the model.
    """
    history = materialize(history)
    assignments, popularity = _fit_buyer_clusters(history)
    scores = popularity.select(
        "project_id", posexplode("popularity").alias("taste", "score")
    )
    ranked = scan(
        scores.withColumn("descending", -col("score")),
        "taste",
        ["descending", "project_id"],
        rank=PrecedingSum(lit(1)),
    )
    candidates = skew_join(
        _generate_candidate_ranks(assignments, n),
        materialize(ranked.drop("descending")),
        ["taste", "rank"],
        spread_by="profile_key",
    )
    unpurchased = candidates.join(history, ["profile_key", "project_id"], "left_anti")
    top_n = top_per_key(unpurchased, "profile_key", ["rank"], n)
    return top_n.select("profile_key", "place", "project_id", "score")


def compute_hit_rate(
    recommendations: DataFrame, holdout_purchases: DataFrame
) -> DataFrame:
    """Return one row: `buyers` with recommendations, `hits` who bought one, and `hit_rate`."""
    purchases = holdout_purchases.withColumn("bought", lit(True))
    return (
        recommendations.join(purchases, ["profile_key", "project_id"], "left")
        .groupBy("profile_key")
        .agg((F.count("bought") > 0).alias("hit"))
        .agg(
            F.count("*").alias("buyers"),
            count_if("hit").alias("hits"),
            avg(col("hit").cast("double")).alias("hit_rate"),
        )
    )


def _generate_candidate_ranks(assignments: DataFrame, n: int) -> DataFrame:
    """Generate each buyer's first `owned` + `n` ranks, in blocks distributed across tasks."""
    max_rank = col("owned") + (n - 1)
    start = col("start")
    block = sequence(start, least(start + (_RANKS_PER_BLOCK - 1), max_rank))
    # Materialize because Spark's size estimate ignores explodes and could trigger a broadcast.
    return materialize(
        assignments.withColumn(
            "start", explode(sequence(lit(0), max_rank, lit(_RANKS_PER_BLOCK)))
        )
        .repartition("profile_key", "start")
        .select("profile_key", "taste", explode(block).alias("rank"))
    )


def _fit_buyer_clusters(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each buyer's cluster (`taste`) and each project's `popularity` per cluster.

    Clusters are initialised from the buyers of the best-selling projects.
    """
    best_sellers = (
        history.groupBy("project_id").count().orderBy(desc("count"), "project_id")
    )
    seeds = [row.project_id for row in best_sellers.take(NUM_CLUSTERS)] or [0]
    seed_index = array_position(lit(seeds), col("project_id")) - 1
    assignments = history.select("profile_key", seed_index.alias("taste")).where(
        col("taste") >= 0
    )
    popularity = _compute_cluster_popularity(history, assignments, len(seeds))
    for _ in range(NUM_REFINEMENT_ITERATIONS):
        assignments = materialize(_assign_clusters(history, popularity, len(seeds)))
        popularity = _compute_cluster_popularity(history, assignments, len(seeds))
    return assignments, popularity


def _compute_cluster_popularity(
    history: DataFrame, assignments: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute each project's share of purchases per cluster, smoothed with its global share."""
    cluster_id = col("taste")
    counts = materialize(
        skew_join(history, assignments, "profile_key", "left", spread_by="project_id")
        .groupBy("project_id")
        .agg(
            F.count("*").alias("overall"),
            array(*(count_if(cluster_id == i) for i in range(num_clusters))).alias(
                "in_group"
            ),
        )
    )
    cluster_counts = [col("in_group")[i] for i in range(num_clusters)]
    sum_exprs = [or_zero(F.sum(count)) for count in ("overall", *cluster_counts)]
    global_total, *cluster_totals = (
        max(total, 1) for total in counts.agg(*sum_exprs).first()
    )
    smoothed_shares = [
        count * ((1 - GLOBAL_POPULARITY_WEIGHT) / total)
        + col("overall") * (GLOBAL_POPULARITY_WEIGHT / global_total)
        for count, total in zip(cluster_counts, cluster_totals)
    ]
    return counts.select("project_id", array(*smoothed_shares).alias("popularity"))


def _assign_clusters(
    history: DataFrame, popularity: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each buyer's project count (`owned`) and maximum-likelihood cluster (`taste`)."""
    log_likelihoods = array(
        *(F.sum(log(col("popularity")[i])) for i in range(num_clusters))
    )
    best_cluster = array_position("fits", array_max("fits")) - 1
    return (
        skew_join(history, popularity, "project_id", spread_by="profile_key")
        .groupBy("profile_key")
        .agg(F.count("*").alias("owned"), log_likelihoods.alias("fits"))
        .select("profile_key", "owned", best_cluster.cast("int").alias("taste"))
    )
