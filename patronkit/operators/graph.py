"""Connected components by iterative graph contraction.

Each iteration assigns every node to the member of its neighbourhood with the lowest hash, then
rewrites the edges to connect those leaders. This shrinks the graph by a constant factor regardless
of topology, so even long chains need only O(log n) iterations, each cheaper than the last
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from patronkit.operators.joins import skew_join
from patronkit.storage.workspace import materialize

_JOINS_PER_PLAN = 6


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`.

    The component ID is an arbitrary but deterministic node of that component. Self-loops and edges
    with a null endpoint are ignored.
    """
    edges = materialize(_distinct_edges(edge_list))
    leader_mappings = []
    while True:
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders.drop("count"))
        edges = materialize(_contract_edges(edges, leaders))
        if edges.isEmpty():
            break

    labels = leader_mappings.pop().toDF("node", "component")
    for step, leaders in enumerate(reversed(leader_mappings), 1):
        if step % _JOINS_PER_PLAN == 0:
            labels = materialize(labels)
        leader_labels = labels.toDF("leader", "component")
        labels = skew_join(
            leaders, leader_labels, "leader", "left", spread_by="node"
        ).select("node", coalesce("component", "leader").alias("component"))
    return materialize(labels)


def _distinct_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.toDF("a", "b").where(col("a") != col("b"))
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's degree (`count`) and `leader`, the lowest-hash node in its neighbourhood."""
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("leader"), count("*").alias("count"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        leader_lookup = leaders.toDF(endpoint, f"leader_{endpoint}", "count")
        edges = skew_join(
            edges,
            leader_lookup.drop("count"),
            endpoint,
            spread_by=other_endpoint,
            counts=leader_lookup,
        )
    return _distinct_edges(edges.select("leader_a", "leader_b"))
