"""Cluster transitively linked keys using connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    max_by,
    struct,
    when,
)

from patronkit.functions.keys import account_key, guest_key, is_account_key
from patronkit.matching.contacts import explode_contacts, filter_identifying_contacts
from patronkit.operators.combining import union_by_name
from patronkit.operators.graph import connected_components
from patronkit.operators.joins import skew_join
from patronkit.storage.workspace import materialize


def build_checkout_clusters(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cluster account and guest ids that appear in the same row, returning each id as a `node`."""
    key_pairs = union_by_name(
        df.select(
            account_key(id_col).alias("account"), guest_key("guest_id").alias("guest")
        )
        for df, id_col in ((customers, "id"), (orders, "customer_id"))
    )
    edges = materialize(key_pairs.distinct())
    nodes = (
        edges.select(explode(array("account", "guest")).alias("node"))
        .dropna()
        .distinct()
    )
    return _with_component_aggregates(
        nodes,
        edges,
        F.min("node").alias("cluster_key"),
        count("*").alias("cluster_size"),
        count_if(is_account_key("node")).alias("accounts"),
    )


def build_golden_records(profiles: DataFrame) -> DataFrame:
    """Return the surviving key and contact details of each profile's golden record.

    Profiles that share an identifying email or phone are treated as one person. Survivorship
    prefers accounts over guests, then newer rows over older ones.
    """
    contacts = materialize(filter_identifying_contacts(explode_contacts(profiles)))
    kinds = ("email", "phone")
    profile_contacts = contacts.groupBy("profile_key").agg(
        *(_max_contact_value(kind) for kind in kinds)
    )
    nodes = profiles.select(
        "profile_key", struct(is_account_key(), "seq").alias("rank")
    )
    rank = col("rank")
    records = _with_component_aggregates(
        nodes.join(profile_contacts, "profile_key", "left").withColumnRenamed(
            "profile_key", "node"
        ),
        contacts.select("profile_key", "first_key"),
        max_by("node", rank).alias("survivor_key"),
        count("*").alias("group_size"),
        *(max_by(k, when(col(k).isNotNull(), rank)).alias(f"best_{k}") for k in kinds),
    )
    return records.withColumnRenamed("node", "profile_key").drop("rank", *kinds)


def _max_contact_value(kind: str) -> Column:
    return F.max(when(col("contact_kind") == kind, col("contact_value"))).alias(kind)


def _with_component_aggregates(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add aggregates over each node's connected component. An isolated node is its own component."""
    members = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    component_stats = members.groupBy("component").agg(*aggregates)
    return skew_join(members, component_stats, "component", spread_by="node").drop(
        "component"
    )
