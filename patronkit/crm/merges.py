"""Merge strategies for CRM records, which are unique on `profile_key`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from patronkit.functions.keys import extract_account_id, guest_key
from patronkit.functions.tags import merge_tags, collect_sorted_tags
from patronkit.functions.values import null_if_empty
from patronkit.operators.combining import union_by_name

CONTACT_FIELDS = ("name", "email", "phone")


def add_tags(records: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Prepend `new_tags`, given as distinct (`profile_key`, tag) rows, to the existing `tags`."""
    grouped = new_tags.toDF("profile_key", "tag").groupBy("profile_key")
    joined = records.join(
        grouped.agg(collect_sorted_tags("tag").alias("_new")), "profile_key", "left"
    )
    return joined.withColumn("tags", merge_tags("_new", "tags")).drop("_new")


def get_latest_contact_fields(feed_lines: DataFrame) -> DataFrame:
    """Return the latest non-null value of each contact field per key, along with `num_lines`."""
    latest_values = [
        max_by(field, when(col(field).isNotNull(), col("line_id"))).alias(field)
        for field in CONTACT_FIELDS
    ]
    return feed_lines.groupBy("profile_key").agg(
        *latest_values, count("*").alias("num_lines")
    )


def upsert_contact_fields(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite contact fields with non-null `updates`, inserting records for new keys."""
    nested_updates = updates.select(
        "profile_key", struct(*CONTACT_FIELDS).alias("_patch")
    )
    merged_fields = {
        field: coalesce(col("_patch")[field], field) for field in CONTACT_FIELDS
    }
    user_id = when(col("_stored"), col("user_id")).otherwise(extract_account_id())
    return (
        records.withColumn("_stored", lit(True))
        .join(nested_updates, "profile_key", "full")
        .withColumns({**merged_fields, "user_id": user_id})
        .select(*records.columns)
    )


def retired_guests(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map the record of each now-registered guest (`retired_key`) to its account (`new_key`)."""
    key_mapping = aliases.select(
        guest_key("guest_id").alias("retired_key"), col("profile_key").alias("new_key")
    )
    return key_mapping.join(
        records.select(col("profile_key").alias("retired_key")), "retired_key"
    )


def merge_guest_records(records: DataFrame, retired_guests: DataFrame) -> DataFrame:
    """Merge retired guest records into their account records, creating any that are missing.

    Purchase counts are summed and tags are unioned. Every other field takes the first non-empty
    value, checking the account record first and then the guest records in key order. Records not
    involved in a merge are unchanged.
    """
    affected_keys = explode(array("retired_key", "new_key")).alias("profile_key")
    key_mapping = retired_guests.select(affected_keys, "new_key").distinct()
    rekeyed = (
        records.join(key_mapping, "profile_key")
        .withColumnRenamed("profile_key", "old_key")
        .withColumnRenamed("new_key", "profile_key")
        .withColumn("moved", col("old_key") != col("profile_key"))
    )

    def first_non_empty(field: str) -> Column:
        value = null_if_empty(field)
        return min_by(value, when(value.isNotNull(), struct("moved", "old_key")))

    merged = rekeyed.groupBy("profile_key").agg(
        coalesce(first_non_empty("user_id"), extract_account_id()).alias("user_id"),
        *(first_non_empty(field).alias(field) for field in CONTACT_FIELDS),
        struct(
            first_non_empty("custom_attributes.guest_id").alias("guest_id"),
            F.sum("custom_attributes.purchase_times").alias("purchase_times"),
        ).alias("custom_attributes"),
        F.max(when(~col("moved"), col("tags"))).alias("tags"),
    )
    guest_tags = (
        rekeyed.where("moved").select("profile_key", explode("tags")).distinct()
    )
    return union_by_name(
        [
            records.join(key_mapping, "profile_key", "left_anti"),
            add_tags(merged, guest_tags),
        ]
    )
