"""Change data capture (CDC) log of order inserts, updates and deletes since the export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from patronkit.operators.combining import union_by_name
from patronkit.operators.ranking import latest_per_key


def is_delete() -> Column:
    """Return whether a change is a delete. Any other operation is a full-row upsert."""
    return col("op") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest `change_id` per order, regardless of arrival time."""
    return latest_per_key(changes, "id", "change_id")


def get_upserted_orders(latest_changes: DataFrame) -> DataFrame:
    """Return the orders inserted or updated by `latest_changes`, with their `last_change_id`."""
    upserts = latest_changes.where(~is_delete()).drop("op", "changed_at")
    return upserts.withColumnRenamed("change_id", "last_change_id")


def apply_changes(orders: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge `latest_changes` into `orders`. `last_change_id` is null for unchanged orders."""
    return union_by_name(
        [
            orders.join(latest_changes, "id", "left_anti"),
            get_upserted_orders(latest_changes),
        ]
    )
