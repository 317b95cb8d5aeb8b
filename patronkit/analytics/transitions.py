"""Order status transitions derived from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    when,
)

from patronkit.functions.statuses import status_label
from patronkit.functions.values import seconds_between
from patronkit.operators.joins import skew_join
from patronkit.operators.sequences import PreviousValue, scan
from patronkit.sources.changes import is_delete
from patronkit.storage.workspace import materialize

ABSENT = "(absent)"


def compute_status_transitions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute change count, order count and mean time since the previous change per transition."""
    state = when(is_delete(), ABSENT).otherwise(status_label())
    events = materialize(
        changes.select(
            "id", "change_id", "changed_at", state.alias("to_state")
        ).distinct()
    )
    with_previous = scan(
        events,
        "id",
        "change_id",
        before=PreviousValue(struct("to_state", "changed_at")),
    )
    snapshot = orders.select("id", status_label().alias("exported_state"))
    elapsed = seconds_between("before.changed_at", "changed_at")
    return (
        skew_join(with_previous, snapshot, "id", "left", spread_by="change_id")
        .withColumn(
            "from_state", coalesce("before.to_state", "exported_state", lit(ABSENT))
        )
        .where(col("from_state") != col("to_state"))
        .groupBy("from_state", "to_state")
        .agg(
            count("*").alias("transitions"),
            count_distinct("id").alias("num_orders"),
            try_divide(F.sum(elapsed).cast("double"), count(elapsed)).alias(
                "mean_seconds"
            ),
        )
    )
