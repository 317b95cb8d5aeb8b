"""Skew-resistant previous/next values, running totals and as-of joins per key.

A window partitioned by key sends all of a hot key's rows to one task. To avoid that, rows are first
split into range slices of roughly equal size. Windows run per key and slice, and a second window
over one summary row per slice propagates values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from patronkit.functions.json_values import to_lossless_json
from patronkit.functions.values import ColumnOrName, as_column, or_zero
from patronkit.operators.joins import ColumnNames, as_column_list, skew_join
from patronkit.operators.sizing import get_shuffle_partitions
from patronkit.storage.workspace import materialize

MAX_SLICES = 4_096
_SAMPLES_PER_SLICE = 20


def _preceding_rows_window(
    partition_by: Sequence[str], order_col: Column
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class SlicedWindowFunction(Protocol):
    """A window function that can be computed per slice and combined across slices."""

    value: ColumnOrName

    def over(
        self, value: ColumnOrName, partition_by: Sequence[str], order_col: str
    ) -> Column:
        """Return the window expression used for both a slice's rows and a key's slice summaries."""

    def summary(self, order_col: str) -> Column:
        """Return the per-slice aggregate to propagate to other slices."""

    def combine(self, within: Column, carryover: Column) -> Column:
        """Combine a row's result within its slice with the carryover from other slices."""


@dataclass(frozen=True)
class PreviousValue:
    """The nearest non-null `value` among a key's preceding rows."""

    value: ColumnOrName

    def over(
        self, value: ColumnOrName, partition_by: Sequence[str], order_col: str
    ) -> Column:
        return last(value, ignorenulls=True).over(
            _preceding_rows_window(partition_by, asc(order_col))
        )

    def summary(self, order_col: str) -> Column:
        return max_by(
            self.value, when(as_column(self.value).isNotNull(), col(order_col))
        )

    def combine(self, within: Column, carryover: Column) -> Column:
        return coalesce(within, carryover)


class NextValue(PreviousValue):
    """The nearest non-null `value` among a key's following rows."""

    def over(
        self, value: ColumnOrName, partition_by: Sequence[str], order_col: str
    ) -> Column:
        return last(value, ignorenulls=True).over(
            _preceding_rows_window(partition_by, desc(order_col))
        )

    def summary(self, order_col: str) -> Column:
        return min_by(
            self.value, when(as_column(self.value).isNotNull(), col(order_col))
        )


@dataclass(frozen=True)
class PrecedingSum:
    """The sum of `value` over a key's preceding rows, or 0 for its first row."""

    value: ColumnOrName

    def over(
        self, value: ColumnOrName, partition_by: Sequence[str], order_col: str
    ) -> Column:
        return F.sum(value).over(_preceding_rows_window(partition_by, asc(order_col)))

    def summary(self, order_col: str) -> Column:
        return F.sum(self.value)

    def combine(self, within: Column, carryover: Column) -> Column:
        return or_zero(within) + or_zero(carryover)


def scan(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by `keys` and ordered by `order_by`.

    Slice boundaries use the keys and all sort columns, so ties on the first sort column can also be
    split. Rows that tie on all of them have no defined order. Keys must not be null. `df` is
    counted, sampled and read twice, so materialize it first if it is expensive to compute.
    """
    keys, order_by = as_column_list(keys), as_column_list(order_by)
    slice_keys = [*keys, "_slice"]
    sliced = df.withColumns(
        {"_slice": _range_slice_id(df, [*keys, *order_by]), "_order": struct(*order_by)}
    )
    summaries = sliced.groupBy(*slice_keys).agg(
        *(func.summary("_order").alias(name) for name, func in window_funcs.items())
    )
    carryover = summaries.select(
        *slice_keys,
        struct(
            *(
                func.over(name, keys, "_slice").alias(name)
                for name, func in window_funcs.items()
            )
        ).alias("_carried"),
    )
    slice_exprs, combined_exprs = {}, {}
    for name, func in window_funcs.items():
        slice_exprs[name] = func.over(func.value, slice_keys, "_order")
        combined_exprs[name] = func.combine(col(name), col("_carried")[name])
    result = (
        sliced.withColumns(slice_exprs)
        .join(carryover, slice_keys)
        .withColumns(combined_exprs)
    )
    return result.drop("_slice", "_order", "_carried")


def _range_slice_id(df: DataFrame, order_by: list[str]) -> Column:
    """Return a slice id that is non-decreasing in `order_by`, with sampled quantiles as bounds."""
    num_slices = min(4 * get_shuffle_partitions(df.sparkSession), MAX_SLICES)
    sort_key = struct(*order_by)
    sort_keys_df = df.select(sort_key.alias("place"))
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample = sort_keys_df.sample(min(sample_size / max(df.count(), 1), 1.0), seed=0)
    quantiles = F.filter(
        sort_array(collect_list("place")),
        lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0,
    )
    # Embed the bounds as a literal so they are identical in every task and every evaluation.
    bounds_json = lit(sample.agg(to_lossless_json(quantiles)).first()[0])
    bounds = sort_array(
        from_json(bounds_json, ArrayType(sort_keys_df.schema["place"].dataType))
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= sort_key, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in range(num_slices.bit_length(), -1, -1)]
    return or_zero(aggregate(lit(steps), lit(0), binary_search_step))


def forward_asof_join(
    probes: DataFrame,
    candidates: DataFrame,
    keys: ColumnNames,
    *,
    probe_time: str,
    candidate_time: str,
    within: timedelta,
    inclusive: bool,
    spread_by: ColumnNames,
) -> DataFrame:
    """Left as-of join each probe row to the next candidate with the same key.

    The match is the earliest candidate after the probe's time (or at it, if `inclusive`) and at
    most `within` later. Timestamp ties are broken by the lowest values, compared column by column.
    Both sides are unioned into one timeline, so the cost is linear in their sizes.
    """
    keys = as_column_list(keys)
    value_columns = [name for name in candidates.columns if name not in keys]
    probe_events = probes.select(*keys, probe_time, lit(True).alias("_asked"))
    candidate_events = candidates.select(
        *keys,
        col(candidate_time).alias(probe_time),
        struct(*value_columns).alias("_here"),
    )
    timeline = materialize(
        probe_events.unionByName(candidate_events, allowMissingColumns=True)
        .dropna(subset=[*keys, probe_time])
        .groupBy(*keys, probe_time)
        .agg(bool_or("_asked").alias("_asked"), F.min("_here").alias("_here"))
    )
    match = coalesce("_here", "_later") if inclusive else col("_later")
    matched_df = (
        scan(timeline, keys, probe_time, _later=NextValue("_here"))
        .where(col("_asked") & (match[candidate_time] <= col(probe_time) + lit(within)))
        .select(*keys, probe_time, *(match[name].alias(name) for name in value_columns))
    )
    return skew_join(
        probes, matched_df, [*keys, probe_time], "left", spread_by=spread_by
    )
