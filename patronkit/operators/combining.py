"""Union, upsert and subtotal operators for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert `source` into `target`, replacing matched rows in full. Both must be unique on `key`."""
    return union_by_name(
        [target.join(source, key, "left_anti").select(*target.columns), source]
    )


def classify_upsert_actions(
    target: DataFrame, source: DataFrame, key: str
) -> DataFrame:
    """Label each key with the `action` that `upsert` would take: 'inserted', 'replaced' or 'kept'."""
    target_keys = target.select(key, lit(True).alias("stored"))
    source_keys = source.select(key, lit(True).alias("incoming"))
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("incoming").isNull(), "kept")
        .otherwise("replaced")
    )
    return target_keys.join(source_keys, key, "full").select(
        key, action.alias("action")
    )


def with_subtotals(
    df: DataFrame, first_dim: str, second_dim: str, *measures: Column
) -> DataFrame:
    """Aggregate by two dimensions with subtotals and a grand total; null marks a rolled-up dimension.

    Unlike `cube`, this returns the grand total row even for empty input.
    """
    grouped = df.groupingSets(
        [[first_dim, second_dim], [first_dim], [second_dim]], first_dim, second_dim
    )
    return union_by_name([grouped.agg(*measures), df.agg(*measures)])
