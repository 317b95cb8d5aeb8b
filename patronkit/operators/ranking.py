"""Top-N row selection per key.

Spark turns a filter on `row_number` into a limit that every task applies before the shuffle, so a
hot key shuffles only `n` rows per task. Unlike `max_by` over a struct, this preserves column pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from patronkit.functions.values import ColumnOrName
from patronkit.operators.joins import ColumnNames, as_column_list


def top_per_key(
    df: DataFrame, keys: ColumnNames, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based rank in a new `place` column."""
    window = Window.partitionBy(*as_column_list(keys)).orderBy(*order_by)
    return df.withColumn("place", row_number().over(window)).where(col("place") <= n)


def first_per_key(
    df: DataFrame, keys: ColumnNames, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, keeping all columns."""
    return top_per_key(df, keys, order_by, 1).drop("place")


def latest_per_key(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Return the row with the highest `order_by` value per key, keeping all columns."""
    return first_per_key(df, keys, [desc(name) for name in as_column_list(order_by)])
