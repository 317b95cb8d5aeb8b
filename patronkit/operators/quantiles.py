"""Exact quantile bucketing without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, explode, lit, when

from patronkit.functions.values import named_map
from patronkit.operators.sequences import PrecedingSum, scan
from patronkit.storage.workspace import materialize

_EXACT_DECIMAL_TYPE = "decimal(38,6)"


def with_quantile_buckets(
    df: DataFrame, num_buckets: int, **measures: Column
) -> DataFrame:
    """Add a bucket column (1 to `num_buckets`) for each non-null measure, named after its keyword.

    The bucket is 1 + floor(num_buckets * L / N), where L of the N rows have a strictly smaller value.
    A cumulative count over the distinct values finds the bucket boundaries. Only the boundaries are
    collected to the driver, and rows are bucketed against them without a shuffle.
    """
    total_rows = df.count()
    decimal_measures = {
        name: value.cast(_EXACT_DECIMAL_TYPE) for name, value in measures.items()
    }
    values = df.select(explode(named_map(decimal_measures)).alias("measure", "value"))
    counts = materialize(values.groupBy("measure", "value").count())

    def get_bucket_index(preceding_count: Column) -> Column:
        return call_function(
            "div", preceding_count * num_buckets, lit(max(total_rows, 1))
        )

    preceding_count = col("smaller")
    boundaries = (
        scan(counts, "measure", "value", smaller=PrecedingSum("count"))
        .withColumn(
            "rise",
            get_bucket_index(preceding_count + col("count"))
            - get_bucket_index(preceding_count),
        )
        .where(col("rise") > 0)
        .collect()
    )
    bucket_exprs = dict.fromkeys(measures, lit(1))
    for row in boundaries:
        bucket_exprs[row.measure] += when(
            decimal_measures[row.measure] > row.value, row.rise
        ).otherwise(0)
    return df.withColumns(bucket_exprs)
