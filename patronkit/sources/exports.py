"""Table exports for downstream systems that only accept JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
)

from patronkit.functions.json_values import LOSSLESS_JSON_OPTIONS, to_lossless_json
from patronkit.storage.tables import Table


def json_lines_table(spark: SparkSession, folder: str) -> Table:
    """Return a table stored as JSON Lines, with explicit nulls."""
    return Table(spark, folder, "json", LOSSLESS_JSON_OPTIONS)


def to_json_batches(df: DataFrame, position_column: str, batch_size: int) -> DataFrame:
    """Batch rows into JSON arrays: `batch_no`, `row_count`, first and last position, `body`.

    `position_column` must hold unique integers. Each batch covers `batch_size` consecutive values,
    which bounds the array size without assigning global row numbers.
    """
    position = col(position_column)
    batch_no = call_function(
        "div", position - pmod(position, batch_size), lit(batch_size)
    )
    sorted_objects = sort_array(collect_list(struct("place", "object")))["object"]
    return (
        df.select(
            batch_no.alias("batch_no"),
            position.alias("place"),
            to_lossless_json(struct("*")).alias("object"),
        )
        .groupBy("batch_no")
        .agg(
            count("*").alias("row_count"),
            F.min("place").alias(f"first_{position_column}"),
            F.max("place").alias(f"last_{position_column}"),
            concat(lit("["), array_join(sorted_objects, ","), lit("]")).alias("body"),
        )
    )
