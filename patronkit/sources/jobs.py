"""Jobs that snapshot and export the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronkit.sources.exports import to_json_batches, json_lines_table
from patronkit.sources.shop import (
    ColumnLists,
    write_snapshot,
    count_nulls,
    read_shop,
    read_table,
)
from patronkit.storage.tables import Table
from patronkit.storage.workspace import materialize, resolve_output_folder

EXPORTED_ORDER_COLUMNS = (
    "id",
    "customer_id",
    "guest_id",
    "status",
    "promoter_id",
    "payment",
)
CUSTOMERS_PER_BATCH = 1_000


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the customer id columns, pruning the wide text columns."""
    return read_table(spark, data_dir, "shop_customers", ["seq", "id", "guest_id"])


def source_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: ColumnLists | None = None,
) -> DataFrame:
    """Write the six shop tables as one snapshot and return its row and null counts."""
    folder = f"{resolve_output_folder(spark, out_dir)}/snapshot"
    return count_nulls(write_snapshot(read_shop(spark, data_dir, columns), folder))


def order_projection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the order columns needed for a migration as JSON Lines, and read them back."""
    export_table = json_lines_table(
        spark, f"{resolve_output_folder(spark, out_dir)}/order_export"
    )
    return export_table.publish(
        read_table(spark, data_dir, "shop_orders", EXPORTED_ORDER_COLUMNS)
    )


def rows_to_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the customers as JSON arrays of at most 1,000 rows, one array per line."""
    customers = read_table(spark, data_dir, "shop_customers")
    batches = materialize(to_json_batches(customers, "seq", CUSTOMERS_PER_BATCH))
    export_table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/customer_batches", "text"
    )
    export_table.publish(batches.select("body"))
    return batches
