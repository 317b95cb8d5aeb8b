"""The six shop tables, read from a folder of Parquet tables or from a snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from patronkit.operators.combining import union_by_name
from patronkit.sources.schemas import SHOP_TABLES, SchemaError, validate_schema
from patronkit.storage.tables import TableGroup
from patronkit.storage.workspace import run_concurrently

ColumnLists = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Shop:
    """The six source tables. Schemas are validated on construction, before any processing.

    Tables that the chosen profile settings do not read may be omitted.
    """

    customers: DataFrame
    orders: DataFrame
    details: DataFrame | None = None
    links: DataFrame | None = None
    categories: DataFrame | None = None
    promoters: DataFrame | None = None

    def __post_init__(self) -> None:
        for name, df in self.tables().items():
            validate_schema(df, name)

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> Shop:
        """Create a `Shop` from DataFrames keyed by source table name."""
        return cls(*map(tables.get, SHOP_TABLES))

    def tables(self) -> dict[str, DataFrame]:
        """Return the available DataFrames keyed by source table name."""
        named_tables = zip(SHOP_TABLES, vars(self).values(), strict=True)
        return {name: df for name, df in named_tables if df is not None}

    def only(self, names: Sequence[str]) -> Shop:
        """Return a `Shop` with only the named tables. Raise `SchemaError` if any is missing."""
        tables = self.tables()
        if missing := [name for name in names if name not in tables]:
            raise SchemaError(f"the shop lacks {', '.join(missing)}")
        return Shop.from_tables({name: tables[name] for name in names})


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under `data_dir`, which may be a single file or a folder of files."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table, optionally selecting only `columns`."""
    df = spark.read.parquet(table_path(data_dir, table))
    return df.select(*columns) if columns else df


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str, columns: ColumnLists | None = None
) -> list[DataFrame]:
    """List and open several tables concurrently, and return them in the requested order."""
    columns = columns or {}
    return run_concurrently(
        spark,
        *(
            partial(read_table, spark, data_dir, name, columns.get(name))
            for name in tables
        ),
    )


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists under `data_dir`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_shop(
    spark: SparkSession,
    data_dir: str,
    columns: ColumnLists | None = None,
    tables: Sequence[str] = SHOP_TABLES,
) -> Shop:
    """Read `tables` into a `Shop`, applying any per-table projections in `columns`."""
    dfs = read_tables(spark, data_dir, *tables, columns=columns)
    return Shop.from_tables(dict(zip(tables, dfs, strict=True)))


def write_snapshot(shop: Shop, folder: str) -> Shop:
    """Write the shop tables as one snapshot, committed only once all of them are written."""
    return Shop.from_tables(
        TableGroup(shop.orders.sparkSession, folder).publish(shop.tables())
    )


def read_snapshot(spark: SparkSession, folder: str) -> Shop:
    """Read the latest committed snapshot in `folder`."""
    return Shop.from_tables(TableGroup(spark, folder).read(*SHOP_TABLES))


def count_nulls(shop: Shop) -> DataFrame:
    """Count rows and nulls per table and column, scanning each table once."""

    def count_table_nulls(table: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count_if(df[index].isNull()).alias("null_count"),
            )
            for index, column in enumerate(df.columns)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_by_name(
        count_table_nulls(table, df) for table, df in shop.tables().items()
    )
