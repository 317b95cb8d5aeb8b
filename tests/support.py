"""Helpers for comparing results and inspecting query plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from patronkit.equivalent_sql import read_sql
from patronkit.operators import joins
from patronkit.session import session_settings

# Forces joins to use the strategy they would use on tables too large to broadcast.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def large_table_routes(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and treat keys with a few dozen rows as skewed."""
    with patch.object(joins, "ROWS_PER_SALT", 20), session_settings(
        spark, NO_BROADCAST
    ):
        yield


def comparable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dict):
        return comparable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return value


def bag(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset of plain tuples."""
    return Counter(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def index_by_key(rows: DataFrame, key: str = "profile_key") -> dict:
    collected = rows.collect()
    rows_by_key = {row[key]: row for row in collected}
    assert len(rows_by_key) == len(collected), f"{key} is not unique"
    return rows_by_key


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_reference_sql(data_dir: str, package: str, name: str) -> list[tuple]:
    """Run one of the library's SQL queries in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(read_sql(f"patronkit.{package}", name)).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        sql_result = connection.sql(sql)
        assert result_df.columns == sql_result.columns
        expected = bag(sql_result.fetchall())
    actual = bag(result_df)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} extra rows, such as {list(extra)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _executed_nodes(rows: DataFrame) -> Iterator:
    """Execute `rows` and yield its physical plan nodes, visiting reused exchanges only once."""
    rows.collect()
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            yield node
        stack += [children.apply(n) for n in range(children.size())]


def rows_scanned(rows: DataFrame, path_substring: str = "") -> list[int]:
    """Execute `rows` and return the row count of each Parquet scan matching `path_substring`.

    Scans under a reused exchange are counted once.
    """
    return [
        node.metrics().apply("numOutputRows").value()
        for node in _executed_nodes(rows)
        if "Scan parquet" in node.nodeName()
        and path_substring in " ".join(node.relation().inputFiles())
    ]


def rows_shuffled(rows: DataFrame, column: str = "") -> list[int]:
    """Execute `rows` and return the records written per shuffle (containing `column`, if given)."""
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _executed_nodes(rows)
        if node.nodeName() == "Exchange" and column in ["", *node.schema().fieldNames()]
    ]


@contextmanager
def measured_writes(measure: Callable[[DataFrame], list[int]]) -> Iterator[list[int]]:
    """Collect the metrics returned by `measure` for every Parquet write inside the block."""
    metrics = []
    original_write = DataFrameWriter.parquet

    def instrumented_write(writer, *args, **kwargs):
        metrics.extend(measure(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", instrumented_write):
        yield metrics


def capture_scans(path_substring: str) -> AbstractContextManager[list[int]]:
    """Collect `rows_scanned` for every Parquet write inside the block."""
    return measured_writes(lambda rows: rows_scanned(rows, path_substring))
