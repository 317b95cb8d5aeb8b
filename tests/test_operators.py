"""Compare the skew-resistant operators with their standard equivalents."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    last,
    lit,
    spark_partition_id,
    when,
)

from patronkit.operators import joins
from patronkit.operators.combining import upsert
from patronkit.operators.graph import connected_components
from patronkit.operators.quantiles import with_quantile_buckets
from patronkit.operators.ranking import latest_per_key
from patronkit.operators.sequences import (
    NextValue,
    PreviousValue,
    PrecedingSum,
    forward_asof_join,
    scan,
)
from patronkit.session import session_settings
from patronkit.storage.workspace import materialize
from tests.support import NO_BROADCAST, bag, physical_plan, rows_scanned, rows_shuffled

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)

FIXED_PARTITIONS = {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}


def create_skewed_df(spark, num_rows: int, value_col: str = "n"):
    """Create a DataFrame whose keys are one third 1, one third null and one third varied."""
    n = col("id")
    key = when(n % 3 == 0, 1).when(n % 3 == 1, n % 500)
    return spark.range(num_rows).select(key.alias("key"), n.alias(value_col))


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, as_on_large_tables, how):
    df = create_skewed_df(spark, 3000)
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (4, "c"), (None, "d")], ["key", "v"]
    )
    salted_df = joins.skew_join(df, lookup_df, "key", how, spread_by="n")
    assert bag(salted_df) == bag(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("words", [2, 1 << 19])
def test_bloom_filter_has_no_false_negatives(
    spark, as_on_large_tables, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = create_skewed_df(spark, 3000)
    keys_df = spark.createDataFrame(
        [(None,), (1,), *((n,) for n in range(90))], "key int"
    )
    matched_df = joins.prefilter_for_join(df, keys_df, "key").join(
        keys_df, "key", "left_semi"
    )
    assert bag(matched_df) == bag(df.join(keys_df, "key", "left_semi"))
    assert bag(joins.anti_join_wide_rows(df, keys_df, "key")) == bag(
        df.join(keys_df, "key", "left_anti")
    )


def test_anti_join_wide_rows_scans_once_and_preserves_duplicates(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 2)
    df = materialize(
        create_skewed_df(spark, 3000).withColumn("text", expr("sha2(string(n), 256)"))
    )
    keys_df = spark.createDataFrame([(None,), *((n,) for n in range(2, 90))], "key int")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        unmatched_df = joins.anti_join_wide_rows(df, keys_df, "key")
        assert (
            len([count for count in rows_scanned(unmatched_df) if count == 3000]) == 1
        )
    assert bag(unmatched_df) == bag(df.join(keys_df, "key", "left_anti"))


def test_distinct_by_key_deduplicates_hot_keys_before_shuffle(spark):
    df = create_skewed_df(spark, 3000).withColumn("n", col("n") % 2)
    distinct_df = joins.distinct_by_key(df, "key", joins.find_frequent_keys(df, "key"))
    assert sum(rows_shuffled(distinct_df)) < 1500
    assert bag(distinct_df) == bag(df.distinct())


@pytest.mark.parametrize("kind", ["long", "string"])
def test_find_frequent_keys_returns_only_hot_keys(spark, kind):
    def get_frequent_keys(key_expr, num_rows: int = 50_001) -> set[str]:
        df = spark.range(num_rows).select(key_expr.cast(kind).alias("key"))
        return set(map(str, joins.find_frequent_keys(df, "key")))

    n = col("id")
    assert get_frequent_keys(n) == get_frequent_keys(n, 0) == set()
    assert get_frequent_keys(when(n % 95 == 0, -1).when(n % 95 > 1, n)) == {
        "-1",
        "None",
    }


def test_skew_join_is_correct_above_hot_key_limit(
    spark, as_on_large_tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    df = spark.range(3000).withColumn("key", col("id") % 20)
    lookup_df = spark.range(15).toDF("key")
    salted_df = joins.skew_join(df, lookup_df, "key", spread_by="id")
    assert bag(salted_df) == bag(df.join(lookup_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_handles_small_input_with_large_lookup(spark, how):
    df = create_skewed_df(spark, 30)
    lookup_df = spark.range(10, 3_000_000).toDF("key")
    joined_df = joins.skew_join(df, lookup_df, "key", how, spread_by="n")
    assert bag(joined_df) == bag(df.join(lookup_df, "key", how))


def test_skew_join_is_correct_with_inaccurate_key_counts(spark, as_on_large_tables):
    df = create_skewed_df(spark, 3000)
    lookup_df = spark.range(400).toDF("key")
    wrong_counts_df = spark.createDataFrame(
        [(4, 10**6), (999, 500)], "key long, count long"
    )
    salted_df = joins.skew_join(
        df, lookup_df, "key", "left", spread_by="n", counts=wrong_counts_df
    )
    assert bag(salted_df) == bag(df.join(lookup_df, "key", "left"))


def test_skew_join_distributes_hot_and_null_keys_across_partitions(spark):
    lookup_df = spark.range(500).select(col("id").alias("key"), lit("x").alias("v"))
    with session_settings(spark, FIXED_PARTITIONS):
        df = create_skewed_df(spark, 300_000)
        assert largest_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
        salted_df = joins.skew_join(df, lookup_df, "key", "left", spread_by="n")
        assert largest_task_share(salted_df) < 0.25


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        joins.skew_join(spark.range(1), spark.range(1), "id", "full", spread_by="id")


def test_join_small_lookup_falls_back_to_salting_for_large_lookup(spark):
    df = create_skewed_df(spark, 10**8)
    small_df, large_df = (spark.range(size).toDF("key") for size in (500, 10**8))
    assert "_salt" not in physical_plan(
        joins.join_small_lookup(df, small_df, "key", "left", spread_by="n")
    )
    assert "_salt" in physical_plan(
        joins.join_small_lookup(df, large_df, "key", "left", spread_by="n")
    )


def test_grid_join_matches_plain_join_and_balances_partitions(
    spark, as_on_large_tables
):
    left_df = create_skewed_df(spark, 900, "l")
    right_df = create_skewed_df(spark, 600, "r")
    with session_settings(spark, FIXED_PARTITIONS):
        joined_df = joins.grid_join(
            left_df, right_df, "key", spread_left="l", spread_right="r"
        )
        assert bag(joined_df) == bag(left_df.join(right_df, "key"))
        assert largest_task_share(joined_df) < 0.25


def test_latest_per_key_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(latest_per_key(create_skewed_df(spark, 10), "key", "n"))
    assert "row_number(), 1, Partial" in plan.split("Exchange")[1]


def test_scan_matches_window_functions(spark):
    n = col("n")
    df = (
        create_skewed_df(spark, 4000)
        .dropna()
        .withColumns({"at": n * n * n, "v": when(n % 211 < 9, n)})
    )
    window = Window.partitionBy("key").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        last("v", True).over(preceding_window),
        first("v", True).over(following_window),
        coalesce(F.sum("v").over(preceding_window), lit(0)),
    )
    actual_df = scan(
        df, "key", "at", a=PreviousValue("v"), b=NextValue("v"), c=PrecedingSum("v")
    )
    assert bag(actual_df) == bag(expected_df)


def test_scan_distributes_single_key_across_partitions(spark):
    df = spark.range(100_000).withColumn("key", lit(1))
    with session_settings(spark, FIXED_PARTITIONS):
        assert (
            largest_task_share(scan(df, "key", "id", a=PreviousValue("id")).dropna())
            < 0.25
        )


def test_scan_distributes_rows_tied_on_first_sort_column(spark):
    df = spark.range(100_000).withColumns({"key": lit("k"), "score": lit(0.5)})
    with session_settings(spark, FIXED_PARTITIONS):
        ranked_df = scan(df, "key", ["score", "id"], rank=PrecedingSum(lit(1)))
        assert ranked_df.where("rank <> id").isEmpty()
        assert largest_task_share(ranked_df.where("rank = id")) < 0.25


@pytest.mark.parametrize("inclusive", [True, False])
def test_forward_asof_join_matches_brute_force(spark, as_on_large_tables, inclusive):
    rng, tolerance = Random(2), timedelta(hours=2)

    def generate_events(count: int) -> list[tuple]:
        timestamps = [
            None,
            *(datetime(2024, 3, 9) + timedelta(hours=h) for h in range(100)),
        ]
        return [(rng.choice("aabc"), n, rng.choice(timestamps)) for n in range(count)]

    probes = generate_events(400)
    candidates = generate_events(150)
    expected = []
    for probe_key, probe_id, probe_ts in probes:
        matches = [
            (ts, candidate_id)
            for key, candidate_id, ts in candidates
            if key == probe_key
            and ts
            and probe_ts
            and probe_ts <= ts <= probe_ts + tolerance
            if inclusive or ts != probe_ts
        ]
        expected.append((probe_id, *min(matches, default=(None, None))))

    matched_df = forward_asof_join(
        spark.createDataFrame(probes, "key string, probe long, asked timestamp_ntz"),
        spark.createDataFrame(
            candidates, "key string, candidate long, at timestamp_ntz"
        ),
        "key",
        probe_time="asked",
        candidate_time="at",
        within=tolerance,
        inclusive=inclusive,
        spread_by="probe",
    )
    assert bag(matched_df.select("probe", "at", "candidate")) == bag(expected)


@few_examples
@given(
    st.lists(st.tuples(st.integers(0, 30), st.none() | st.integers(0, 30)), max_size=30)
)
@example([(n, n + 1) for n in range(600)] + [(-1, -n) for n in range(2, 400)])
def test_connected_components_match_brute_force(spark, edges):
    expected = {}
    for a, b in edges:
        if b is not None and a != b:
            merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
            expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        actual[row.component].add(row.node)
    assert set(map(frozenset, actual.values())) == set(expected.values())
    assert all(component in nodes for component, nodes in actual.items())


@few_examples
@given(st.lists(st.integers(-3, 12), max_size=60))
@example([1] * 90 + list(range(10)))
@example([10**17 + n for n in range(10)])
def test_quantile_buckets_match_brute_force(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    expected = [
        (n, 1 + 5 * sum(other < n for other in numbers) // len(numbers))
        for n in numbers
    ]
    assert bag(with_quantile_buckets(df, 5, grade=col("n"))) == bag(expected)


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], "key long, v string, w string"
    )
    updates_df = spark.createDataFrame([(2, None), (3, "c")], "key long, v string")
    merged_df = upsert(target_df, updates_df, "key")
    assert bag(merged_df) == bag([(1, "a", "x"), (2, None, None), (3, "c", None)])
    assert bag(upsert(merged_df, updates_df, "key")) == bag(merged_df)
