"""Tests for approximate aggregates and pair searches against brute-force results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, permutations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from patronkit.analytics import baskets, jobs, sketches
from patronkit.analytics.audiences import AudienceStore
from patronkit.analytics.baskets import get_top_co_purchased_projects
from patronkit.analytics.lookalikes import find_prefix_matches, find_similar_audiences
from patronkit.operators.joins import grid_join
from patronkit.storage.tables import Table
from tests.support import bag, physical_plan, run_reference_sql


def test_approx_reach_is_within_tolerance_and_matches_stored_sketches(
    spark, data_dir, out
):
    result_df = jobs.approx_promoter_reach(spark, data_dir, out)
    exact_rows = run_reference_sql(data_dir, "analytics", "exact_promoter_reach")
    estimates = {row[:3]: row.approx_buyers for row in result_df.collect()}
    assert estimates.keys() == {row[:3] for row in exact_rows}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact_rows
    )
    sketches_df = Table(spark, f"{out}/reach_sketches").read()
    assert bag(sketches.estimate_reach_totals(sketches_df)) == bag(result_df)


def test_spend_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    spends_by_kind = dict(run_reference_sql(data_dir, "analytics", "sorted_spends"))
    rows = jobs.approx_spend_percentiles(spark, data_dir).collect()
    assert bag(row[:2] for row in rows) == bag(
        product(spends_by_kind, jobs.SPEND_PERCENTILES)
    )
    for kind, percentile, num_buyers, spend in rows:
        sorted_spends = spends_by_kind[kind]
        assert num_buyers == len(sorted_spends) and spend in sorted_spends
        tolerance = 0.002 * num_buyers + 1
        min_rank = bisect_left(sorted_spends, spend) + 1
        max_rank = bisect_right(sorted_spends, spend)
        assert (
            min_rank - tolerance
            <= num_buyers * percentile / 100
            <= max_rank + tolerance
        )


def assert_finds_similar_audiences(result_df, purchases) -> int:
    audiences = defaultdict(set)
    for buyer, project in purchases:
        audiences[project].add(buyer)
    eligible_projects = sorted(
        project for project, buyers in audiences.items() if len(buyers) >= 10
    )
    pairs = []
    for a, b in combinations(eligible_projects, 2):
        overlap = len(audiences[a] & audiences[b])
        pairs.append((a, b, overlap, overlap / len(audiences[a] | audiences[b])))
    required_pairs = bag(pair for pair in pairs if pair[3] >= 0.5)
    assert (
        required_pairs
        <= bag(result_df)
        <= bag(pair for pair in pairs if pair[3] >= 0.3)
    )
    return required_pairs.total()


def test_similar_audiences_on_sample_shop_data(spark, medium_dir):
    purchases = run_reference_sql(medium_dir, "analytics", "project_buyers")
    result_df = jobs.similar_project_audiences(spark, medium_dir)
    assert assert_finds_similar_audiences(result_df, purchases) > 0


def test_similar_audiences_near_jaccard_threshold(spark, as_on_large_tables):
    rng = Random(3)
    purchases = []
    for project in range(120):
        repeat_buyers = rng.choices(
            range(2, 30), range(28, 0, -1), k=rng.randint(8, 30)
        )
        purchases += [(f"uid{buyer}", project) for buyer in {0, 1, *repeat_buyers}]
    result_df = find_similar_audiences(
        spark.createDataFrame(purchases, ["profile_key", "project_id"])
    )
    assert assert_finds_similar_audiences(result_df, purchases) > 100


def test_resellers_in_every_audience_do_not_inflate_candidate_pairs(spark):
    purchases = [
        (f"uid{buyer}", project) for project in range(600) for buyer in range(6)
    ]
    purchases += [
        (f"gid{project or 1}-{n}", project) for project in range(600) for n in range(5)
    ]
    purchases_df = spark.createDataFrame(purchases, ["profile_key", "project_id"])
    assert (
        assert_finds_similar_audiences(find_similar_audiences(purchases_df), purchases)
        == 1
    )
    assert find_prefix_matches(purchases_df, 10, 0.5).count() <= 5


def assert_finds_partners(spark, orders, **kwargs) -> None:
    pair_counts = Counter(pair for basket in orders for pair in permutations(basket, 2))
    order_counts = Counter(project for basket in orders for project in basket)
    co_purchases = defaultdict(list)
    for (project, other), n in pair_counts.items():
        co_purchases[project] += [(-n, other)] * (n >= 2)
    expected = [
        (project, rank, other, -neg_count, -neg_count / order_counts[project])
        for project in order_counts
        for rank, (neg_count, other) in enumerate(sorted(co_purchases[project])[:5], 1)
    ]

    tickets = [
        (order_id, project)
        for order_id, basket in enumerate(orders)
        for project in basket
    ]
    tickets += [*tickets, (None, 1), (1, None)]
    details_df = spark.createDataFrame(tickets, "id long, project_id long")
    assert bag(get_top_co_purchased_projects(details_df, 5, **kwargs)) == bag(expected)


@pytest.mark.parametrize("largest_small", [1, 4, 1000])
def test_co_purchases_are_independent_of_large_order_threshold(spark, largest_small):
    rng = Random(5)
    orders = [rng.sample(range(60), rng.randint(1, 4)) for _ in range(400)]
    orders += [range(50), range(50), range(20, 70), rng.sample(range(70), 30)]
    assert_finds_partners(spark, orders, largest_small=largest_small)


def test_distinct_large_orders_avoid_join_explosion(spark, monkeypatch):
    join_row_counts = []

    def instrumented_join(left, right, on, **kwargs):
        joined_df = grid_join(left, right, on, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(baskets, "grid_join", instrumented_join)
    rng = Random(6)
    assert_finds_partners(spark, [rng.sample(range(1500), 400) for _ in range(12)])
    assert sum(join_row_counts) < 12 * 400 * 400 / 2


def test_counts_very_large_orders_without_enumerating_pairs(spark):
    num_projects = 100_000
    details_df = spark.range(3 * num_projects).select(
        floor(col("id") / num_projects).alias("id"),
        (col("id") % num_projects).alias("project_id"),
    )
    result_df = get_top_co_purchased_projects(details_df, 5)
    summary = result_df.agg(
        count("*"), F.max("other_project_id"), F.min("shared_orders")
    ).first()
    assert tuple(summary) == (5 * num_projects, 5, 3)


def test_audience_read_prunes_partitions_and_rerun_overwrites(spark, awkward_dir, out):
    jobs.category_audiences(spark, awkward_dir, out)
    members = jobs.category_audiences(spark, awkward_dir, out).collect()
    store = AudienceStore(spark, f"{out}/audiences")
    for slug in ("jazz", "JAZZ", "jazz ", "🎭", "007", "x/y=z"):
        expected = bag(row for row in members if row.category_slug == slug)
        assert expected and bag(store.read(slug)) == expected
    assert "PartitionFilters: [isnotnull(slug_hash" in physical_plan(store.read("jazz"))
