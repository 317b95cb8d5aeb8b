"""Tests for the ML jobs: model quality on held-out data and absence of data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, when

from patronkit.functions.values import parse_timestamp_ntz
from patronkit.learning import jobs, refunds, repeat_purchases
from patronkit.learning.categories import suggest_categories
from patronkit.learning.logistic import LogisticModel
from patronkit.learning.model_store import load_model
from patronkit.learning.recommendations import recommend
from patronkit.learning.segments import Segmentation
from patronkit.profiles.identity import read_buyer_orders
from patronkit.sources.shop import read_table
from patronkit.storage.tables import Table
from patronkit.storage.workspace import materialize
from tests.support import bag, index_by_key, run_reference_sql

PURCHASES_SCHEMA = "profile_key string, project_id long"
LINKS_SCHEMA = "project_id long, category_id long"


def area_under_roc(scores, labels) -> float:
    ranks = pd.Series(list(scores)).rank().to_numpy()
    is_positive = np.array(list(labels), bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def before_cutoff():
    return col("created_at") < parse_timestamp_ntz(jobs.CUTOFF.isoformat())


def test_segments_cover_every_buyer_and_match_reloaded_model(spark, data_dir, out):
    result = jobs.customer_segments(spark, data_dir, out)
    expected = run_reference_sql(data_dir, "learning", "buyer_behaviour")
    assert bag(result.drop("segment")) == bag(expected)
    loaded_model = load_model(spark, Segmentation, f"{out}/segments/model")
    assert bag(loaded_model.assign(result.drop("segment"))) == bag(result)


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    buyers = jobs.customer_segments(spark, medium_dir).toPandas()
    spend = buyers.spend.astype(float).clip(lower=0)
    features = np.column_stack(
        [np.log1p(buyers.num_orders), np.log1p(spend), buyers.idle_days]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(buyers.segment) == set(range(6))
    centroids = np.array(
        [features[buyers.segment == segment].mean(0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == buyers.segment).mean() >= 0.95
    assert ((features - centroids[buyers.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_identical_buyers_form_one_segment(spark):
    buyers = spark.createDataFrame(
        [(f"uid{n}", 2, Decimal("-0.10"), 3) for n in range(5)],
        "profile_key string, num_orders long, spend decimal(28,2), idle_days int",
    )
    assert {
        row.segment for row in Segmentation.fit(buyers, 6).assign(buyers).collect()
    } == {0}


def test_repeat_scores_cover_every_buyer_before_cutoff(spark, data_dir):
    result = jobs.repeat_purchase_scores(spark, data_dir)
    expected = [
        row[:3] for row in run_reference_sql(data_dir, "learning", "repeat_outcomes")
    ]
    assert bag(result.drop("score")) == bag(expected)
    assert all(0 <= row.score <= 1 for row in result.collect())


def test_repeat_scores_meet_recency_baseline_and_report_auc(spark, medium_dir, out):
    buyers = jobs.repeat_purchase_scores(spark, medium_dir, out).toPandas()
    last_order = {
        row[0]: row[3]
        for row in run_reference_sql(medium_dir, "learning", "repeat_outcomes")
    }
    auc = area_under_roc(buyers.score, buyers.bought_again)
    assert (
        auc
        >= area_under_roc(buyers.profile_key.map(last_order), buyers.bought_again)
        - 0.03
    )
    metrics = Table(spark, f"{out}/repeat_purchases/quality").read().first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    loaded_model = load_model(spark, LogisticModel, f"{out}/repeat_purchases/model")
    assert tuple(loaded_model.weights) == repeat_purchases.FEATURES


def test_orders_after_cutoff_do_not_leak_into_repeat_scores(spark, small_dir):
    def fit_and_score(orders):
        model = repeat_purchases.fit_repeat_model(orders, jobs.CUTOFF)
        scored = repeat_purchases.score_buyers(orders, jobs.CUTOFF, model)
        return {row.profile_key: row.score for row in scored.collect()}

    orders = read_buyer_orders(spark, small_dir)
    assert fit_and_score(orders) == pytest.approx(
        fit_and_score(orders.where(before_cutoff())), abs=1e-9
    )


def test_refund_scores_cover_every_new_order(spark, data_dir):
    result = jobs.refund_risk_scores(spark, data_dir)
    expected = [
        row[:2] for row in run_reference_sql(data_dir, "learning", "refund_outcomes")
    ]
    assert bag(result.drop("score")) == bag(expected)
    assert all(0 <= row.score <= 1 for row in result.collect())


def test_refund_scores_outperform_payment_baseline(spark, medium_dir):
    orders = jobs.refund_risk_scores(spark, medium_dir).toPandas()
    payments = {
        row[0]: row[2]
        for row in run_reference_sql(medium_dir, "learning", "refund_outcomes")
    }
    baseline_auc = area_under_roc(orders.order_id.map(payments), orders.is_refund)
    assert area_under_roc(orders.score, orders.is_refund) > baseline_auc


def test_held_out_labels_do_not_leak_into_refund_scores(spark, small_dir):
    def fit_and_score(orders):
        features = materialize(refunds.build_order_features(orders, jobs.CUTOFF))
        scored = refunds.score_orders(features, refunds.fit_refund_model(features))
        return {row.order_id: row.score for row in scored.collect()}

    orders = read_table(spark, small_dir, "shop_orders")
    flipped_status = when(~before_cutoff() & (col("status") == "completed"), "refunded")
    relabelled_orders = orders.withColumn("status", coalesce(flipped_status, "status"))
    assert fit_and_score(orders) == pytest.approx(
        fit_and_score(relabelled_orders), abs=1e-9
    )


def purchases_by_buyer(data_dir: str, period: str) -> dict[str, set[int]]:
    rows = run_reference_sql(data_dir, "learning", "purchases_around_cutoff")
    return {
        buyer: set(projects)
        for row_period, buyer, projects in rows
        if row_period == period
    }


def recommendations_by_buyer(df) -> dict[str, list]:
    recommendations = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.place):
        recommendations[row.profile_key].append(row)
    return recommendations


def test_recommendations_return_top_k_unpurchased_projects(spark, data_dir):
    recommendations = recommendations_by_buyer(
        jobs.project_recommendations(spark, data_dir)
    )
    history = purchases_by_buyer(data_dir, "before")
    catalogue = set().union(*history.values())
    assert set(recommendations) <= set(history)
    for buyer, purchased in history.items():
        rows, unpurchased = recommendations[buyer], catalogue - purchased
        assert [row.place for row in rows] == list(
            range(1, min(5, len(unpurchased)) + 1)
        )
        assert len({row.project_id for row in rows} & unpurchased) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_outperform_popularity_baseline_and_report_hits(
    spark, medium_dir, out
):
    recommendations = recommendations_by_buyer(
        jobs.project_recommendations(spark, medium_dir, out)
    )
    history = purchases_by_buyer(medium_dir, "before")
    held_out = purchases_by_buyer(medium_dir, "after")
    buyer_counts = Counter(
        project for purchased in history.values() for project in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda project: (-buyer_counts[project], project)
    )
    hits = baseline_hits = 0
    for buyer in history.keys() & held_out.keys():
        hits += any(row.project_id in held_out[buyer] for row in recommendations[buyer])
        baseline = [
            project for project in best_sellers if project not in history[buyer]
        ][:5]
        baseline_hits += not held_out[buyer].isdisjoint(baseline)
    assert hits > 1.2 * baseline_hits
    assert Table(spark, f"{out}/recommendations/quality").read().first().hits == hits


def test_recommend_returns_fewer_than_k_when_catalogue_is_exhausted(spark):
    history = [("all", 1), ("all", 2), ("all", 3), ("most", 1), ("most", 2), ("one", 1)]
    result = recommend(spark.createDataFrame(history, PURCHASES_SCHEMA), 5)
    assert bag(result.drop("score")) == bag(
        [("most", 1, 3), ("one", 1, 2), ("one", 2, 3)]
    )


def test_category_suggestions_are_consistent_with_existing_links(spark, data_dir, out):
    result = index_by_key(
        jobs.missing_category_inference(spark, data_dir, out), "project_id"
    )
    links = categories_by_project(data_dir)
    assert result.keys() == links.keys()
    for project, row in result.items():
        assert row.has_category == bool(links[project])
        assert row.suggested_category_id is not None
        matches_existing = row.suggested_category_id in links[project]
        assert row.agrees == (matches_existing if row.has_category else None)
    stored = Table(spark, f"{out}/category_suggestions").read()
    assert index_by_key(stored, "project_id").keys() == {
        p for p in links if not links[p]
    }


def categories_by_project(data_dir: str) -> dict[int, list[int]]:
    return dict(run_reference_sql(data_dir, "learning", "sold_project_categories"))


def test_category_suggestions_outperform_majority_class_baseline(spark, medium_dir):
    correct_count = (
        jobs.missing_category_inference(spark, medium_dir).where("agrees").count()
    )
    category_counts = Counter(
        category
        for categories in categories_by_project(medium_dir).values()
        for category in categories
    )
    assert correct_count > max(category_counts.values())


def test_own_category_links_do_not_leak_into_suggestion(spark):
    purchases = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], PURCHASES_SCHEMA)

    def get_suggestions(links):
        result = suggest_categories(
            purchases, spark.createDataFrame(links, LINKS_SCHEMA)
        )
        return {row.project_id: row.suggested_category_id for row in result.collect()}

    assert get_suggestions([(1, 10)]) == {1: None, 2: 10, 3: 10}
    assert get_suggestions([(1, 10), (2, 20), (3, 5)]) == {1: 20, 2: 10, 3: 10}
