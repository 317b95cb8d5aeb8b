"""ML jobs trained on orders. Each saves its model or predictions, plus any evaluation metrics."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronkit.functions.values import parse_timestamp_ntz
from patronkit.learning import refunds, repeat_purchases
from patronkit.learning.categories import suggest_categories
from patronkit.learning.logistic import LogisticModel, evaluate_holdout
from patronkit.learning.model_store import save_model
from patronkit.learning.recommendations import compute_hit_rate, recommend
from patronkit.learning.segments import Segmentation, buyer_behaviour
from patronkit.profiles.identity import read_buyer_orders
from patronkit.profiles.purchases import buyer_purchases, valid_category_links
from patronkit.sources.shop import read_table, read_tables
from patronkit.storage.tables import Table
from patronkit.storage.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
)

# Orders before the cutoff are used for training; the rest are held out for evaluation.
CUTOFF = datetime(2024, 10, 1)
SEGMENTS_AS_OF = date(2025, 1, 1)
NUM_SEGMENTS = 6
NUM_RECOMMENDATIONS = 5


def _publish_scores(
    folder: str, model: LogisticModel, predictions: DataFrame, label_col: str
) -> DataFrame:
    spark = predictions.sparkSession
    scores, _ = run_concurrently(
        spark,
        partial(Table(spark, f"{folder}/scores").publish, predictions),
        partial(save_model, spark, model, f"{folder}/model"),
    )
    Table(spark, f"{folder}/quality").publish(evaluate_holdout(scores, label_col))
    return scores


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = SEGMENTS_AS_OF,
) -> DataFrame:
    """Cluster buyers into six behavioural segments and save the model for assigning new buyers."""
    buyers = materialize(buyer_behaviour(read_buyer_orders(spark, data_dir), as_of))
    segmentation = Segmentation.fit(buyers, NUM_SEGMENTS)
    save_model(
        spark, segmentation, f"{resolve_output_folder(spark, out_dir)}/segments/model"
    )
    return segmentation.assign(buyers)


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict which buyers will order again within 90 days, to identify churn risk."""
    orders = read_buyer_orders(spark, data_dir)
    model = repeat_purchases.fit_repeat_model(orders, cutoff)
    predictions = repeat_purchases.score_buyers(orders, cutoff, model)
    folder = f"{resolve_output_folder(spark, out_dir)}/repeat_purchases"
    return _publish_scores(folder, model, predictions, "bought_again")


def refund_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train on historical orders and score the refund risk of new orders."""
    orders = read_table(spark, data_dir, "shop_orders")
    features = materialize(refunds.build_order_features(orders, cutoff))
    model = refunds.fit_refund_model(features)
    folder = f"{resolve_output_folder(spark, out_dir)}/refund_risk"
    return _publish_scores(
        folder, model, refunds.score_orders(features, model), "is_refund"
    )


def project_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Recommend five new projects to each buyer based on similar buyers' purchases."""
    folder = f"{resolve_output_folder(spark, out_dir)}/recommendations"
    orders = read_buyer_orders(spark, data_dir)
    details = read_table(spark, data_dir, "order_details")
    before_cutoff = col("created_at") < parse_timestamp_ntz(cutoff.isoformat())
    history = buyer_purchases(orders.where(before_cutoff), details)
    recommendations = Table(spark, f"{folder}/lists").publish(
        recommend(history, NUM_RECOMMENDATIONS)
    )
    holdout = buyer_purchases(orders.where(~before_cutoff), details)
    Table(spark, f"{folder}/quality").publish(
        compute_hit_rate(recommendations, holdout)
    )
    return recommendations


def missing_category_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest a category for every sold project and save suggestions for uncategorised ones."""
    details, links, categories = read_tables(
        spark, data_dir, "order_details", "project_categories", "categories"
    )
    purchases = buyer_purchases(read_buyer_orders(spark, data_dir), details)
    suggestions = materialize(
        suggest_categories(purchases, valid_category_links(links, categories))
    )
    uncategorised = suggestions.where(~col("has_category"))
    table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/category_suggestions"
    )
    table.publish(uncategorised.select("project_id", "suggested_category_id"))
    return suggestions
