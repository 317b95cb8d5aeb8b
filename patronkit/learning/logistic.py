"""Logistic regression that is trained with Spark ML and applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, lit, when


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model: an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit a model for the boolean `label_col`. If `df` is empty, it always predicts 0.5."""
        if df.isEmpty():
            return cls(0.0, dict.fromkeys(feature_cols, 0.0))
        training = df.select(
            array_to_vector(array(*feature_cols)).alias("features"),
            col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(training)
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    def probability(self) -> Column:
        """Return the positive-class probability, computed from a row's feature columns."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def evaluate_holdout(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row of metrics for `score`; ROC AUC is null unless both classes are present."""
    label = col(label_col).cast("double")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(predictions.select("score", label.alias("label")))
    return predictions.agg(
        count("*").alias("scored"),
        count_if(label_col).alias("positives"),
        when(F.min(label) < F.max(label), auc).alias("area_under_roc"),
        avg(F.pow(col("score") - label, 2)).alias("brier_score"),
    )
