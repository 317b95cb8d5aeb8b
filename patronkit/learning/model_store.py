"""Persist a fitted model (a small dataclass) as a versioned table containing one JSON line."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from patronkit.storage.tables import Table

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, folder: str) -> None:
    """Save `model` as the latest version in `folder`."""
    df = spark.range(1, numPartitions=1).select(
        lit(json.dumps(asdict(model))).alias("value")
    )
    Table(spark, folder, "text").publish(df)


def load_model(spark: SparkSession, model_type: type[Model], folder: str) -> Model:
    """Load the latest model version from `folder`."""
    return model_type(**json.loads(Table(spark, folder, "text").read().first().value))
