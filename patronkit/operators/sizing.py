"""Size estimates and session settings that operators use to choose an execution strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate, which is based on file sizes and tends to overestimate joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold >= 0 and estimate_size_bytes(df) <= threshold
