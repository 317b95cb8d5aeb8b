"""Tests for partitioning documents across tasks."""

from __future__ import annotations

from patronkit.llm import runtime
from patronkit.llm.runtime import ensure_parallelism
from patronkit.session import session_settings
from patronkit.sources.shop import read_table
from tests.support import bag


def test_repartitions_only_large_inputs_with_too_few_splits(
    spark, small_dir, out, monkeypatch
):
    parallelism = spark.sparkContext.defaultParallelism
    docs_df = read_table(spark, small_dir, "documents")
    assert ensure_parallelism(docs_df) is docs_df

    monkeypatch.setattr(runtime, "MIN_TASK_BYTES", 100)
    repartitioned_df = ensure_parallelism(docs_df)
    assert repartitioned_df.rdd.getNumPartitions() == parallelism and bag(
        repartitioned_df
    ) == bag(docs_df)

    repartitioned_df.write.parquet(out)
    multi_file_df = spark.read.parquet(out)
    assert ensure_parallelism(multi_file_df) is multi_file_df
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert ensure_parallelism(docs_df) is docs_df
