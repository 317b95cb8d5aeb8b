"""Working folders on shared storage that all executors can access and that survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Zstd compresses JSON payloads and hex digests far better than Spark's default, Snappy.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
}

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root().name


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="patronkit-")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/patronkit/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a new path under the checkpoint root."""
    return out_dir.rstrip("/") if out_dir else new_folder_path(spark, "run")


def materialize(
    df: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write `df` to Parquet under the checkpoint root and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size stats.
    """
    spark = df.sparkSession
    folder = new_folder_path(spark, "step")
    _temporary_folders.get([]).append(folder)
    df.write.options(**options).parquet(folder, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that `materialize` created inside the block."""
    created_folders: list[str] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate results it materialized."""
    with temporary_steps(spark):
        result = materialize(compute())
        result_folder = _temporary_folders.get().pop()
    _temporary_folders.get([]).append(result_folder)
    return result


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks overlap with other work."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        wrapped_actions = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
