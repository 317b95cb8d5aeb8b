"""Helpers for running Arrow functions on executors and materializing intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import patronkit
from patronkit.operators.sizing import estimate_size_bytes
from patronkit.session import session_settings
from patronkit.storage.workspace import materialize_with_cleanup, new_folder_path

# Target bytes of text per function call. Working arrays can be tens of times larger.
CHUNK_BYTES = 1024 * 1024
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES)}
# Minimum size of stored text that justifies the overhead of a separate task.
MIN_TASK_BYTES = 512 * 1024

_STEP_CONF = {
    # Shuffle files can be as large as the corpus and are never read once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    **SMALL_BATCH_CONF,
}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()

Columns = Mapping[str, object]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and let Spark clean up its shuffle files."""
    return materialize_and_clean_up(df.sparkSession, lambda: df)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete any intermediate results it wrote."""
    with session_settings(spark, _STEP_CONF):
        return materialize_with_cleanup(spark, compute)


def ensure_parallelism(texts: DataFrame) -> DataFrame:
    """Repartition `texts` if it has so few input files that most cores would be idle.

    Processing text costs far more than shuffling it. A corpus with at least one file or split per
    two cores is returned unchanged, so this never shuffles a large input.
    """
    spark = texts.sparkSession
    size_bytes = estimate_size_bytes(texts)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    has_few_splits = (
        2 * size_bytes <= num_partitions * spark._jconf.filesMaxPartitionBytes()
    )
    if has_few_splits and 0 < 2 * len(texts.inputFiles()) <= num_partitions:
        return texts.repartition(num_partitions)
    return texts


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows, each with about `chunk_bytes` in the `sized_by` column.

    `func` must map each column name in `schema` to an array or list, with any number of rows.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, sized_by, chunk_bytes):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], sized_by: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks that exceed `chunk_bytes` by at most one row."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // chunk_bytes, prepend=-1)
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip file so executors can import it without installing it."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package_dir = Path(patronkit.__file__).parent
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{new_folder_path(spark, 'code')}.zip"
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(zip_path)
        stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
            hadoop_path, False
        )
        stream.write(archive.getvalue())
        stream.close()
        context.addPyFile(zip_path)
    _shipped_contexts.add(context)
