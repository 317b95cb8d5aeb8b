"""Tables stored as versioned folders, each visible only once it is committed.

Every write goes to a new folder and commits by creating an empty marker file. Readers list the
markers, so they never see partial writes or mixed versions, and nothing is overwritten or deleted.
A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronkit.storage.workspace import run_concurrently

COMMIT_MARKER = "_COMPLETE"
# Later versions are sharded into subfolders of this size, so finding the latest lists few folders.
VERSIONS_PER_SHELF = 256


class VersionStore:
    """Manages the versioned folders under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield committed (version, folder) pairs, newest first. Older shards are listed lazily."""
        shard_names = sorted(path.getName() for path in self._glob(self.path, "from-*"))
        for shard_path in [
            *(f"{self.path}/{name}" for name in reversed(shard_names)),
            self.path,
        ]:
            yield from reversed(self._on_shelf(shard_path).items())

    def complete(self, min_version: int = 0) -> dict[int, str]:
        """Map committed versions from `min_version` onward to their folders, in ascending order."""
        return dict(
            sorted(
                takewhile(lambda entry: entry[0] >= min_version, self.newest_first())
            )
        )

    def find(self, version: int) -> str | None:
        """Return the folder of `version`, or None if it is not committed."""
        return self._on_shelf(self._shelf_of(version)).get(version)

    def exists(self) -> bool:
        """Return whether any version is committed."""
        return self.next_number() > 0

    def next_number(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return next((version + 1 for version, _ in self.newest_first()), 0)

    def latest(self) -> str:
        """Return the folder of the latest committed version."""
        for _, folder in self.newest_first():
            return folder
        raise FileNotFoundError(f"no complete version under {self.path}")

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a folder for `version` (default: the next) and commit it if the block succeeds."""
        if version is None:
            version = self.next_number()
        folder = f"{self._shelf_of(version)}/v{version:010d}-{uuid4().hex[:12]}"
        yield folder
        self._files.create(
            self._hadoop_path(f"{folder}/{COMMIT_MARKER}"), False
        ).close()

    def _shelf_of(self, version: int) -> str:
        shard_start = version - version % VERSIONS_PER_SHELF
        return f"{self.path}/from-{shard_start:010d}" if shard_start else self.path

    def _on_shelf(self, shard_path: str) -> dict[int, str]:
        names = sorted(
            marker.getParent().getName()
            for marker in self._glob(shard_path, f"v*/{COMMIT_MARKER}")
        )
        return {int(name[1:].split("-")[0]): f"{shard_path}/{name}" for name in names}

    def _glob(self, folder: str, pattern: str) -> list:
        escaped_folder = "".join(f"\\{c}" if c in "\\*?[]{}" else c for c in folder)
        matches = (
            self._files.globStatus(self._hadoop_path(f"{escaped_folder}/{pattern}"))
            or []
        )
        return [match.getPath() for match in matches]


class Table(VersionStore):
    """A table that is replaced atomically. Readers see either the old or the new version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path)
        self._format = {"format": file_format, **(options or {})}

    def publish(
        self, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Write a new version and return a DataFrame backed by the written files."""
        with self.writing() as folder:
            df.write.save(folder, partitionBy=partition_by, **self._format)
        return self.spark.read.load(folder, schema=df.schema, **self._format)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest version. Formats that do not store types require a `schema`."""
        return self.spark.read.load(self.latest(), schema=schema, **self._format)


class TableGroup(VersionStore):
    """A group of Parquet tables that are committed together atomically."""

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write a new version with one folder per table and return the tables read from it."""
        with self.writing() as folder:
            run_concurrently(
                self.spark,
                *(
                    partial(df.write.parquet, f"{folder}/{name}")
                    for name, df in tables.items()
                ),
            )
        return {
            name: self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")
            for name, df in tables.items()
        }

    def read(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables from a single version, the latest committed one."""
        folder = self.latest()
        return {name: self.spark.read.parquet(f"{folder}/{name}") for name in names}


class AppendLog(VersionStore):
    """An append-only Parquet table written in atomic batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        super().__init__(spark, path)
        self._schema = schema

    def append(
        self, df: DataFrame, version: int | None = None, **options: object
    ) -> DataFrame:
        """Append a batch and read it back. The write is skipped if `version` is already committed."""
        self._schema = self._schema or df.schema
        folder = None if version is None else self.find(version)
        if folder is None:
            with self.writing(version) as folder:
                df.write.options(**options).parquet(folder)
        return self.read_folders([folder])

    def read(self) -> DataFrame:
        """Read all currently committed batches. Later commits do not appear in the result."""
        return self.read_folders(list(self.complete().values()))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the batches stored in `folders`."""
        if not folders and not self._schema:
            raise FileNotFoundError(f"no complete batch under {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*folders)
