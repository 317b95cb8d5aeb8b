"""A merge-on-read table that supports upserts by key without a full rewrite."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from math import inf
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, struct, xxhash64

from patronkit.operators.combining import union_by_name
from patronkit.operators.joins import (
    ColumnNames,
    as_column_list,
    split_by_bloom_filter,
    skew_join,
    anti_join_wide_rows,
)
from patronkit.operators.ranking import first_per_key, top_per_key
from patronkit.operators.sizing import fits_broadcast
from patronkit.storage.tables import AppendLog
from patronkit.storage.workspace import materialize

ZONE_COLUMN = "_zone"
# Lookups with more distinct zones than this fall back to a single min/max range scan.
MAX_LISTED_ZONES = 10_000
MAX_ZONE_RANGES = 64

_METADATA_COLUMNS = ("_version", "_deleted", ZONE_COLUMN)
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}


class KeyedTable:
    """A table with one row per key, stored as a changelog that is merged on read.

    An upsert writes only its input rows. Every `fold_every` upserts are compacted into one segment,
    and two segments covering the same number of upserts are merged into one. Write amplification
    and the number of folders read therefore grow logarithmically. Rows with the same key are
    deduplicated by the `prefer` sort order, if given, and then by the latest version.

    Files are sorted by `zone`, a numeric clustering value derived from the key, so lookups can
    skip the Parquet pages of other zones. The default, a hash of the first key column, suits point
    lookups. A time value or an increasing id suits any number of keys within a narrow range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: ColumnNames,
        prefer: Sequence[Column] = (),
        fold_every: int = 16,
        zone: Column | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.keys = as_column_list(keys)
        self._layout = {**_SMALL_PAGE_OPTIONS, **(options or {})}
        self._order = [*prefer, desc("_version")]
        self._fold_every = fold_every
        default_zone = pmod(xxhash64(col(self.keys[0]).cast("string")), lit(1 << 20))
        self._zone = default_zone if zone is None else zone
        self._changes = AppendLog(spark, f"{path}/changes")
        self._folded = AppendLog(spark, f"{path}/folded-by-{fold_every}")

    def exists(self, before: float = inf) -> bool:
        """Return whether any version lower than `before` is committed."""
        return any(version < before for version, _ in self._changes.newest_first())

    def next_version(self) -> int:
        """Return the default version for the next upsert."""
        return self._changes.next_number()

    def upsert(
        self, df: DataFrame, version: int | None = None, delete_if: str | None = None
    ) -> DataFrame:
        """Upsert `df`, which must be unique by key, and return the written rows from storage.

        Writes are idempotent per `version`, so replaying a micro-batch is safe. `delete_if` names
        a boolean column that marks keys for deletion; it is not part of the table's schema.
        """
        if version is None:
            version = self.next_version()
        if delete_if:
            flagged = df.withColumnRenamed(delete_if, "_deleted")
        else:
            flagged = df.withColumn("_deleted", lit(False))
        versioned = flagged.withColumns(
            {"_version": lit(version).cast("long"), ZONE_COLUMN: self._zone}
        )
        written = self._changes.append(
            versioned.sortWithinPartitions(ZONE_COLUMN), version, **self._layout
        )
        if (version + 1) % self._fold_every == 0:
            since = self._fold_start(version + 1)
            history = self._history(version + 1, since)
            # Retain tombstones while an older segment may still contain the deleted key.
            compacted = self._latest(history) if since else self._fold(history)
            self._folded.append(
                compacted.sortWithinPartitions(ZONE_COLUMN), version, **self._layout
            )
        return written.drop(*_METADATA_COLUMNS)

    def read(self, before: float = inf) -> DataFrame:
        """Read the table with all versions lower than `before` applied."""
        return self._fold(self._history(before)).drop(*_METADATA_COLUMNS)

    def unfolded(self) -> DataFrame:
        """Read stored rows without a shuffle, including superseded rows but not tombstones."""
        return self._history(inf).where(~col("_deleted")).drop(*_METADATA_COLUMNS)

    def scan(self) -> DataFrame:
        """Return the same rows as `read`, optimized for a bulk load followed by partial updates.

        Superseded rows are identified using only the keys in later upserts, which avoids
        shuffling wide rows.
        """
        folders = self._folders(inf)
        df = self._changes.read_folders(folders)
        if len(folders) > 1:
            if fits_broadcast(df):
                return self.read()
            df = df.withColumn("_row", struct(*self.keys, "_version"))
            candidates, _ = split_by_bloom_filter(
                df, self._changes.read_folders(folders[1:]), self.keys
            )
            ranked = top_per_key(candidates, self.keys, self._order, len(folders))
            df = anti_join_wide_rows(
                df, materialize(ranked.where("place > 1").select("_row")), "_row"
            )
        return df.where(~col("_deleted")).drop("_row", *_METADATA_COLUMNS)

    def lookup(
        self, keys_df: DataFrame, before: float = inf, zones: Column | None = None
    ) -> DataFrame:
        """Return the rows of `read` matching `keys_df`, whose columns are some or all of the keys.

        If the zone cannot be derived from those columns, `zones` must be a filter on `ZONE_COLUMN`.
        """
        history = self._history(before)
        join_keys = keys_df.columns
        if zones is not None:
            history = history.where(zones)
        elif not fits_broadcast(history):
            history = history.where(self._zones_of(keys_df))
        if other_keys := [key for key in self.keys if key not in join_keys]:
            history = skew_join(
                history, keys_df, join_keys, "left_semi", spread_by=other_keys
            )
        else:
            history = history.join(keys_df, join_keys, "left_semi")
        return self._fold(history).drop(*_METADATA_COLUMNS)

    def with_stored(
        self, df: DataFrame, on: ColumnNames, before: float = inf
    ) -> DataFrame:
        """Union `df` with the stored rows matching its `on` key columns, flagged by `stored`."""
        if not self.exists(before):
            return df.withColumn("stored", lit(False))
        df = materialize(df)
        stored_df = self.lookup(df.select(*as_column_list(on)).distinct(), before)
        return union_by_name(
            [
                df.withColumn("stored", lit(False)),
                stored_df.withColumn("stored", lit(True)),
            ]
        )

    def _zones_of(self, keys_df: DataFrame) -> Column:
        """Build a range filter that covers the zones of `keys_df` and skips the largest gaps."""
        zones_df = keys_df.select(self._zone.alias(ZONE_COLUMN)).distinct()
        zones = sorted(row[0] for row in zones_df.take(MAX_LISTED_ZONES + 1))
        if not zones:
            return lit(False)
        if len(zones) > MAX_LISTED_ZONES:
            return col(ZONE_COLUMN).between(
                *zones_df.agg(F.min(ZONE_COLUMN), F.max(ZONE_COLUMN)).first()
            )
        largest_gaps = sorted(pairwise(zones), key=lambda gap: gap[0] - gap[1])[
            : MAX_ZONE_RANGES - 1
        ]
        bounds = sorted(
            [zones[0], *(bound for gap in largest_gaps for bound in gap), zones[-1]]
        )
        return reduce(or_, map(col(ZONE_COLUMN).between, bounds[::2], bounds[1::2]))

    def _history(self, before: float, since: int = 0) -> DataFrame:
        """Read the versions in [`since`, `before`), using compacted segments where possible."""
        return self._changes.read_folders(self._folders(before, since))

    def _folders(self, before: float, since: int = 0) -> list[str]:
        """List the folders that `_history` reads, oldest first."""
        folders = []
        end = min(before, self.next_version())
        while end > since:
            if end % self._fold_every == 0 and (
                compacted_folder := self._folded.find(end - 1)
            ):
                start = self._fold_start(end)
                folders.insert(0, compacted_folder)
            else:
                start = (end - 1) // self._fold_every * self._fold_every
                folders[:0] = [
                    path
                    for version, path in self._changes.complete(start).items()
                    if version < end
                ]
            end = start
        return folders

    def _fold_start(self, end: int) -> int:
        """Return the first version of the compacted segment ending at `end` (exclusive)."""
        compaction_count = end // self._fold_every
        return (compaction_count & (compaction_count - 1)) * self._fold_every

    def _latest(self, history: DataFrame) -> DataFrame:
        return first_per_key(history, self.keys, self._order)

    def _fold(self, history: DataFrame) -> DataFrame:
        return self._latest(history).where(~col("_deleted"))
