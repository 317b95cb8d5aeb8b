"""Partition a corpus into small shards so that identical windows land in the same shard.

A window is a fixed number of consecutive symbols (bytes or words) in one document. Its *anchor* is
a minimizer: the substring, a quarter of the window long, that starts where the hash is lowest.
Identical windows therefore have identical anchors. Consecutive windows usually share an anchor and
together form a *segment*. Segments are sharded by anchor, and the caller's search function finds
the repeated windows within each shard.

Only hashes are shuffled until the text to search is known. A segment with a unique anchor has no
repeats. Identical segments are deduplicated and counted, so search cost does not depend on the
number of copies. Neither optimization changes the result.

A hot anchor has too many distinct segments for one shard, for example at the boundary of a widely
quoted passage. Its segments are split again using longer anchors. At the last level the anchor is
the whole window and has a single distinct segment, so shard size is bounded for any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from patronkit.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    doc_id,
    join_results_to_texts,
    select_keyed_texts,
    row_key,
    text_or_empty,
)
from patronkit.llm.ragged import RaggedArray, hash_ngrams, concat_ranges, hash_slices
from patronkit.llm.runtime import (
    Columns,
    ensure_parallelism,
    map_chunks,
    materialize,
    materialize_and_clean_up,
)
from patronkit.operators.combining import union_by_name
from patronkit.operators.joins import skew_join
from patronkit.operators.sizing import get_shuffle_partitions

SHARD_SYMBOLS = 250_000
# An anchor is hot (the `crowded` column) if its distinct segments total more symbols than this.
MAX_ANCHOR_SYMBOLS = 1_000_000

SPANS_FIELD = "spans array<struct<start: bigint, end: bigint>>"

_CUT_CHUNK_BYTES = 128 * 1024
_POSITION_KEY = [*ROW_KEY, "start"]
_CONTENT_KEY = ["anchor", "digest"]
_SEGMENT_FIELDS = f"{ROW_KEY_FIELDS}, start bigint, length int, anchor bigint"
_SPAN_FIELDS = f"{ROW_KEY_FIELDS}, start bigint, end bigint"


@dataclass(frozen=True)
class RepeatSearch:
    """A distributed search for repeated windows, with a configurable per-shard search function.

    `symbols` converts texts to sequences of `dtype`. `search` takes a shard's sequences and the
    window length, and returns the start positions of windows that occur more than once.
    `anchor_shares` gives the anchor length at each level as a fraction of the window length.
    """

    window: int
    symbols: Callable[[pa.Array], RaggedArray]
    dtype: type
    search: Callable[[RaggedArray, int], np.ndarray]
    anchor_shares: tuple[float, ...] = (1 / 4, 15 / 16, 1)

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a window has at least one symbol")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `text` and `spans` (maximal runs covered by repeated windows).

        Spans use zero-based symbol offsets, and `end` is exclusive.
        """
        spans = materialize_and_clean_up(
            docs.sparkSession,
            lambda: _merge_spans(self._spans(select_keyed_texts(docs)), self.window),
        )
        joined = join_results_to_texts(
            docs.select(*row_key(), doc_id(), text_or_empty()), spans, "left"
        )
        return joined.select(
            "doc_id", "text", coalesce("spans", array()).alias("spans")
        )

    def _spans(self, texts: DataFrame) -> DataFrame:
        """Return the row key, `start` and `end` of possibly overlapping spans covering all repeats."""
        segments = materialize_and_clean_up(
            texts.sparkSession, partial(self._with_shared_anchor, texts)
        )
        distinct_segments = materialize(
            segments.groupBy(*_CONTENT_KEY)
            .agg(
                count("*").alias("count"),
                F.min(struct(*_POSITION_KEY, "length")).alias("first"),
            )
            .select(*_CONTENT_KEY, "count", "first.*")
        )
        dup_counts = distinct_segments.where(col("count") > 1).select(
            *_CONTENT_KEY, "count"
        )
        dup_spans = skew_join(
            segments,
            dup_counts,
            _CONTENT_KEY,
            "left_semi",
            spread_by=_POSITION_KEY,
            counts=dup_counts,
        ).select(*_POSITION_KEY, (col("start") + col("length")).alias("end"))
        return union_by_name(
            [dup_spans, *self._searched_spans(texts, distinct_segments)]
        )

    def _with_shared_anchor(self, texts: DataFrame) -> DataFrame:
        schema = f"{_SEGMENT_FIELDS}, digest bigint"
        segments = materialize(
            map_chunks(
                ensure_parallelism(texts),
                self._cut,
                schema,
                chunk_bytes=_CUT_CHUNK_BYTES,
            )
        )
        shared_anchors = materialize(
            segments.groupBy("anchor").count().where(col("count") > 1)
        )
        return skew_join(
            segments,
            shared_anchors,
            "anchor",
            "left_semi",
            spread_by=_POSITION_KEY,
            counts=shared_anchors,
        )

    def _searched_spans(
        self, texts: DataFrame, distinct_segments: DataFrame
    ) -> list[DataFrame]:
        """Find repeated spans in segments that have no exact duplicate."""
        anchor_stats = materialize(
            distinct_segments.groupBy("anchor")
            .agg(
                count("*").alias("members"),
                F.sum("length").alias("symbols"),
                F.min("count").alias("fewest_copies"),
            )
            .where((col("members") > 1) & (col("fewest_copies") == 1))
            .withColumn("crowded", col("symbols") > MAX_ANCHOR_SYMBOLS)
        )
        symbol_counts = dict(anchor_stats.groupBy("crowded").sum("symbols").collect())
        if not symbol_counts:
            return []
        candidates = skew_join(
            distinct_segments,
            anchor_stats.select("anchor", "crowded"),
            "anchor",
            spread_by="digest",
            counts=anchor_stats.select("anchor", col("members").alias("count")),
        )
        segment_struct = struct("start", "length", "anchor", "crowded")
        segments_by_row = candidates.groupBy(*ROW_KEY).agg(
            collect_list(segment_struct).alias("wanted")
        )
        schema = f"{_SEGMENT_FIELDS}, crowded boolean, content binary"
        contents = materialize(
            map_chunks(
                join_results_to_texts(texts, segments_by_row), self._extract, schema
            )
        )
        span_dfs = []
        if False in symbol_counts:
            span_dfs.append(
                materialize(
                    self._search_shards(
                        contents.where("NOT crowded"), symbol_counts[False]
                    )
                )
            )
        if True in symbol_counts:
            span_dfs.append(self._split_crowds(contents.where("crowded")))
        return span_dfs

    def _search_shards(self, contents: DataFrame, symbols: int) -> DataFrame:
        def search_shard(shard: pa.Table) -> pa.Table:
            segments = RaggedArray.from_binary(
                shard["content"].combine_chunks(), self.dtype
            )
            match_starts = np.sort(self.search(segments, self.window))
            # Every window in a segment contains its anchor, so the matches form one contiguous span.
            rows, first_indices, counts = np.unique(
                segments.rows_at(match_starts), return_index=True, return_counts=True
            )
            shift = shard["start"].to_numpy()[rows] - segments.offsets[rows]
            return pa.table(
                {
                    **{name: shard[name].take(rows) for name in ROW_KEY},
                    "start": shift + match_starts[first_indices],
                    "end": shift
                    + match_starts[first_indices + counts - 1]
                    + self.window,
                }
            )

        shard = pmod("anchor", lit(symbols // SHARD_SYMBOLS + 1)).alias("shard")
        # Fix the partition count, since searching costs far more per byte than Spark would assume.
        num_partitions = get_shuffle_partitions(contents.sparkSession)
        partitioned = contents.select(shard, *_POSITION_KEY, "content").repartition(
            num_partitions, "shard"
        )
        return partitioned.groupBy("shard").applyInArrow(search_shard, _SPAN_FIELDS)

    def _split_crowds(self, contents: DataFrame) -> DataFrame:
        """Recursively search the segments of hot anchors as separate texts, using longer anchors."""
        next_search = replace(
            self,
            symbols=partial(RaggedArray.from_binary, dtype=self.dtype),
            anchor_shares=self.anchor_shares[1:],
        )
        texts = contents.select(
            "row_id",
            xxhash64(*_POSITION_KEY).alias("row_hash"),
            struct(*_POSITION_KEY).alias("origin"),
            col("content").alias("text"),
        )
        spans = next_search._spans(texts.drop("origin")).join(
            texts.drop("text"), ROW_KEY
        )
        return spans.select(
            *(f"origin.{name}" for name in ROW_KEY),
            *(
                (col("origin.start") + col(bound)).alias(bound)
                for bound in ("start", "end")
            ),
        )

    def _cut(self, chunk: pa.RecordBatch) -> Columns:
        texts = self.symbols(chunk["text"])
        anchor_length = max(int(self.window * self.anchor_shares[0]), 1)
        ngram_hashes = hash_ngrams(texts.values, min(anchor_length, 8))
        anchor_positions = _sliding_argmin(
            ngram_hashes, self.window - anchor_length + 1
        )
        anchor_changes = (
            np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1
        )
        start_limits = np.maximum(
            texts.offsets[1:] - self.window + 1, texts.offsets[:-1]
        )
        bounds = np.unique(
            np.concatenate([anchor_changes, texts.offsets, start_limits])
        )
        rows = texts.rows_at(bounds[:-1])
        is_valid_start = bounds[:-1] < start_limits[rows]
        rows, starts = rows[is_valid_start], bounds[:-1][is_valid_start]
        lengths = np.diff(bounds)[is_valid_start] + self.window - 1
        anchor_starts = anchor_positions[starts].astype(np.int64)
        return {
            **{name: chunk[name].take(rows) for name in ROW_KEY},
            "start": starts - texts.offsets[rows],
            "length": lengths,
            "anchor": hash_slices(texts.values, anchor_starts, anchor_length),
            "digest": hash_slices(texts.values, starts, lengths),
        }

    def _extract(self, chunk: pa.RecordBatch) -> Columns:
        texts = self.symbols(chunk["text"])
        segments = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        rows = np.repeat(np.arange(len(chunk)), chunk["wanted"].value_lengths())
        lengths = segments["length"].to_numpy()
        content = texts.values[
            concat_ranges(texts.offsets[rows] + segments["start"].to_numpy(), lengths)
        ]
        return {
            **{name: chunk[name].take(rows) for name in ROW_KEY},
            **{name: segments[name] for name in segments.column_names},
            "content": RaggedArray.from_lengths(content, lengths).to_binary(),
        }


def total_span_length(spans: str) -> Column:
    """Return the total number of symbols covered by the spans in a column."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, by their upper 32 bits."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def _merge_spans(spans: DataFrame, window: int) -> DataFrame:
    """Merge each row's spans into maximal runs, splitting where the nth end precedes the next start."""
    starts, ends = col("starts"), col("ends")

    def has_gap_before(index: Column) -> Column:
        return coalesce(get(starts, index) > get(ends, index - 1), lit(True))

    # Spans that start less than a window apart overlap, so pre-aggregate them in window-sized buckets.
    return (
        spans.groupBy(*ROW_KEY, floor(col("start") / window))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(collect_list(struct("start", "end")).alias("spans"))
        .withColumns(
            {f"{bound}s": sort_array(f"spans.{bound}") for bound in ("start", "end")}
        )
        .select(
            *ROW_KEY,
            F.filter(starts, lambda _, index: has_gap_before(index)).alias("start"),
            F.filter(ends, lambda _, index: has_gap_before(index + 1)).alias("end"),
        )
        .select(*ROW_KEY, arrays_zip("start", "end").alias("spans"))
    )
