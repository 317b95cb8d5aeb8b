"""Exact substring deduplication using a suffix array partitioned by content.

Suffixes that share a long prefix are adjacent in the suffix array, and only that adjacency matters
here. The array is therefore built in shards that keep such suffixes together (see `repeats`). Each
shard sorts its suffixes with the difference-cover algorithm and compares adjacent prefixes.
Recursing over the whole corpus would instead shuffle several machine words per byte at each level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from patronkit.llm.difference_cover import sort_suffixes
from patronkit.llm.ragged import RaggedArray, concat_ranges
from patronkit.llm.repeats import SPANS_FIELD, RepeatSearch
from patronkit.llm.runtime import Columns, map_chunks

_COMPARISON_BATCH_BYTES = 1 << 20


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    All occurrences are removed, including those within one document or in duplicate rows. Matches
    never cross document boundaries. Returns `doc_id`, `n_bytes`, the removed UTF-8 byte `spans` and
    the `kept` bytes, which may be cut mid-character. Null text is treated as empty.
    """
    search = RepeatSearch(
        min_bytes, RaggedArray.from_binary, np.uint8, repeated_prefixes
    )
    schema = f"doc_id bigint, n_bytes bigint, {SPANS_FIELD}, kept binary"
    return map_chunks(search.mark(docs), _remove_chunk_spans, schema)


def repeated_prefixes(shard: RaggedArray, length: int) -> np.ndarray:
    """Return the suffixes that share their first `length` bytes with a suffix array neighbour."""
    suffixes = sort_suffixes(shard)
    suffixes = suffixes[(shard.remaining() >= length)[suffixes]]
    equals_previous = np.zeros(len(suffixes) + 1, bool)
    batch_size = _COMPARISON_BATCH_BYTES // length + 1
    for start in range(1, len(suffixes), batch_size):
        prefixes = sliding_window_view(shard.values, length)[
            suffixes[start - 1 : start + batch_size]
        ]
        is_equal = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        equals_previous[start : start + len(is_equal)] = is_equal
    return suffixes[equals_previous[:-1] | equals_previous[1:]]


def _remove_chunk_spans(chunk: pa.RecordBatch) -> Columns:
    texts = RaggedArray.from_binary(chunk["text"])
    starts, ends = (field.to_numpy() for field in chunk["spans"].flatten().flatten())
    rows = np.repeat(np.arange(len(chunk)), chunk["spans"].value_lengths())
    kept_bytes = np.delete(
        texts.values, concat_ranges(texts.offsets[rows] + starts, ends - starts)
    )
    removed_counts = np.bincount(rows, ends - starts, len(chunk)).astype(np.int64)
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": texts.lengths,
        "spans": chunk["spans"],
        "kept": RaggedArray.from_lengths(
            kept_bytes, texts.lengths - removed_counts
        ).to_binary(),
    }
