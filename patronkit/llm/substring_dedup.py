"""Remove long repeated word sequences using relative Lempel-Ziv (RLZ) parsing.

The corpus serves as its own reference and is partitioned into reference blocks. Each document
segment is parsed against the only block that can contain a long match for it (see `repeats`), which
is equivalent to parsing it against every block. Parsing is greedy: each factor is the longest match
that starts elsewhere in the block. Long factors are duplicates. A repeat may also span two factors,
so windows that cross a factor boundary are checked as well.
"""

from __future__ import annotations

import re
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from patronkit.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN
from patronkit.llm.difference_cover import sort_suffixes
from patronkit.llm.ragged import RaggedArray, concat_ranges, word_hashes
from patronkit.llm.repeats import SPANS_FIELD, RepeatSearch
from patronkit.llm.runtime import Columns, map_chunks

_SPACED_WORD = re.compile(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*".encode())
_COMPARISON_BATCH_WORDS = 16


class Factors(NamedTuple):
    """Lempel-Ziv factors in text order. A word that occurs only once has factor length 0."""

    starts: np.ndarray
    lengths: np.ndarray


class ReferenceBlock:
    """Word sequences indexed by a suffix array."""

    def __init__(self, sequences: RaggedArray):
        word_ids = np.unique(sequences.values, return_inverse=True)[1].astype(np.int32)
        self._offsets = sequences.offsets
        padded = np.pad(word_ids, (0, _COMPARISON_BATCH_WORDS))
        self._words_from = sliding_window_view(padded, _COMPARISON_BATCH_WORDS)
        # Use the empty suffix as a sentinel at both ends, so every real suffix has two neighbours.
        self._remaining = np.append(sequences.remaining(), 0)
        suffixes = sort_suffixes(RaggedArray(word_ids, sequences.offsets))
        self._suffixes = np.pad(suffixes, 1, constant_values=len(word_ids))
        self._rank = np.empty(len(word_ids), np.int64)
        self._rank[suffixes] = np.arange(1, len(word_ids) + 1)

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length, in words, of each position's longest match elsewhere in the block."""
        predecessors, successors = (
            self._suffixes[self._rank[positions] + offset] for offset in (-1, 1)
        )
        return np.maximum(
            self._agreeing(positions, predecessors),
            self._agreeing(positions, successors),
        )

    def parse(self) -> Factors:
        """Factorize greedily from left to right, vectorized across all sequences."""
        lengths = np.full(len(self._rank), -1)
        cursors = self._offsets[:-1]
        ends = self._offsets[1:]
        while (unfinished := cursors < ends).any():
            cursors = cursors[unfinished]
            ends = ends[unfinished]
            lengths[cursors] = self.longest_match(cursors)
            cursors = cursors + np.maximum(lengths[cursors], 1)
        starts = np.flatnonzero(lengths >= 0)
        return Factors(starts, lengths[starts])

    def _agreeing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lengths = np.minimum(self._remaining[left], self._remaining[right])
        lcp_lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(max_lengths)
        while len(active):
            left_words, right_words = (
                self._words_from[starts[active] + lcp_lengths[active]]
                for starts in (left, right)
            )
            num_matched = np.logical_and.accumulate(
                left_words == right_words, axis=1
            ).sum(axis=1)
            lcp_lengths[active] += num_matched
            active = active[
                (num_matched == _COMPARISON_BATCH_WORDS)
                & (lcp_lengths[active] < max_lengths[active])
            ]
        return np.minimum(lcp_lengths, max_lengths)


def remove_repeated_passages(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every passage of at least `min_words` words that occurs more than once in the corpus.

    Words are compared exactly, ignoring the whitespace between them. All occurrences are removed,
    including those within one document or in duplicate rows. Returns each row's `doc_id`,
    `n_words`, removed word `spans` and remaining `text`, in which each word keeps its trailing
    whitespace. Null texts are treated as empty.
    """
    search = RepeatSearch(min_words, word_hashes, np.uint64, repeated_windows)
    schema = f"doc_id bigint, n_words bigint, {SPANS_FIELD}, text binary"
    deduplicated = map_chunks(search.mark(docs), _remove_chunk_spans, schema)
    return deduplicated.withColumn("text", deduplicated["text"].cast("string"))


def repeated_windows(sequences: RaggedArray, window: int) -> np.ndarray:
    """Return the start positions of repeated windows, within factors or across their boundaries."""
    block = ReferenceBlock(sequences)
    starts, lengths = block.parse()
    interior_starts = concat_ranges(starts, np.maximum(lengths - window + 1, 0))

    # A repeat that crosses a boundary ends within the next factor, or that factor would be longer.
    ends = starts + lengths
    min_starts = np.maximum(starts[:-1] + 1, ends[:-1] - window + 1)
    max_starts = np.minimum(ends[:-1] - 1, ends[1:] - window)
    boundary_starts = concat_ranges(
        min_starts, np.maximum(max_starts - min_starts + 1, 0)
    )
    boundary_starts = boundary_starts[sequences.remaining()[boundary_starts] >= window]
    return np.concatenate(
        [
            interior_starts,
            boundary_starts[block.longest_match(boundary_starts) >= window],
        ]
    )


def _remove_chunk_spans(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    return {
        "doc_id": chunk["doc_id"],
        "n_words": [len(text.split()) for text in texts],
        "spans": chunk["spans"],
        "text": list(map(_remove_spans, texts, chunk["spans"].to_pylist())),
    }


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    if not spans:
        return text
    words = _SPACED_WORD.findall(text)
    gaps = pairwise([{"end": 0}, *spans, {"start": len(words)}])
    return b"".join(
        b"".join(words[prev_span["end"] : next_span["start"]])
        for prev_span, next_span in gaps
    )
