"""An inverted index that uses block-max WAND to find all items meeting a score threshold.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from operator import attrgetter

import numpy as np

from patronkit.llm.ragged import HashIndex, RaggedArray, concat_ranges

BLOCK_POSTINGS = 32
_EXHAUSTED = 2**62


class BlockMaxIndex:
    """Posting lists of (item, score) keyed by term hash, with the max score per list and block."""

    def __init__(self, terms: np.ndarray, items: np.ndarray, scores: np.ndarray):
        order = np.lexsort((items, terms))
        self.terms = HashIndex(terms)
        lengths = np.unique_counts(terms).counts
        self._items = RaggedArray.from_lengths(items[order], lengths)
        self._scores = RaggedArray(scores[order], self._items.offsets)
        starts = self._items.offsets[:-1]
        num_blocks = -(-lengths // BLOCK_POSTINGS)
        block_starts = np.repeat(starts, num_blocks) + BLOCK_POSTINGS * concat_ranges(
            0 * num_blocks, num_blocks
        )
        block_maxes = np.maximum.reduceat(self._scores.values, block_starts)
        self._block_best = RaggedArray.from_lengths(block_maxes, num_blocks)
        self.best = np.maximum.reduceat(self._scores.values, starts)

    def search(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (item, total score) for items scoring at least `threshold` over the given terms.

        `term_ids` selects posting lists by their term's index in `terms`.
        """
        cursors = [
            _PostingCursor(self._items[i], self._scores[i], self._block_best[i])
            for i in term_ids
        ]
        while True:
            cursors.sort(key=attrgetter("item"))
            bounds = zip(
                cursors, accumulate(cursor.best for cursor in cursors), strict=True
            )
            pivot = next(
                (cursor.item for cursor, bound in bounds if bound >= threshold),
                _EXHAUSTED,
            )
            if pivot == _EXHAUSTED:
                return
            leading = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxes, block_ends = zip(
                *(cursor.block_of(pivot) for cursor in leading), strict=True
            )
            if sum(block_maxes) < threshold:
                items_after_pivot = (cursor.item for cursor in cursors[len(leading) :])
                target = min(*block_ends, next(items_after_pivot, _EXHAUSTED))
            elif leading[0].item < pivot:
                target = pivot
            else:
                score = sum(cursor.score() for cursor in leading)
                if score >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in leading:
                cursor.advance(target)


class _PostingCursor:
    """A cursor over a single posting list."""

    def __init__(self, items: np.ndarray, scores: np.ndarray, block_maxes: np.ndarray):
        self._items = items
        self._scores = scores
        self._block_best = block_maxes
        self._block_firsts = items[::BLOCK_POSTINGS]
        self._place = 0
        self.item = int(items[0])
        self.best = float(block_maxes.max())

    def score(self) -> float:
        return float(self._scores[self._place])

    def advance(self, target: int) -> None:
        self._place = bisect_left(self._items, target, self._place)
        self.item = (
            int(self._items[self._place])
            if self._place < len(self._items)
            else _EXHAUSTED
        )

    def block_of(self, item: int) -> tuple[float, int]:
        """Return the max score of the block covering `item` and the next block's first item."""
        next_block = bisect_left(self._block_firsts, item + 1)
        end = (
            self._block_firsts[next_block]
            if next_block < len(self._block_firsts)
            else _EXHAUSTED
        )
        return float(self._block_best[next_block - 1]), int(end)
