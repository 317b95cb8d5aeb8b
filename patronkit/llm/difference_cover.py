"""Suffix array construction with the DC3 algorithm (difference cover {1, 2} modulo 3).

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006.
"""

from __future__ import annotations

import numpy as np

from patronkit.llm.ragged import RaggedArray


def sort_suffixes(sequences: RaggedArray) -> np.ndarray:
    """Return the generalized suffix array for sequences of small, non-negative symbols."""
    n_sequences = len(sequences)
    # End each sequence with a unique sentinel that sorts first, so matches cannot span sequences.
    sentinels = np.arange(1, n_sequences + 1)
    text = np.insert(
        sequences.values.astype(np.int64) + n_sequences + 1,
        sequences.offsets[1:],
        sentinels,
    )
    return (np.cumsum(text > n_sequences) - 1)[build_suffix_array(text)[n_sequences:]]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of `text`, an array of positive integers."""
    size = len(text)
    if size < 2:
        return np.arange(size)
    base = max(int(text.max()), size) + 1
    padded = np.concatenate([text, np.zeros(3, np.int64)])
    pairs = padded[:-1] * base + padded[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at the sample positions. The mod-1 half may end with an all-padding triple.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * base + padded[sample + 2]
    order = np.argsort(triples)

    # Rank the triples. If there are ties, recursively sort the suffixes of the rank sequence.
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(sample):
        order = build_suffix_array(triple_ranks)
    sorted_sample = sample[order]
    sorted_sample = sorted_sample[sorted_sample < size]
    rank = np.zeros(size + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    # Merge in the mod-0 suffixes. Shifting by one or two symbols puts both compared suffixes in the sample.
    def pair_key(positions: np.ndarray) -> np.ndarray:
        return padded[positions] * base + rank[positions + 1]

    def triple_key(positions: np.ndarray) -> np.ndarray:
        return pairs[positions] * base + rank[positions + 2]

    sorted_mod0 = 3 * np.argsort(pair_key(np.arange(0, size, 3)))
    is_mod1 = sorted_sample % 3 == 1
    merge_indices = (
        np.arange(len(sorted_mod0))
        + np.searchsorted(pair_key(sorted_sample[is_mod1]), pair_key(sorted_mod0))
        + np.searchsorted(triple_key(sorted_sample[~is_mod1]), triple_key(sorted_mod0))
    )
    merged = np.full(size, -1)
    merged[merge_indices] = sorted_mod0
    merged[merged < 0] = sorted_sample
    return merged
