"""NumPy-backed ragged arrays, and helpers for encoding texts as byte or word sequences."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences. Row `i` is `values[offsets[i]:offsets[i + 1]]`; offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split `values` into consecutive sequences of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, strings: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """Create a zero-copy view of string or binary values as sequences of `dtype`."""
        strings = strings.cast(pa.large_binary())
        _, offset_buffer, data_buffer = strings.buffers()
        byte_offsets = np.frombuffer(
            offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per sequence."""
        byte_offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def remaining(self) -> np.ndarray:
        """Return the length of the sequence suffix that starts at each value."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def take(self, rows: np.ndarray | pa.Array) -> RaggedArray:
        """Select sequences by row index, in the order given."""
        return RaggedArray.from_binary(self.to_binary().take(rows), self.values.dtype)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of sequences."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])


class HashIndex:
    """Sorted index of distinct 64-bit hashes, optimized for lookups that mostly miss."""

    _FILTER_BITS = 20

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._maybe_listed = np.zeros(1 << self._FILTER_BITS, bool)
        self._maybe_listed[self._filter_places(self.hashes)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes, both in the input and in the index."""
        positions = np.flatnonzero(self._maybe_listed[self._filter_places(hashes)])
        hash_ids = np.searchsorted(self.hashes, hashes[positions]).clip(
            max=len(self) - 1
        )
        is_match = self.hashes[hash_ids] == hashes[positions]
        return positions[is_match], hash_ids[is_match]

    def _filter_places(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._FILTER_BITS)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a fast hash of every n-gram of `length` values. If truncating, keep the high bits."""
    num_ngrams = max(len(values) - length + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(length):
        hashes += values[shift : shift + num_ngrams]
        hashes *= HASH_MULTIPLIER
    return hashes


def hash_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute the signed 64-bit XXH3 hash of each slice."""
    data, itemsize = values.tobytes(), values.itemsize
    bounds = zip(
        memoryview(starts * itemsize),
        memoryview((starts + lengths) * itemsize),
        strict=True,
    )
    digests = (xxh3_64_intdigest(data[start:end]) for start, end in bounds)
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Tokenize on ASCII whitespace; return each text's word ids and the vocabulary they index."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0).to_numpy()
    return (
        RaggedArray.from_lengths(encoded.indices.to_numpy(), lengths),
        encoded.dictionary,
    )


def word_hashes(
    texts: pa.Array, fold: Callable[[pa.Array], pa.Array] | None = None
) -> RaggedArray:
    """Return each text's 64-bit word hashes, skipping words that `fold` normalizes to empty."""
    word_ids, vocabulary = split_words(texts)
    if fold:
        vocabulary = fold(vocabulary)
        word_ids = word_ids.where(
            (pc.binary_length(vocabulary).to_numpy() > 0)[word_ids.values]
        )
    return RaggedArray(hash_strings(vocabulary)[word_ids.values], word_ids.offsets)


def hash_strings(words: pa.Array) -> np.ndarray:
    """Compute the 64-bit XXH3 hash of each string."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))


def fold_words(words: pa.Array) -> pa.Array:
    """Normalize words by lowercasing them and stripping punctuation and symbols."""
    lowered = pc.utf8_lower(words)
    needs_stripping = pc.invert(pc.utf8_is_alnum(lowered))
    stripped = pc.replace_substring_regex(
        lowered.filter(needs_stripping), r"[^\pL\pM\pN]+", ""
    )
    return pc.replace_with_mask(lowered, needs_stripping, stripped)
