"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from patronkit.llm.ragged import RaggedArray, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
# Larger chunks benefit more from word deduplication.
CHUNK_BYTES = 2 * 1024 * 1024
# Together these limit each worker's word cache to about 120 MB.
MAX_CACHED_WORDS = 680_000
MAX_CACHED_WORD_BYTES = 24
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file and its end-of-document token id.

    `by_word` encodes each distinct word once, which is several times faster. The ids are identical
    if the tokenizer always splits before a run of whitespace and between a letter and a comma or
    period, as the usual byte-level and end-of-word patterns do. With `special_as_text`, special
    tokens that appear in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    by_word: bool = False
    special_as_text: bool = False

    def encoder(self, spark: SparkSession) -> Callable[[pa.Array], RaggedArray]:
        """Broadcast the tokenizer and return an encode function. Executors need no file access."""
        definition = spark.sparkContext.broadcast(Path(self.path).read_text("utf-8"))
        return lambda texts: _get_worker_encoder(self, definition.value).encode(texts)


class Encoder:
    """A loaded tokenizer with a bounded cache of encoded words."""

    def __init__(self, settings: TokenizerFile, definition: str):
        self._settings = settings
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = settings.special_as_text
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids, followed by the end-of-document id."""
        data = RaggedArray.from_binary(texts)
        is_boundary = np.zeros(len(data.values) + 1, bool)
        if self._settings.by_word:
            is_boundary[2:-1] = _find_word_boundaries(data.values)
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = RaggedArray(data.values, boundaries).to_binary().dictionary_encode()
        packed_ids = self._recall(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = RaggedArray.from_binary(
            pa.array(packed_ids, pa.large_binary()).take(words.indices), ID_TYPE
        )
        offsets = ids.offsets[np.searchsorted(boundaries, data.offsets)]
        terminated_ids = np.insert(ids.values, offsets[1:], self._settings.end_id)
        return RaggedArray(terminated_ids, offsets + np.arange(len(offsets)))

    def _recall(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed token ids, encoding any cache misses.

        Common words appear early, so a full cache stops growing instead of evicting entries.
        """
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            max_word_bytes = (
                MAX_CACHED_WORD_BYTES if len(self._known) < MAX_CACHED_WORDS else 0
            )
            encoded = self._encode_apart([words[i].decode() for i in indices])
            for i, ids in zip(indices, encoded, strict=True):
                packed_ids[i] = ids
                if len(words[i]) <= max_word_bytes:
                    self._known[words[i]] = ids
        return packed_ids

    def _encode_apart(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        data = np.array(encoding.ids, ID_TYPE).tobytes()
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        byte_offsets = ID_TYPE.itemsize * lengths_to_offsets(counts)
        return [data[start:end] for start, end in pairwise(byte_offsets.tolist())]


@lru_cache(maxsize=1)
def _get_worker_encoder(settings: TokenizerFile, definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(settings, definition)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over `data[2:]` marking bytes that follow a guaranteed word boundary."""
    before_previous = data[:-2]
    previous = data[1:-1]
    byte = data[2:]
    # Printable ASCII and two-byte characters from U+00C0 upwards are never whitespace.
    after_visible = _between(previous, 0x21, 0x7E) | _between(
        before_previous, 0xC3, 0xDF
    )
    after_letter = _between(previous | 0x20, ord("a"), ord("z"))
    is_whitespace = (byte == ord(" ")) | (byte == ord("\n"))
    is_punctuation = (byte == ord(",")) | (byte == ord("."))
    return after_visible & is_whitespace | after_letter & is_punctuation


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)
