"""Allow or block pages by matching their URLs against glob rules.

All rules are compiled into one Shift-And automaton with one bit per pattern position, using as many
64-bit words as needed. Each input byte advances every rule at once with a shift and two masks, so
wildcards never cause backtracking. No shuffle is required.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
)

from patronkit.llm.ragged import RaggedArray
from patronkit.llm.runtime import ship_package

# Limits the masks broadcast to each executor to 64 MB.
MAX_STATES = 1_000_000
# URLs are matched in batches whose states take up about this many 64-bit words.
_WORD_BATCH_SIZE = 1 << 16

# Separates host and path. Neither can contain it, and no wildcard matches it.
_SEPARATOR = "#"
_BYTES = np.arange(256)
_NO_BYTE = np.zeros(256, bool)
_ANY_BYTE = _BYTES != ord(_SEPARATOR)
_CONTINUATION = (_BYTES & 0xC0) == 0x80
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """An 'allow' or 'block' rule for a pattern such as `example.com/de/` or `*casino*`.

    The part before the first slash matches a host and all its subdomains; the rest is a path prefix.
    In both parts, `*` matches any text and `?` matches one character. When several rules match,
    precedence goes to the highest priority, then the longest pattern, then the first one listed.
    """

    verdict: str
    pattern: str
    priority: int = 0

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")

    def glob(self) -> str:
        """Return the glob to match against the entire canonical URL, `.host#path`."""
        host, slash, path = self.pattern.partition("/")
        return f"*.{host.translate(_LOWER_CASE)}{_SEPARATOR}{slash}{path}*"


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    url: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add `host`, `path`, the highest-precedence matching `rule` and its `verdict` to every row.

    A URL that is null or lacks `://` gets an empty host and path. If no rule matches, `rule` is null
    and the verdict is `default`. Existing columns with these four names are overwritten.
    """
    spark = pages.sparkSession
    ship_package(spark)
    ranked_rules = sorted(rules, key=lambda rule: (-rule.priority, -len(rule.pattern)))
    outcomes = pa.array(
        [*((rule.pattern, rule.verdict) for rule in ranked_rules), (None, default)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )
    broadcast_rules = spark.sparkContext.broadcast(
        (ShiftAnd([rule.glob() for rule in ranked_rules]), outcomes)
    )

    @arrow_udf("rule string, verdict string")
    def match_urls(canonical_urls: pa.Array) -> pa.Array:
        automaton, outcomes_by_rank = broadcast_rules.value
        return outcomes_by_rank.take(
            automaton.first_match(RaggedArray.from_binary(canonical_urls))
        )

    host, path = extract_host_and_path(col(url).cast("string"))
    outcome = match_urls(concat(lit("."), "host", lit(_SEPARATOR), "path"))
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("rule", outcome)
        .withColumns({"rule": col("rule.rule"), "verdict": col("rule.verdict")})
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path without its query or fragment."""
    host, path = (
        coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


class ShiftAnd:
    """A bit-parallel automaton that matches multiple globs at once.

    Each glob has a start state and one state per byte to match. For each input byte, `enters` marks
    the states reachable from their predecessor, and `stays` marks the states with a self-loop.
    """

    def __init__(self, globs: Sequence[str]):
        if sum(len(glob.encode()) for glob in globs) > MAX_STATES:
            raise ValueError(f"the rules need more than {MAX_STATES} states")
        compiled = [list(_iter_glob_states(glob)) for glob in globs]
        sizes = np.array([len(states) for states in compiled], np.int64)
        self.words = int(sizes.sum()) // 64 + 1
        self.finals = np.cumsum(sizes) - 1
        self.initial = self._mask(self.finals - sizes + 1)
        self.accepting = self._mask(self.finals)
        self.enters, self.stays = np.zeros((2, 256, self.words), np.uint64)
        for bit, (entry_mask, loop_mask) in enumerate(
            state for states in compiled for state in states
        ):
            self.enters[entry_mask, bit // 64] |= np.uint64(1 << bit % 64)
            self.stays[loop_mask, bit // 64] |= np.uint64(1 << bit % 64)

    def first_match(self, texts: RaggedArray) -> np.ndarray:
        """Return the index of each text's first matching glob, or the glob count if none matches."""
        match_indices = np.empty(len(texts), np.int64)
        longest_first = np.argsort(-texts.lengths)
        batch_size = max(_WORD_BATCH_SIZE // self.words, 1)
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            match_indices[rows] = self._first_accepted(self._run(texts.take(rows)))
        return match_indices

    def _run(self, texts: RaggedArray) -> np.ndarray:
        """Return the active states after each text. `texts` must be sorted by descending length."""
        states = np.tile(self.initial, (len(texts), 1))
        lengths = texts.lengths
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            byte = texts.values[texts.offsets[:n_active] + position]
            active = states[:n_active]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:n_active] = shifted & self.enters[byte] | active & self.stays[byte]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accepting
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0, np.searchsorted(self.finals, lowest_set_bit), len(self.finals)
        )

    def _mask(self, bits: np.ndarray) -> np.ndarray:
        flags = np.zeros(64 * self.words, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")


def _iter_glob_states(glob: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte masks for each glob state's incoming transition and self-loop."""
    entry_mask = loop_mask = _NO_BYTE
    for byte in glob.encode():
        if byte == ord("*"):
            loop_mask = _ANY_BYTE
            continue
        yield entry_mask, loop_mask
        if byte == ord("?"):
            entry_mask = _ANY_BYTE & ~_CONTINUATION
            loop_mask = _CONTINUATION
        else:
            entry_mask, loop_mask = _BYTES == byte, _NO_BYTE
    yield entry_mask, loop_mask
