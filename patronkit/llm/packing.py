"""Pack documents into training sequences with minimal padding.

Sequences are filled one at a time using the minimum bin slack heuristic: each starts with the
longest remaining piece, and a bitset subset sum over the available lengths selects the pieces that
best fill the remaining space. Only lengths matter, so the plan is built from a length histogram
whose size is independent of the corpus, and each packing pattern is reused until its pieces run
out. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from patronkit.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    doc_id,
    row_key,
    valid_utf8_text,
)
from patronkit.llm.ragged import RaggedArray, concat_ranges
from patronkit.llm.runtime import Columns, ensure_parallelism, map_chunks, materialize
from patronkit.llm.tokenization import CHUNK_BYTES, TokenizerFile
from patronkit.operators.joins import join_small_lookup
from patronkit.operators.sequences import PrecedingSum, scan

# Allowed slack as fractions of the sequence capacity, tried in order.
SLACK_TOLERANCES = (0, 1 / 256, 1 / 64, 1 / 16)
NEAR_OPTIMAL_RATIO = 1.00001


class PackingPattern(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences that use this pattern."""

    pieces: Counter[int]
    sequences: int


class _Slots(NamedTuple):
    """The slots that one packing pattern allocates to a rank range of same-length pieces."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int
) -> DataFrame:
    """Tokenize each row and split it into pieces of at most `capacity` tokens.

    The first piece holds the remainder. A null or empty text yields one piece with only the EOS
    token, and duplicate rows each get their own pieces. Each piece has the row key, `doc_id`, its
    `piece` index, its `start` in the document, its `length` and its `ids` as little-endian 32-bit
    values.
    """
    encode = tokenizer.encoder(docs.sparkSession)

    def split_into_pieces(chunk: pa.RecordBatch) -> Columns:
        ids = encode(chunk["text"])
        piece_counts = -(-ids.lengths // capacity)
        rows = np.repeat(np.arange(len(ids)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = ids.lengths[rows] - (piece_counts[rows] - 1 - piece_idx) * capacity
        length = np.minimum(end, capacity)
        return {
            **{name: chunk[name].take(rows) for name in (*ROW_KEY, "doc_id")},
            "piece": piece_idx,
            "start": end - length,
            "length": length,
            "ids": RaggedArray.from_lengths(ids.values, length).to_binary(),
        }

    return map_chunks(
        ensure_parallelism(docs.select(*row_key(), doc_id(), valid_utf8_text())),
        split_into_pieces,
        f"{ROW_KEY_FIELDS}, doc_id bigint, piece int, start bigint, length bigint, ids binary",
        chunk_bytes=CHUNK_BYTES,
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece from `tokenize_and_split` a `sequence_id` and an `offset` in that sequence.

    Both start at 0 and leave no gaps. All columns except the row key are passed through, so drop
    `ids` first if only the plan is needed.
    """
    pieces = materialize(pieces)
    length = col("length")
    histogram = pieces.groupBy(when(length.between(1, capacity), length)).count()
    length_counts = dict(histogram.collect())
    if None in length_counts:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    slot_rows = np.array(
        list(_allocate_slots(length_counts, capacity)), np.int64
    ).reshape(-1, len(_Slots._fields))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(slot_rows.T), names=_Slots._fields)
    )

    ranked = scan(pieces, "length", [*ROW_KEY, "piece"], rank=PrecedingSum(lit(1)))
    assigned = join_small_lookup(
        ranked, slots, "length", "inner", spread_by="rank"
    ).where(col("rank").between(col("first_rank"), col("last_rank")))
    return assigned.select(
        *(name for name in pieces.columns if name not in ROW_KEY),
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate `pack` output into one row per sequence with `length`, `ids`, `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_minimum_slack_packing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return packing patterns that cover every piece in `histogram` (piece counts by length).

    Filling every sequence completely can exhaust short pieces that later sequences need. Unless the
    plan is near-optimal, planning is therefore retried with small slack tolerances (Fleszar and
    Hindi, 2002), and the plan with the fewest sequences is returned.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans: dict[int, list[PackingPattern]] = {}
    for slack_ratio in SLACK_TOLERANCES:
        plan = list(_fill_sequences(histogram, capacity, int(slack_ratio * capacity)))
        plans.setdefault(sum(pattern.sequences for pattern in plan), plan)
        if min(plans) <= lower_bound * NEAR_OPTIMAL_RATIO:
            break
    return plans[min(plans)]


def find_best_fit_subset(
    available: Mapping[int, int], capacity: int, tolerance: int = 0
) -> Counter[int]:
    """Return the pieces that best fill `capacity`, treating slack up to `tolerance` as a full fit.

    Bit s of `reachable` is set if some subset of pieces sums to s. Ties go to the subset with the
    longest pieces, which saves short ones for gaps that nothing else can fill.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    dp_states = []
    for length in sorted(length for length in available if length <= capacity):
        dp_states.append((length, reachable))
        for _ in range(available[length]):
            previous = reachable
            reachable = reachable | (reachable << length) & capacity_mask
            if reachable == previous:
                break
    selected = Counter()
    target_sum = reachable.bit_length() - 1
    allowed_slack = max(tolerance - (capacity - target_sum), 0)
    for length, reachable_by_shorter in reversed(dp_states):
        for count in range(min(available[length], target_sum // length), 0, -1):
            remainder = target_sum - count * length
            if (
                reachable_by_shorter & (2 << remainder) - 1
            ).bit_length() > remainder - allowed_slack:
                selected[length], target_sum = count, remainder
                break
    return selected


def _fill_sequences(
    histogram: Mapping[int, int], capacity: int, tolerance: int
) -> Iterator[PackingPattern]:
    remaining = +Counter(histogram)
    while remaining:
        pieces = Counter([max(remaining)])
        remaining -= pieces
        best_fit = find_best_fit_subset(remaining, capacity - max(pieces), tolerance)
        remaining -= best_fit
        pieces += best_fit
        repeats = min(remaining[length] // count for length, count in pieces.items())
        remaining -= Counter(
            {length: count * repeats for length, count in pieces.items()}
        )
        yield PackingPattern(pieces, 1 + repeats)


def _allocate_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[_Slots]:
    allocated, sequence_id = Counter(), 0
    for pieces, n_sequences in plan_minimum_slack_packing(histogram, capacity):
        offset = 0
        for length, count in pieces.items():
            first_rank = allocated[length]
            allocated[length] += count * n_sequences
            yield _Slots(
                length, first_rank, allocated[length] - 1, sequence_id, count, offset
            )
            offset += length * count
        sequence_id += n_sequences
