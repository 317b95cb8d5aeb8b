"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. Posting lists are
keyed by byte position and value. Shared lists are counted per pair, and the exact distance is
computed only for candidate pairs that reach that minimum.

A single global index would have just 2,048 posting lists, each holding 1/256 of the corpus. The
bytes are therefore grouped into d + 2 blocks, of which near-duplicates share at least two. Each
value of a block pair acts as a blocking key, with a separate index over the remaining bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from patronkit.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    join_results_to_docs,
    doc_id,
    row_key,
    text_or_empty,
)
from patronkit.llm.runtime import Columns, ensure_parallelism, map_chunks, materialize
from patronkit.operators.graph import connected_components
from patronkit.operators.joins import skew_join
from patronkit.operators.ranking import first_per_key

SEED = 42
# Longer posting lists skip the self-join and are handled by `_find_long_list_edges` instead.
MAX_POSTING_LIST_LENGTH = 16
_SHINGLE_BATCH_SIZE = 65_535
_POSTING_LIST_KEY = ["blocks", "block_bytes", "position", "byte"]


def find_simhash_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Fingerprints within Hamming distance `max_distance` are grouped transitively. A text shorter
    than `shingle_words` is a single shingle. Null texts and texts without words get fingerprint 0
    and are grouped like any other. `component_id` is null only if no row in the group has an id.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("count")
    )
    duplicate_groups = materialize(groups.where(col("count") > 1))
    return skew_join(
        members,
        duplicate_groups,
        "group",
        "left",
        spread_by=ROW_KEY,
        counts=duplicate_groups,
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per `find_simhash_groups` group, choosing the smallest id."""
    members = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys = members.groupBy("group").agg(
        F.min(struct(*ROW_KEY)).alias("first")
    )
    canonical_docs = join_results_to_docs(
        docs, canonical_keys.select("first.*"), "left_semi"
    )
    return first_per_key(canonical_docs, ROW_KEY, ROW_KEY).select("document.*")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if over half of the shingle hashes set it."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(width)), strict=False)
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) that transitively connect distinct fingerprints within `max_distance`."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    postings = _build_postings(fingerprints, max_distance)
    list_sizes = materialize(
        postings.groupBy(*_POSTING_LIST_KEY).count().where(col("count") > 1)
    )
    collisions = materialize(
        skew_join(
            postings,
            list_sizes,
            _POSTING_LIST_KEY,
            spread_by="fingerprint",
            counts=list_sizes,
        )
    )
    short_lists = collisions.where(col("count") <= MAX_POSTING_LIST_LENGTH)
    pair_counts = (
        short_lists.select(*_POSTING_LIST_KEY, col("fingerprint").alias("a"))
        .join(
            short_lists.select(*_POSTING_LIST_KEY, col("fingerprint").alias("b")),
            _POSTING_LIST_KEY,
        )
        .where(col("a") < col("b"))
        .groupBy("a", "b", "blocks")
        .count()
    )
    verified_pairs = pair_counts.where(
        col("count") + bit_count("blocks") >= 8 - max_distance
    ).where(bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance)
    long_list_members = (
        collisions.where(col("count") > MAX_POSTING_LIST_LENGTH)
        .select("fingerprint")
        .distinct()
    )
    return verified_pairs.select("a", "b").union(
        _find_long_list_edges(long_list_members, max_distance)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key, id, fingerprint and `group`, clustering only distinct fingerprints."""
    texts = docs.select(
        *row_key(), doc_id(), text_or_empty().cast("binary").alias("text")
    )
    fingerprints = materialize(
        map_chunks(
            ensure_parallelism(texts),
            partial(_with_fingerprints, shingle_words),
            f"{ROW_KEY_FIELDS}, doc_id bigint, fingerprint bigint",
        )
    )
    fingerprint_counts = materialize(fingerprints.groupBy("fingerprint").count())
    labels = connected_components(
        find_near_duplicate_edges(fingerprint_counts, max_distance)
    ).toDF("fingerprint", "group")
    labelled = skew_join(
        fingerprints,
        labels,
        "fingerprint",
        "left",
        spread_by=ROW_KEY,
        counts=fingerprint_counts,
    )
    return materialize(labelled.withColumn("group", coalesce("group", "fingerprint")))


def _with_fingerprints(shingle_words: int, chunk: pa.RecordBatch) -> Columns:
    return {
        **{name: chunk[name] for name in (*ROW_KEY, "doc_id")},
        "fingerprint": [
            compute_fingerprint(text, shingle_words)
            for text in chunk["text"].to_pylist()
        ],
    }


def _build_postings(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build one posting per fingerprint, block pair (`blocks`) and byte position outside the pair."""
    fingerprint = col("fingerprint")
    entries = [
        struct(
            lit(sum(1 << byte_index for byte_index in block_positions)).alias("blocks"),
            lit(
                _to_signed_int64(
                    sum(0xFF << 8 * byte_index for byte_index in block_positions)
                )
            )
            .cast("long")
            .alias("mask"),
            lit(position).alias("position"),
        )
        for block_positions in _block_pairs(max_distance)
        for position in range(8)
        if position not in block_positions
    ]
    return fingerprints.select(fingerprint, inline(array(*entries))).select(
        fingerprint,
        "blocks",
        fingerprint.bitwiseAND(col("mask")).alias("block_bytes"),
        "position",
        expr("shiftright(fingerprint, 8 * position) & 255").alias("byte"),
    )


def _block_pairs(max_distance: int) -> Iterator[list[int]]:
    num_blocks = max(max_distance, 1) + 2
    for first, second in combinations(range(num_blocks), 2):
        yield [
            position
            for position in range(8)
            if position % num_blocks in (first, second)
        ]


def _find_long_list_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges among members of long posting lists, with a row count linear in the input size.

    Any near-duplicate pair has a midpoint in Hamming space. Fingerprints within half of
    `max_distance` of one point are all near-duplicates, so linking each to the smallest gives the
    same connected components as linking all pairs.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        _to_signed_int64(sum(1 << bit for bit in bits))
        for radius in range(outer_radius + 1)
        for bits in combinations(range(64), radius)
    ]
    fingerprint = col("fingerprint")
    flip_mask = col("flip")
    return (
        fingerprints.select(
            fingerprint, explode(lit(np.array(flip_masks, np.int64))).alias("flip")
        )
        .groupBy(fingerprint.bitwiseXOR(flip_mask))
        # Group size is bounded by the number of flip masks.
        .agg(
            F.min(when(bit_count(flip_mask) <= inner_radius, fingerprint)).alias("a"),
            collect_list(fingerprint).alias("members"),
        )
        .where(col("a").isNotNull() & (size("members") > 1))
        .select("a", explode(array_remove("members", col("a"))).alias("b"))
    )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
