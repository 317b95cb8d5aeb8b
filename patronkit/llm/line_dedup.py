"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines within k word edits share a variant that each produces by deleting at most k words. Lines
emit all such deletion variants as hashed join keys. A key also encodes the deletion positions, so
all lines that match on it are within the edit threshold. Each line therefore only needs to be
compared with its earliest match, regardless of how many matches it has.

Exact duplicates are collapsed first. Distinct lines emit variants only if they share one of k + 1
segments with another line, since k edits leave one segment intact. Neither step loses a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_size,
    arrays_zip,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    first,
    floor,
    get,
    inline,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from patronkit.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    join_results_to_docs,
    join_results_to_texts,
    select_keyed_texts,
    single_spaced,
)
from patronkit.llm.ragged import HASH_MULTIPLIER, word_hashes
from patronkit.llm.runtime import (
    Columns,
    ensure_parallelism,
    map_chunks,
    materialize,
    materialize_and_clean_up,
)
from patronkit.operators.joins import skew_join
from patronkit.operators.sizing import get_shuffle_partitions

_LINE_KEY = [*ROW_KEY, "line"]
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


def deduplicate_lines(
    docs: DataFrame, *, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, ordered by `doc_id` and then line number.

    Lines are compared as word sequences; an edit inserts, deletes or substitutes one word. Lines
    shorter than `min_words` must match exactly, and blank lines are always kept. Matching is done
    against the input, so the earlier line may itself be removed. A line of n words generates about
    `n ** max_edits` variants.

    Returns the input row as the `document` struct, the deduplicated `text`, the non-blank line
    count `n_lines`, and the removal counts `n_exact` and `n_near`. A null text stays null.
    Rows without an id sort last, and rows with the same id and text count as one document.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and below min_words")
    find_removals = partial(
        _find_lines_to_remove, select_keyed_texts(docs), max_edits, min_words
    )
    text = col("document.text")
    n_near = coalesce("n_near", lit(0))
    return join_results_to_docs(
        docs, materialize_and_clean_up(docs.sparkSession, find_removals), "left"
    ).select(
        "document",
        when(isnull("removed"), text)
        .otherwise(_remove_lines(text, "removed"))
        .alias("text"),
        _count_non_blank_lines(text).alias("n_lines"),
        (coalesce(array_size("removed"), lit(0)) - n_near).alias("n_exact"),
        n_near.alias("n_near"),
    )


def drop_repeated_lines(
    docs: DataFrame, *, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Return `docs` with the text from `deduplicate_lines`, dropping documents that lose every line.

    If there is an `n_chars` column, it is recomputed for documents that had lines removed.
    """
    n_removed = col("n_exact") + col("n_near")
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    return (
        deduplicate_lines(docs, max_edits=max_edits, min_words=min_words)
        .where((n_removed == 0) | (n_removed < col("n_lines")))
        .select(
            when(n_removed > 0, updated_doc)
            .otherwise(col("document"))
            .alias("document")
        )
        .select("document.*")
    )


def within_edits(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the edit distance between two sequences is at most `max_edits`."""
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    pairs = enumerate(zip(left, right, strict=False))
    prefix_len = next((i for i, (a, b) in pairs if a != b), min(len(left), len(right)))
    return any(
        within_edits(
            left[prefix_len + skip_left :],
            right[prefix_len + skip_right :],
            max_edits - 1,
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )


def generate_variant_keys(
    words: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the deletion neighbourhood keys for a line, or for a matrix of equal-length lines.

    Each group of keys is tagged by whether it matches longer (-1), equal-length (0) or shorter (1)
    lines. If this line deletes `n_deleted` words and its match deletes `n_other_deleted`, a gap at
    the same position in both is one substitution rather than two edits. Each key encodes as many
    gap positions as must coincide to stay within `max_edits`.
    """
    n_words = words.shape[-1]
    weighted = words * np.cumprod(np.full(n_words, HASH_MULTIPLIER))
    prefix_hashes = np.cumulative_sum(weighted, axis=-1, include_initial=True)
    for n_deleted in range(max_edits + 1):
        deleted = np.array(list(combinations(range(n_words), n_deleted)), np.int64)
        bounds = np.pad(deleted, ((0, 0), (1, 1)), constant_values=(-1, n_words)).T
        variant_hashes = np.uint64(0)
        for run in reversed(range(n_deleted + 1)):
            run_hashes = (
                prefix_hashes[..., bounds[run + 1]]
                - prefix_hashes[..., bounds[run] + 1]
            )
            variant_hashes = variant_hashes * _HASH_MULTIPLIER_INVERSE + run_hashes
        gaps = (deleted - np.arange(n_deleted)).T.astype(np.uint64)
        for n_other_deleted in range(n_deleted == 0, max_edits + 1):
            for shared_gaps in combinations(
                gaps, max(n_deleted + n_other_deleted - max_edits, 0)
            ):
                keys = variant_hashes
                for component in (*sorted((n_deleted, n_other_deleted)), *shared_gaps):
                    keys = keys * HASH_MULTIPLIER + component
                yield keys, np.sign(n_deleted - n_other_deleted)


def _find_lines_to_remove(
    texts: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the line numbers to remove (`removed`) and near-duplicate count (`n_near`) per row key."""
    lines = _summarize_lines(ensure_parallelism(texts), max_edits, min_words)
    flagged = materialize_and_clean_up(
        texts.sparkSession, lambda: _find_duplicates_and_candidates(materialize(lines))
    )
    duplicates = flagged.where("is_copy")
    if max_edits:
        near_duplicates = _find_near_duplicates(
            _with_line_text(texts, flagged.where("NOT is_copy")), max_edits
        )
        duplicates = duplicates.union(near_duplicates.select(*_LINE_KEY, lit(False)))
    return duplicates.groupBy(*ROW_KEY).agg(
        collect_set("line").alias("removed"), count_if(~col("is_copy")).alias("n_near")
    )


def _find_duplicates_and_candidates(lines: DataFrame) -> DataFrame:
    """Return the line keys of exact duplicates (`is_copy`) and of candidates that share a segment."""
    distinct_lines = materialize(
        lines.groupBy("digest").agg(
            F.min(struct(*_LINE_KEY)).alias("first"),
            F.count("*").alias("count"),
            first("segments").alias("segments"),
        )
    )
    duplicate_groups = distinct_lines.where(col("count") > 1).drop("segments")
    duplicates = skew_join(
        lines, duplicate_groups, "digest", spread_by=_LINE_KEY, counts=duplicate_groups
    ).where(struct(*_LINE_KEY) != col("first"))
    segments = distinct_lines.select("first.*", explode("segments").alias("segment"))
    shared = materialize(segments.groupBy("segment").count().where(col("count") > 1))
    candidates = skew_join(
        segments, shared, "segment", "left_semi", spread_by=_LINE_KEY, counts=shared
    )
    return duplicates.select(*_LINE_KEY, lit(True).alias("is_copy")).union(
        candidates.select(*_LINE_KEY, lit(False))
    )


def _summarize_lines(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the line key, 128-bit digest and segment hashes of each non-blank line."""
    n_words, segments = col("size"), []
    # Segment length is based on the shorter line of a pair.
    for length_diff in range(max_edits + 1):
        length = floor((n_words - length_diff) / (max_edits + 1)).cast("int")
        segments += [
            (0, _first_or_last_words("text", length)),
            (max_edits, _first_or_last_words("text", -length)),
        ]
        for segment_idx, shift in product(
            range(1, max_edits), range(-max_edits, max_edits + 1)
        ):
            prefix = _first_or_last_words("text", (segment_idx + 1) * length + shift)
            segments.append((segment_idx, _first_or_last_words(prefix, -length)))
    hashes = array(
        *(xxhash64(lit(segment_idx), segment) for segment_idx, segment in segments)
    )
    lines = transform(split("text", "\n"), single_spaced)
    n_spaces = octet_length("text") - octet_length(replace("text", lit(" ")))
    return (
        texts.select(*ROW_KEY, posexplode(lines).alias("line", "text"))
        .where(col("text") != "")
        .withColumn("size", n_spaces + 1)
        .select(
            *_LINE_KEY,
            unhex(md5("text")).alias("digest"),
            when(n_words >= min_words, array_distinct(hashes)).alias("segments"),
        )
    )


def _first_or_last_words(text: Column | str, count: Column) -> Column:
    """Return the first `count` words of single-spaced text, or the last if `count` is negative."""
    return call_function("substring_index", text, lit(" "), count)


def _with_line_text(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Add each line's `text` and a `rank` that increases in line key order."""
    line_numbers = line_keys.groupBy(*ROW_KEY).agg(collect_set("line").alias("line"))
    joined = join_results_to_texts(texts, line_numbers).withColumn(
        "text", _select_lines("text", lambda _: col("line"))
    )
    candidates = materialize(
        joined.select(*ROW_KEY, inline(arrays_zip("line", "text"))).distinct()
    )
    # Use a fixed partition count: these lines take far more work per byte than Spark would assume.
    partitioned = candidates.repartitionByRange(
        get_shuffle_partitions(texts.sparkSession), *_LINE_KEY
    )
    return materialize(
        partitioned.sortWithinPartitions(*_LINE_KEY).withColumn(
            "rank", monotonically_increasing_id()
        )
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the candidates that are within `max_edits` of an earlier candidate."""
    variants = map_chunks(
        candidates.select("rank", "text"),
        partial(_emit_variants, max_edits),
        "rank bigint, key bigint, side tinyint",
    )
    rank, side = col("rank"), col("side")
    min_rank_by_side = array(
        *(F.min(when(side == value, rank)) for value in (1, 0, -1))
    )
    shared_keys = materialize(
        variants.groupBy("key")
        .agg(
            min_rank_by_side.alias("earliest"),
            F.max(rank).alias("latest"),
            F.count("*").alias("count"),
        )
        .where(array_min("earliest") < col("latest"))
    )
    pairs = materialize(
        skew_join(variants, shared_keys, "key", spread_by="rank", counts=shared_keys)
        .groupBy(rank)
        .agg(F.min(get("earliest", side + 1)).alias("partner"))
        .where(col("partner") < rank)
    )

    @arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, matched_lines: pa.Array) -> pa.Array:
        tokenized = (
            map(bytes.split, column.to_pylist()) for column in (lines, matched_lines)
        )
        return pa.array(
            map(partial(within_edits, max_edits=max_edits), *tokenized), pa.bool_()
        )

    partner_texts = candidates.select(
        rank.alias("partner"), col("text").alias("partner_text")
    )
    return (
        skew_join(pairs, partner_texts, "partner", spread_by="rank")
        .join(candidates, "rank")
        .where(
            is_near_duplicate(
                col("text").cast("binary"), col("partner_text").cast("binary")
            )
        )
    )


def _emit_variants(max_edits: int, chunk: pa.RecordBatch) -> Columns:
    lines = word_hashes(chunk["text"])
    rows, keys, sides = [], [], []
    for n_words in np.unique(lines.lengths):
        row_indices = np.flatnonzero(lines.lengths == n_words)
        words = lines.values[lines.offsets[row_indices, None] + np.arange(n_words)]
        for key_group, side in generate_variant_keys(words, max_edits):
            rows.append(np.repeat(row_indices, key_group.shape[1]))
            keys.append(key_group.ravel())
            sides.append(np.full(key_group.size, side, np.int8))
    return {
        "rank": chunk["rank"].take(np.concatenate(rows)),
        "key": np.concatenate(keys).view(np.int64),
        "side": np.concatenate(sides),
    }


def _select_lines(
    text: Column | str, get_indices: Callable[[Column], Column]
) -> Column:
    """Split `text` into lines and return those at the indices given by `get_indices(lines)`."""
    # Wrap the split in an array so it is evaluated once rather than once per index.
    return transform(
        array(split(text, "\n")),
        lambda lines: transform(get_indices(lines), lambda i: get(lines, i)),
    )[0]


def _remove_lines(text: Column, removed_col: str) -> Column:
    def get_remaining_indices(lines: Column) -> Column:
        return array_except(sequence(lit(0), size(lines) - 1), removed_col)

    return array_join(_select_lines(text, get_remaining_indices), "\n")


def _count_non_blank_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return coalesce(array_size(lines), lit(0)).cast("bigint")
