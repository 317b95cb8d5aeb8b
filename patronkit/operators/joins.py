"""Equi-joins that handle data skew by distributing hot keys across tasks.

If one side is small enough to broadcast, skew cannot overload a task and a plain join is used.
Otherwise the most frequent keys are counted and salted: their rows are distributed across several
salt values, and matching rows on the other side are replicated once per salt. The result is always
the same as a plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from patronkit.operators.combining import union_by_name
from patronkit.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from patronkit.storage.workspace import materialize

ROWS_PER_SALT = 1_000
# Caps the broadcast list of hot keys. Any key beyond the cap accounts for less than 0.01%
# of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
MAX_SMALL_LOOKUP_BYTES = 8 * 1024 * 1024
# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 19

_ROW_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")

ColumnNames = str | Sequence[str]


def as_column_list(names: ColumnNames) -> list[str]:
    """Normalize a column name or sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    spread_by: ColumnNames,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute `df.join(lookup, on, how)` where `df` may have hot keys, including null.

    `lookup` should have few rows per key. `spread_by` names columns of `df` that vary within a key.
    The salt is their hash, so partitioning is deterministic across task retries.

    Detecting hot keys takes a second pass over `df`. To skip it, pass precomputed `counts` with the
    join keys and a `count` column, at most one row per key. Approximate or missing counts only
    affect load balancing.
    """
    if how not in _ROW_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {_ROW_PRESERVING_JOINS}, not {how!r}")
    keys = as_column_list(on)
    if fits_broadcast(lookup):
        return df.join(lookup, keys, how)
    if fits_broadcast(df):
        # Spark cannot broadcast the preserved side of a join, but can use it to prefilter the lookup.
        return df.join(lookup.join(df.select(*keys), keys, "left_semi"), keys, how)
    hot_keys = _find_hot_keys(df, keys, counts)
    salted = _with_salt(df, hot_keys, keys, "_salt", _hash_salt(spread_by))
    replicated = _with_salt(lookup, hot_keys, keys, "_salt", _explode_salts())
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: ColumnNames
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `keys_df` and rows whose keys definitely are not.

    Neither part is shuffled, so a subsequent exact join shuffles little more than its matches. Each
    key in `keys_df` sets one bit, so more keys mean more false positives. Every action rescans both
    inputs, so materialize any part that is used by multiple actions.
    """
    return _split_by_bitset(df, *_build_bloom_filter(df, keys_df, on))


def prefilter_for_join(df: DataFrame, keys_df: DataFrame, on: ColumnNames) -> DataFrame:
    """Bloom-filter `df` before a join that keeps only keys in `keys_df`, if that join would shuffle."""
    return (
        df
        if fits_broadcast(keys_df) or fits_broadcast(df)
        else split_by_bloom_filter(df, keys_df, on)[0]
    )


def anti_join_wide_rows(
    df: DataFrame, excluded: DataFrame, on: ColumnNames
) -> DataFrame:
    """Anti-join a wide DataFrame, shuffling its join keys and only a few full rows."""
    keys = as_column_list(on)
    excluded = excluded.select(*keys)
    if fits_broadcast(df) or fits_broadcast(excluded):
        return df.join(excluded, keys, "left_anti").select(*df.columns)
    words, might_match = _build_bloom_filter(df, excluded, keys)
    words = materialize(words)
    candidates, unmatched = _split_by_bitset(df, words, might_match)
    false_positives = materialize(
        candidates.select(*keys).join(excluded, keys, "left_anti")
    )
    # Structs compare null fields as equal, so rows with null keys are also retained.
    false_positive_keys = false_positives.select(struct(*keys).alias("_key"))
    is_false_positive = struct(*keys) == col("_key")
    if fits_broadcast(false_positive_keys):
        joined = df.join(
            broadcast(false_positive_keys.distinct()), is_false_positive, "left"
        )
        return joined.join(
            broadcast(words), might_match & isnull("_key"), "left_anti"
        ).drop("_key")
    if false_positives.isEmpty():
        return unmatched
    rows_to_recheck, _ = split_by_bloom_filter(candidates, false_positives, keys)
    return union_by_name(
        [
            unmatched,
            rows_to_recheck.join(false_positive_keys, is_false_positive, "left_semi"),
        ]
    )


def find_frequent_keys(df: DataFrame, key: str) -> list:
    """Return up to 100 frequent values of `key`, including all that occur in over 1% of the rows.

    Null counts as a value. Rare values are omitted, so evenly distributed keys give an empty list.
    """
    # With 500 values tracked, a count is off by at most 0.35% of the rows.
    top_k = call_function("approx_top_k", col(key), lit(100), lit(500))
    value_counts, total_rows = df.agg(top_k, F.count("*")).first()
    return [value for value, count in value_counts if count > total_rows / 200]


def distinct_by_key(df: DataFrame, key: str, hot: Sequence) -> DataFrame:
    """Return distinct rows partitioned by `key`, so a later join or aggregation needs no shuffle.

    If `hot` lists any keys, an extra pass first deduplicates rows with hot or null keys across all
    tasks. The remaining rows are shuffled only once.
    """
    if not hot:
        return df.repartition(key).distinct()
    # A generator blocks predicate pushdown, so both branches reuse the shuffles upstream of `df`.
    df = df.select(inline(array(struct("*"))))
    is_hot = isnull(key) | col(key).isin([value for value in hot if value is not None])
    return (
        union_by_name([df.where(is_hot).distinct(), df.where(~is_hot)])
        .repartition(key)
        .distinct()
    )


def join_small_lookup(
    df: DataFrame, lookup: DataFrame, on: str, how: str, *, spread_by: ColumnNames
) -> DataFrame:
    """Join to a lookup table that is expected to stay small, such as categories.

    Broadcast the lookup if its estimated size is within the limit; otherwise use `skew_join`.
    """
    if estimate_size_bytes(lookup) <= MAX_SMALL_LOOKUP_BYTES:
        return df.join(broadcast(lookup), on, how)
    return skew_join(df, lookup, on, how, spread_by=spread_by)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    *,
    spread_left: ColumnNames,
    spread_right: ColumnNames,
    left_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner-join two DataFrames that may have hot keys on either or both sides.

    Each side is salted independently, so a hot key's matches are split across a grid of salt pairs.
    `left_counts` saves a pass over `left`, as `counts` does for `skew_join`.
    """
    keys = as_column_list(on)
    left = left.dropna(subset=keys)
    right = right.dropna(subset=keys)
    if fits_broadcast(right):
        return left.join(right, keys)
    hot_left = _find_hot_keys(left, keys, left_counts)
    hot_right = _find_hot_keys(right, keys)
    left = _with_salt(left, hot_left, keys, "_row", _hash_salt(spread_left))
    left = _with_salt(left, hot_right, keys, "_column", _explode_salts())
    right = _with_salt(right, hot_right, keys, "_column", _hash_salt(spread_right))
    right = _with_salt(right, hot_left, keys, "_row", _explode_salts())
    return left.join(right, [*keys, "_row", "_column"]).drop("_row", "_column")


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: ColumnNames
) -> tuple[DataFrame, Column]:
    """Return a single-hash Bloom filter of `keys_df` as 64-bit words, and its membership condition."""
    key_hash = xxhash64(
        *(col(key).cast(df.schema[key].dataType) for key in as_column_list(on))
    )
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    words = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return words, (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) != 0
    )


def _split_by_bitset(
    df: DataFrame, words: DataFrame, might_match: Column
) -> tuple[DataFrame, DataFrame]:
    return tuple(
        df.join(broadcast(words), might_match, how)
        for how in ("left_semi", "left_anti")
    )


def _find_hot_keys(
    df: DataFrame, keys: list[str], counts: DataFrame | None = None
) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` of the most frequent keys, with the number of salts each needs."""
    if counts is None:
        counts = df.groupBy(*keys).count()
    max_salts = 4 * get_shuffle_partitions(df.sparkSession)
    num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(max_salts))
    return broadcast(
        counts.where(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(struct(*keys).alias("_hot_key"), num_salts.alias("_salts"))
    )


def _with_salt(
    df: DataFrame, hot: DataFrame, keys: list[str], name: str, salt: Column
) -> DataFrame:
    # Structs compare null fields as equal, so a hot null key also matches.
    joined = df.join(hot, struct(*keys) == col("_hot_key"), "left")
    return joined.withColumn(name, salt).drop("_hot_key", "_salts")


def _hash_salt(spread_by: ColumnNames) -> Column:
    return pmod(xxhash64(*as_column_list(spread_by)), coalesce("_salts", lit(1)))


def _explode_salts() -> Column:
    return explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
