"""Exact and fuzzy matching of email addresses and phone numbers across profiles."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    floor,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from patronkit.functions.contacts import normalize_email, normalize_phone
from patronkit.functions.keys import is_account_key
from patronkit.functions.values import named_map
from patronkit.operators.ranking import top_per_key
from patronkit.operators.sizing import get_shuffle_partitions
from patronkit.storage.workspace import materialize

# Values shared by more profiles than this are treated as non-identifying placeholders.
MAX_PROFILES_PER_CONTACT = 10

CONTACT_KEY_COLUMNS = ["contact_kind", "contact_value"]

# Prefix length used to generate deletion variants. Caps the variant count without losing matches.
VARIANT_PREFIX_LENGTH = 64

# Number of segments per string. Two edits can change at most two of them.
NUM_SEGMENTS = 6
# If more strings than this share a segment signature, fall back to deletion-variant matching.
MAX_LOOKALIKES = 64


def explode_contacts(profiles: DataFrame, **contact_exprs: Column) -> DataFrame:
    """Return one row per profile and non-null contact value (email and phone by default)."""
    contact_map = named_map(
        contact_exprs or {"email": normalize_email(), "phone": normalize_phone()}
    )
    exploded = profiles.select(
        "profile_key", explode(contact_map).alias(*CONTACT_KEY_COLUMNS)
    )
    return exploded.where(col("contact_value").isNotNull())


def find_shared_contacts(contacts: DataFrame) -> DataFrame:
    """Return the contact values shared by more than one profile."""
    return (
        contacts.groupBy(*CONTACT_KEY_COLUMNS)
        .agg(
            count("*").alias("profiles"),
            count_if(is_account_key()).alias("registered"),
            F.min("profile_key").alias("first_key"),
        )
        .where(col("profiles") > 1)
    )


def filter_identifying_contacts(
    contacts: DataFrame, max_profiles: int = MAX_PROFILES_PER_CONTACT
) -> DataFrame:
    """Drop placeholder contacts and add each value's lowest profile key as `first_key`.

    `max_profiles + 1` rows are enough to detect a placeholder, so each task shuffles at most that
    many rows per value.
    """
    contact_window = Window.partitionBy(*CONTACT_KEY_COLUMNS)
    return (
        top_per_key(contacts, CONTACT_KEY_COLUMNS, ["profile_key"], max_profiles + 1)
        .withColumn("holders", count("*").over(contact_window))
        .withColumn("first_key", F.min("profile_key").over(contact_window))
        .where(col("holders") <= max_profiles)
        .drop("place", "holders")
    )


def find_one_edit_pairs(texts: DataFrame, column: str) -> DataFrame:
    """Return all row pairs, as structs `a` and `b`, whose distinct strings have edit distance 1.

    Two strings differ by one insertion, deletion or substitution if and only if both consist of
    the same prefix and suffix with at most one character in between. Strings are self-joined on
    the hash of each such split. Every candidate is a match, and the alphabet size bounds the
    number of strings per join key.
    """
    text, step = col(column), col("step")
    prefix = F.left(text, floor(step / 2).cast("int"))
    suffix = substr(text, ceil(step / 2).cast("int") + 1)
    splits = texts.select(
        column, explode(sequence(lit(0), 2 * length(text))).alias("step")
    ).select(xxhash64(prefix, suffix).alias("split"), xxhash64(text).alias("id_a"))
    # Force a sort-merge join: Spark's size estimate ignores the explode and may trigger a broadcast.
    candidates = splits.hint("merge").join(splits.toDF("split", "id_b"), "split")
    pairs = (
        candidates.where(col("id_a") != col("id_b")).select("id_a", "id_b").distinct()
    )
    rows_by_id = texts.select(xxhash64(text), struct("*"))
    text_a = col("a")[column]
    text_b = col("b")[column]
    return (
        pairs.join(rows_by_id.toDF("id_a", "a"), "id_a")
        .join(rows_by_id.toDF("id_b", "b"), "id_b")
        .where((text_a < text_b) & (levenshtein(text_a, text_b, 1) == 1))
        .select("a", "b")
    )


def find_pairs_within_two_edits(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all (`value`, `other`) pairs at edit distance 1 or 2 from two single-column inputs.

    Matches agree on all but two of their `NUM_SEGMENTS` segments, which few non-matches do, so
    segment signatures serve as blocking keys for the full comparison. Only oversized blocks, such
    as numbered email addresses, are joined on deletion variants instead. That bounds the number of
    candidates but generates hundreds of rows per string.
    """
    text = col("text")
    id_a = xxhash64(text).alias("id_a")
    id_b = xxhash64(text).alias("id_b")
    left = materialize(left.toDF("text"))
    right = materialize(right.toDF("text"))
    right_signatures = _segment_signatures(right, [0]).select("outline", id_b)
    capped_signatures = top_per_key(
        right_signatures, "outline", ["id_b"], MAX_LOOKALIKES + 1
    )
    blocks = capped_signatures.groupBy("outline").agg(collect_list("id_b").alias("ids"))
    small_block_ids = when(size("ids") <= MAX_LOOKALIKES, col("ids"))
    # Force a sort-merge join: Spark's size estimate ignores the explode and may trigger a broadcast.
    left_signatures = (
        _segment_signatures(left, [-1, 0, 1]).select("outline", id_a).hint("merge")
    )
    candidates = materialize(
        left_signatures.join(blocks, "outline").select(
            "id_a",
            when(small_block_ids.isNull(), col("outline")).alias("outline"),
            explode_outer(small_block_ids).alias("id_b"),
        )
    )
    pairs = candidates.select("id_a", "id_b").dropna()
    oversized_left = candidates.select("id_a", "outline").dropna()
    if not oversized_left.isEmpty():
        oversized_right = right_signatures.join(
            oversized_left.select("outline").distinct(), "outline", "left_semi"
        )
        pairs = pairs.union(
            _match_deletion_variants(
                left.select(text, id_a).join(oversized_left, "id_a", "left_semi"),
                right.select(text, id_b).join(
                    materialize(oversized_right), "id_b", "left_semi"
                ),
            )
        )
    return (
        materialize(pairs.distinct())
        .join(left.select(id_a, text.alias("value")), "id_a")
        .join(right.select(id_b, text.alias("other")), "id_b")
        .where(levenshtein("value", "other", 2) > 0)
        .select("value", "other")
    )


def _repartition_texts(texts: DataFrame) -> DataFrame:
    """Repartition to a fixed partition count, since Spark underestimates the work per input byte."""
    return texts.repartition(get_shuffle_partitions(texts.sparkSession), "text")


def _segment_signatures(texts: DataFrame, length_deltas: list[int]) -> DataFrame:
    """Hash each `text` with every pair of segments removed, returning the signatures as `outline`.

    Segment boundaries assume that edits changed each removed segment's length by one of
    `length_deltas`. Adjacent segments form a single gap, which also covers two edits in one segment.
    """
    split_specs = {
        (
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for first, second in combinations(range(NUM_SEGMENTS), 2)
        for first_delta, second_delta in product(length_deltas, repeat=2)
    }
    specs_sql = ", ".join(f"struct{spec}" for spec in sorted(split_specs))
    splits = texts.transform(_repartition_texts).selectExpr(
        "text",
        "length(text) AS size",
        f"inline(array({specs_sql})) AS (first, second, shift, growth)",
    )
    first, second, shift, length_delta = map(
        col, ("first", "second", "shift", "growth")
    )
    original_length = col("size") - length_delta

    def segment_start(segment: Column) -> Column:
        return (original_length * segment / NUM_SEGMENTS).cast("int")

    prefix = F.left("text", segment_start(first))
    middle = substr(
        "text",
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right("text", original_length - segment_start(second + 1))
    signature = xxhash64(original_length, first, second, prefix, middle, suffix)
    return splits.select("text", signature.alias("outline"))


def _match_deletion_variants(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return (`id_a`, `id_b`) for strings whose prefixes match after up to two deletions each."""
    text = col("text")

    def map_deletions(
        source: Column, start: Column, func: Callable[[Column, Column], Column]
    ) -> Column:
        # The position past the last character covers the no-deletion case.
        positions = sequence(start, length(source) + 1)
        variants = transform(
            positions, lambda pos: overlay(source, lit(""), pos, lit(1))
        )
        return transform(variants, lambda value, offset: func(value, start + offset))

    hashes = map_deletions(
        F.left(text, lit(VARIANT_PREFIX_LENGTH)),
        lit(1),
        lambda one_deleted, pos: map_deletions(
            one_deleted, pos, lambda two_deleted, _: xxhash64(two_deleted)
        ),
    )
    variant = explode(array_distinct(flatten(hashes))).alias("variant")
    left_variants = _repartition_texts(left).select("id_a", variant)
    right_variants = _repartition_texts(right).select("id_b", variant)
    # Force a sort-merge join: Spark's size estimate ignores the explode and may trigger a broadcast.
    return (
        left_variants.hint("merge")
        .join(right_variants, "variant")
        .select("id_a", "id_b")
    )


def find_email_typo_pairs(profiles: DataFrame) -> DataFrame:
    """Return email pairs at edit distance 1, with the profile count for each address."""
    email_counts = profiles.groupBy(normalize_email().alias("email")).count().dropna()
    return find_one_edit_pairs(materialize(email_counts), "email").select(
        col("a.email").alias("email_a"),
        col("b.email").alias("email_b"),
        col("a.count").alias("profiles_a"),
        col("b.count").alias("profiles_b"),
    )
