"""Text helpers and row keys for joining per-document results back to their input rows.

`doc_id` alone is not a valid join key because it may be null or duplicated. The row key combines
the id (nulls sort last) with a content hash. Rows that match on both get the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_FIELDS = "row_id bigint, row_hash bigint"

_MAX_ID = 2**63 - 1


def doc_id() -> Column:
    """Return the document id as a long."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the document text, or an empty string if it is null."""
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def valid_utf8_text(column: str = "text") -> Column:
    """Return `text_or_empty` with replacement characters substituted for invalid UTF-8 bytes."""
    return make_valid_utf8(text_or_empty(column)).alias("text")


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def single_spaced(text: Column) -> Column:
    """Collapse runs of ASCII whitespace to a single space and trim the result."""
    # Most lines are already normalised, and checking is much cheaper than replacing.
    needs_normalising = text.contains("  ") | text.rlike(r"[\x09-\x0D]")
    normalised = regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    return trim(when(needs_normalising, normalised).otherwise(text))


def row_key(*extra_cols: str) -> list[Column]:
    """Return the row key columns, also hashing any `extra_cols` that the results depend on."""
    return [
        coalesce(doc_id(), lit(_MAX_ID)).alias("row_id"),
        xxhash64(text_or_empty(), doc_id(), *extra_cols).alias("row_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's key and text."""
    return docs.select(*row_key(), text_or_empty())


def join_results_to_texts(
    texts: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join results to keyed texts with a shuffle hash join, as sorting texts would spill to disk.

    Avoid broadcasting: results grow with the corpus and their compressed file size is misleading.
    """
    return texts.join(results.hint("shuffle_hash"), ROW_KEY, how)


def join_results_to_docs(
    docs: DataFrame, results: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Join results on the row key, preserving the full input row in the `document` struct."""
    keyed_docs = docs.select(struct("*").alias("document"), *row_key(*extra_cols))
    return join_results_to_texts(keyed_docs, results, how)


def drop_rejected_rows(
    docs: DataFrame, rejected: DataFrame, *extra_cols: str
) -> DataFrame:
    """Drop rows of `docs` whose key is in `rejected`, leaving the rest unchanged."""
    return join_results_to_docs(
        docs, rejected.select(*ROW_KEY), "left_anti", *extra_cols
    ).select("document.*")
