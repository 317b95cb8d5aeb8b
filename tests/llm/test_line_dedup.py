"""Tests for line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from patronkit.llm.line_dedup import (
    deduplicate_lines,
    drop_repeated_lines,
    generate_variant_keys,
    within_edits,
)
from patronkit.llm.ragged import word_hashes
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    split_into_words,
)
from tests.support import bag, index_by_key

line_strategy = st.lists(st.sampled_from("abc"), min_size=3, max_size=7)


def edit_distance(left: list[str], right: list[str]) -> int:
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (a != b))
            )
    return costs[-1]


def expected_rows(documents, max_edits: int, min_words: int) -> list[tuple]:
    seen, results = [], {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines, counts = [], [0, 0, 0]
        for line in (text or "").split("\n"):
            words = split_into_words(line)
            is_exact_dup = words in seen
            is_near_dup = not is_exact_dup and any(
                min(len(words), len(other)) >= min_words
                and abs(len(words) - len(other)) <= max_edits
                and edit_distance(words, other) <= max_edits
                for other in seen
            )
            seen += [words] * bool(words and not is_exact_dup)
            retained_lines += [line] * (not is_exact_dup and not is_near_dup)
            counts = [
                n + delta
                for n, delta in zip(
                    counts, (bool(words), is_exact_dup, is_near_dup), strict=True
                )
            ]
        results[doc_id, text] = (doc_id, text and "\n".join(retained_lines), *counts)
    return [results[document] for document in documents]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(line_strategy, line_strategy, st.integers(1, 2))
def test_lines_share_variant_key_iff_within_max_edits(left, right, max_edits):
    hashes = word_hashes(pa.array([" ".join(left), " ".join(right)]))
    index_keys, probe_keys = (
        {
            (key, sign * side)
            for keys, side in generate_variant_keys(hashes[n], max_edits)
            for key in keys
        }
        for n, sign in enumerate((1, -1))
    )
    is_near_dup = edit_distance(left, right) <= max_edits
    assert (
        bool(index_keys & probe_keys)
        == within_edits(left, right, max_edits)
        == is_near_dup
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_matches_brute_force_with_many_similar_lines(
    spark, as_on_large_tables, max_edits
):
    rng = Random(max_edits)

    def random_line() -> str:
        return " ".join(rng.choices("abcd", k=rng.randint(0, 11)))

    documents = [
        (n, "\n".join([random_line(), f"a b {n} c d", random_line(), random_line()]))
        for n in range(90)
    ]
    result_df = deduplicate_lines(
        create_documents_df(spark, documents), max_edits=max_edits, min_words=4
    )
    actual_df = result_df.select(
        "document.doc_id", "text", "n_lines", "n_exact", "n_near"
    )
    assert bag(actual_df) == bag(expected_rows(documents, max_edits, 4))


def test_handles_edge_case_documents(spark):
    result_df = deduplicate_lines(create_documents_df(spark, edge_case_documents()))
    actual_df = result_df.select(
        "document.doc_id", "text", "n_lines", "n_exact", "n_near"
    )
    assert bag(actual_df) == bag(expected_rows(edge_case_documents(), 1, 8))


def test_preserves_columns_and_drops_documents_with_only_duplicate_lines(spark):
    long_line = random_text(1, 40_000)
    repetitive_line = "la " * 40_000
    documents = [
        (1, f"{long_line}\n{repetitive_line}"),
        (2, f"{long_line} more\n\nits own line"),
        (3, f"{repetitive_line}la\n \n{long_line}"),
        (4, None),
    ]
    docs_df = create_documents_df(spark, documents).withColumn(
        "n_chars", lit(-1).cast("bigint")
    )
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    rows_by_id = index_by_key(deduped_df, "doc_id")
    assert {
        doc_id: (row.text, row.n_chars, row.line) for doc_id, row in rows_by_id.items()
    } == {
        1: (documents[0][1], -1, "extra"),
        2: ("\nits own line", 13, "extra"),
        4: (None, -1, "extra"),
    }
