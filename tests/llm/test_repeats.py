"""Tests for byte- and word-level substring deduplication against brute-force window counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from hashlib import sha256
from itertools import compress, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronkit.llm import jobs, repeats
from patronkit.llm.difference_cover import build_suffix_array
from patronkit.llm.ragged import RaggedArray
from patronkit.llm.substring_dedup import (
    ReferenceBlock,
    remove_repeated_passages,
    repeated_windows,
)
from patronkit.llm.suffix_dedup import remove_repeated_bytes, repeated_prefixes
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    read_stored_documents,
    split_into_words,
)
from tests.support import bag

many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def repeated_starts(sequences: list[Sequence], window: int) -> list[list[int]]:
    def hash_windows(sequence: Sequence):
        return (
            hash(sequence[start : start + window])
            for start in range(len(sequence) - window + 1)
        )

    counts = Counter(
        digest for sequence in sequences for digest in hash_windows(sequence)
    )
    return [
        [start for start, digest in enumerate(hash_windows(s)) if counts[digest] > 1]
        for s in sequences
    ]


def compute_keep_masks(sequences: list[Sequence], window: int) -> list[list[bool]]:
    masks = [np.ones(len(sequence), bool) for sequence in sequences]
    for mask, starts in zip(masks, repeated_starts(sequences, window), strict=True):
        for start in starts:
            mask[start : start + window] = False
    return [mask.tolist() for mask in masks]


def expected_rows(documents, to_symbols, window: int) -> list[tuple]:
    """Return each document's ID, length, removed spans and retained symbols."""
    sequences = [to_symbols(text) for _, text in documents]
    rows = []
    for (doc_id, _), sequence, mask in zip(
        documents, sequences, compute_keep_masks(sequences, window)
    ):
        removed_runs = [
            list(run)
            for keep, run in groupby(range(len(mask)), mask.__getitem__)
            if not keep
        ]
        retained = type(sequence)(compress(sequence, mask))
        rows.append(
            (
                doc_id,
                len(sequence),
                [(run[0], run[-1] + 1) for run in removed_runs],
                retained,
            )
        )
    return rows


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def as_words(text: str | None) -> tuple[str, ...]:
    return tuple(split_into_words(text))


def assert_bytes_removed(spark, documents, window: int) -> None:
    rows = remove_repeated_bytes(
        create_documents_df(spark, documents), window
    ).collect()
    actual = [(*row[:3], bytes(row.kept)) for row in rows]
    assert bag(actual) == bag(expected_rows(documents, as_bytes, window))


def assert_words_removed(spark, documents, window: int) -> None:
    rows = remove_repeated_passages(
        create_documents_df(spark, documents), window
    ).collect()
    actual = [(*row[:3], as_words(row.text)) for row in rows]
    assert bag(actual) == bag(expected_rows(documents, as_words, window))
    assert all(
        (row.doc_id, row.text) in documents
        for row in rows
        if row.text and not row.spans
    )


@many_examples
@given(st.lists(st.integers(1, 3), max_size=70), st.sampled_from([1, 10**7]))
def test_suffix_array_is_sorted(text, scale):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(scale * np.array(text, np.int64)).tolist() == expected


@pytest.mark.parametrize("search", [repeated_prefixes, repeated_windows])
@many_examples
@given(
    st.lists(st.text("\x00a", max_size=45), min_size=1, max_size=5), st.integers(1, 20)
)
def test_search_finds_all_repeated_windows_in_shard(search, texts, window):
    shard = RaggedArray.from_binary(pa.array(texts))
    offsets_and_starts = zip(
        shard.offsets, repeated_starts(texts, window), strict=False
    )
    expected = [
        offset + start for offset, starts in offsets_and_starts for start in starts
    ]
    assert sorted(search(shard, window)) == expected


def test_finds_repeat_spanning_two_short_factors():
    shard = RaggedArray.from_binary(pa.array(["abcdef", "abc", "def", "bcde"]))
    starts, lengths = ReferenceBlock(shard).parse()
    assert (starts[:2].tolist(), lengths[:2].tolist()) == ([0, 3], [3, 3])
    assert sorted(repeated_windows(shard, 4)) == [1, 12]


@pytest.mark.parametrize(
    ("check", "window"), [(assert_bytes_removed, 27), (assert_words_removed, 12)]
)
def test_removes_random_repeats_with_many_shards_and_skewed_anchors(
    spark, as_on_large_tables, monkeypatch, check, window
):
    monkeypatch.setattr(repeats, "SHARD_SYMBOLS", 300)
    monkeypatch.setattr(repeats, "MAX_ANCHOR_SYMBOLS", 2_000)
    rng = Random(4)
    texts = [
        " ".join(rng.choices(["a", "é"], k=rng.randint(0, 70))) for _ in range(110)
    ]
    check(spark, list(enumerate(texts + texts[:1] * 50)), window)


@pytest.mark.parametrize(
    ("check", "window"), [(assert_bytes_removed, 400), (assert_words_removed, 35)]
)
def test_handles_edge_case_documents(spark, check, window):
    check(spark, edge_case_documents(), window)


def test_repeated_bytes_report_on_sample_corpus(spark, small_dir):
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in expected_rows(
            read_stored_documents(small_dir), as_bytes, 400
        )
    ]
    assert bag(jobs.repeated_bytes(spark, small_dir)) == bag(expected)


def test_repeated_passages_report_on_sample_corpus(spark, medium_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, size, _, retained in expected_rows(
            read_stored_documents(medium_dir), as_words, 35
        )
    ]
    assert bag(jobs.repeated_passages(spark, medium_dir)) == bag(expected)
