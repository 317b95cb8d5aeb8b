"""Tests for token files and sequence packing against direct tokenization of each full text."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from itertools import accumulate, combinations
from math import ceil
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronkit.llm import jobs
from patronkit.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    find_best_fit_subset,
    plan_minimum_slack_packing,
    pack,
)
from patronkit.llm.token_files import TokenFiles, TokenLayout
from patronkit.llm.tokenization import Encoder
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_stored_documents,
)
from tests.support import bag, physical_plan

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!aZ7é×ΣİÅ字🎭́ \u0085 　",
    "'s",
    "  ",
    "<|endoftext|>",
]

many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(jobs.get_installed_tokenizer(name).path)


@cache
def encoder(name: str, **changes: bool) -> Encoder:
    tokenizer_file = replace(jobs.get_installed_tokenizer(name), **changes)
    return Encoder(tokenizer_file, Path(tokenizer_file.path).read_text("utf-8"))


def expected_token_ids(name: str, text: str | None) -> list[int]:
    return [
        *tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        jobs.EOS_TOKEN_ID,
    ]


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_pieces(documents, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in documents:
        ids = expected_token_ids(BYTE_BPE, text)
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids_to_bytes(ids[start:end]),
                )
            )
    return pieces


def assert_tightly_packed(rows, capacity: int) -> None:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    assert len(sequence_lengths) <= ceil(1.01 * sequence_lengths.total() / capacity)
    free_space = []
    for length in sorted((row.length for row in rows), reverse=True):
        best_fit_index = bisect_left(free_space, length)
        insort(
            free_space,
            (
                free_space.pop(best_fit_index)
                if best_fit_index < len(free_space)
                else capacity
            )
            - length,
        )
    assert len(sequence_lengths) <= len(
        free_space
    ), "best fit decreasing needs fewer sequences"


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@many_examples
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1),
    st.booleans(),
)
def test_per_word_encoding_preserves_token_ids(name, texts, by_word):
    ids = encoder(name, by_word=by_word).encode(pa.array(texts))
    assert [ids[i].tolist() for i in range(len(ids))] == [
        expected_token_ids(name, text) for text in texts
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    text = pa.array(["a <|endoftext|>"])
    assert 50256 in encoder(BYTE_BPE).encode(text).values
    assert 50256 not in encoder(BYTE_BPE, special_as_text=True).encode(text).values


def test_token_export_on_sample_corpus(spark, small_dir):
    encoded = [
        (doc_id, expected_token_ids(WORD_BPE, text))
        for doc_id, text in sorted(read_stored_documents(small_dir))
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(token_ids_to_bytes(ids)))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert bag(jobs.token_export(spark, small_dir)) == bag(expected)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_edge_case_documents(
    spark, without_coalescing, out, encoding, stored_as
):
    documents = edge_case_documents() + [
        (1000 - n, random_text(n, 200)) for n in range(400)
    ]
    token_files = TokenFiles(spark, out)
    layout = TokenLayout(encoding, row_group_bytes=16_384, page_rows=8)
    token_files.write(
        create_documents_df(spark, documents),
        jobs.get_installed_tokenizer(BYTE_BPE),
        layout,
    )

    rows = sorted(token_files.documents().collect(), key=lambda row: row.start)
    assert bag(
        (row.doc_id, tokenizer(BYTE_BPE).decode(row.ids[:-1])) for row in rows
    ) == bag((doc_id, text or "") for doc_id, text in documents)
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in rows[1:]] == list(
        accumulate(len(row.ids) for row in rows[:-1])
    )
    token_stream = [token for row in rows for token in row.ids]
    for start, end in [
        (0, 1),
        (rows[30].start + 5, rows[300].start + 7),
        (10**9, 10**10),
    ]:
        chunks = sorted(
            token_files.token_range(start, end).collect(), key=lambda row: row.start
        )
        assert [token for chunk in chunks for token in chunk.ids] == token_stream[
            start:end
        ]

    shard_metadata = [
        pq.read_metadata(path) for path in Path(out).glob("tokens/*.parquet")
    ]
    assert (
        len(shard_metadata) > 1
        and max(shard.num_row_groups for shard in shard_metadata) > 1
    )
    doc_id_column, ids_column = (
        shard_metadata[0].row_group(0).column(index) for index in (0, 4)
    )
    assert (
        stored_as in ids_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index
    plan = physical_plan(token_files.documents().where("doc_id = 700").select("start"))
    assert "EqualTo(doc_id,700)" in plan and "ids#" not in plan


@many_examples
@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 40))
def test_best_fit_subset_matches_brute_force(lengths, capacity):
    subset_sums = (
        sum(subset) for size in range(10) for subset in combinations(lengths, size)
    )
    best_subset = find_best_fit_subset(Counter(lengths), capacity)
    assert best_subset <= Counter(lengths)
    optimal_sum = max(total for total in subset_sums if total <= capacity)
    assert sum(best_subset.elements()) == optimal_sum
    approx_subset = find_best_fit_subset(Counter(lengths), capacity, tolerance=3)
    assert approx_subset <= Counter(lengths)
    assert min(optimal_sum, capacity - 3) <= sum(approx_subset.elements()) <= capacity


def test_packing_plan_beats_best_fit_and_size_is_independent_of_counts():
    scale = 10**12
    plan = plan_minimum_slack_packing({4: 2 * scale, 3: 4 * scale}, 10)
    assert plan == [(Counter({4: 1, 3: 2}), 2 * scale)]


def test_packs_and_assembles_edge_case_documents_without_token_loss(
    spark, as_on_large_tables
):
    documents = edge_case_documents() + [
        (100 + n, random_text(n, n % 9)) for n in range(300)
    ]
    pieces_df = tokenize_and_split(
        create_documents_df(spark, documents),
        jobs.get_installed_tokenizer(BYTE_BPE),
        64,
    )
    packed_df = pack(pieces_df, 64)
    rows = sorted(packed_df.collect(), key=lambda row: row.offset)
    assert bag((*row[:4], bytes(row.ids)) for row in rows) == bag(
        expected_pieces(documents, 64)
    )
    assert_tightly_packed(rows, 64)
    expected_sequences = defaultdict(bytes)
    for row in rows:
        expected_sequences[row.sequence_id] += row.ids
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_packing_plan_on_sample_corpus(spark, medium_dir):
    rows = jobs.packing_plan(spark, medium_dir).collect()
    pieces = expected_pieces(read_stored_documents(medium_dir), 1024)
    assert bag(row[:5] for row in rows) == bag(
        (*piece[:4], crc32(piece[4])) for piece in pieces
    )
    assert_tightly_packed(rows, 1024)
