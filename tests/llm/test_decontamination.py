"""Test retrieval against brute-force scoring, and leak detection on synthetic documents."""

from __future__ import annotations

import numpy as np
import pytest

from patronkit.llm import block_max, decontamination, jobs
from patronkit.llm.block_max import BlockMaxIndex
from patronkit.llm.decontamination import drop_leaks, find_leaks, split_questions
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_stored_documents,
    read_stored_rows,
)
from tests.support import bag, index_by_key, physical_plan

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_postings", [1, 4, 32])
def test_index_retrieves_all_items_above_threshold(monkeypatch, block_postings):
    monkeypatch.setattr(block_max, "BLOCK_POSTINGS", block_postings)
    rng = np.random.default_rng(1)
    term_mask = rng.random((30, 300)) < np.linspace(0.05, 0.9, 30)[:, None]
    scores = term_mask * rng.random(term_mask.shape) ** 4
    terms, items = np.nonzero(term_mask)
    index = BlockMaxIndex(terms.astype(np.uint64), items, scores[term_mask])
    for threshold in np.linspace(0.05, 4, 40):
        query = rng.choice(30, rng.integers(1, 12), replace=False)
        total_scores = scores[query].sum(axis=0)
        expected = {
            item: total_scores[item]
            for item in np.flatnonzero(total_scores >= threshold)
        }
        assert dict(index.search(query, threshold)) == pytest.approx(expected)


def test_splits_after_last_question_or_before_last_sentence(spark):
    qa_pairs = [
        ("Who? Or what?", " This. That."),
        ("One. Two.", "\nThree."),
        ("Only this.", ""),
    ]
    texts = [*("".join(pair) for pair in qa_pairs), None]
    items = split_questions(
        spark.createDataFrame(list(enumerate(texts)), ["item_id", "text"])
    )
    assert bag(items.drop("item_id")) == bag([*qa_pairs, ("", "")])


@pytest.mark.parametrize("index_words", [10**6, 100])
def test_detects_injected_leaks_at_any_offset(spark, monkeypatch, index_words):
    monkeypatch.setattr(decontamination, "MAX_INDEX_WORDS", index_words)
    question = random_text(101, 30)
    answer = random_text(102, 20)
    long_item = random_text(103, 900)
    items = [(1, question, answer)] * 2 + [(2, long_item, None), (3, "Two", "words")]
    items += [
        (None, None, None),
        (4, random_text(104, 6), ""),
        (5, random_text(105, 50), random_text(106, 20)),
    ]
    edited_question = " ".join(
        "zzz" if n % 12 == 11 else word for n, word in enumerate(question.split())
    )
    contaminated_docs = {
        201: f"{question.upper()}?!\n -- {answer.replace(' ', ', ')}".replace(
            "SS", "ß"
        ),
        202: f"{random_text(1, 30_000)} {question}",
        203: f"{answer} {random_text(2, 99)}",
        204: f"{edited_question} {answer}",
        205: f"{random_text(3, 10)} {long_item}",
        206: f"{random_text(104, 6)} and {question} {answer}",
        **{
            300 + n: f"{random_text(4, n)} {question} {answer} {random_text(5, 70)}"
            for n in range(0, 140, 7)
        },
    }
    clean_docs = [
        (401, " ".join(question.split()[:9])),
        (402, " ".join(sorted(answer.split()))),
    ]
    docs = create_documents_df(
        spark, [*contaminated_docs.items(), *clean_docs, *edge_case_documents()]
    )
    rows = find_leaks(docs, spark.createDataFrame(items, ITEMS_SCHEMA)).collect()
    assert len(rows) == len(contaminated_docs) + len(clean_docs) + len(
        edge_case_documents()
    )
    actual = {
        row.doc_id: sorted(leak[1:] for leak in row.leaks) for row in rows if row.leaks
    }
    assert actual == {
        **dict.fromkeys(contaminated_docs, [(1, 1.0, 1.0)]),
        202: [(1, 1.0, 0.0)],
        203: [(1, 0.0, 1.0)],
        204: [(1, 28 / 30, 1.0)],
        205: [(2, 1.0, None)],
        206: [(1, 1.0, 1.0), (4, 1.0, None)],
    }


def test_detects_minimum_overlap_for_any_item_length(spark):
    short_question = random_text(110, 13)
    short_answer = random_text(111, 13)
    fragments = [random_text(120 + n, 5) for n in range(3)]
    shared_question = random_text(112, 13)
    halves = [random_text(130 + n, 7) for n in range(2)]
    items = [
        (1, short_question, random_text(113, 50)),
        (2, random_text(114, 900), short_answer),
    ]
    items += [
        (3, random_text(115, 300), " ".join(fragments)),
        (4, "ho " * 13, random_text(116, 80)),
    ]
    items += [(5, random_text(117, 100), " ".join(halves))]
    items += [(10 + n, shared_question, random_text(140 + n, 20)) for n in range(40)]
    cases = {
        201: (f"{random_text(1, 70)} {short_answer}", [2]),
        202: (f" {random_text(2, 130)} ".join(fragments), [3]),
        203: ("ho " * 13, [4]),
        204: (
            f"{random_text(3, 20)} {halves[0]} {random_text(4, 330)} {halves[1]}",
            [5],
        ),
        205: (shared_question, list(range(10, 50))),
        206: (short_question.rsplit(" ", 1)[0], []),
        207: (f"{fragments[0]} {random_text(5, 9)} {fragments[2]}", []),
        **{
            300 + n: (f"{random_text(6, n)} {short_question} {random_text(7, 70)}", [1])
            for n in range(0, 140, 3)
        },
    }
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in cases.items()]
    )
    rows = find_leaks(docs, spark.createDataFrame(items, ITEMS_SCHEMA)).collect()
    actual = {row.doc_id: sorted(leak.item_id for leak in row.leaks) for row in rows}
    assert actual == {
        doc_id: expected_ids for doc_id, (_, expected_ids) in cases.items()
    }


@pytest.mark.parametrize("leaked", [[], [random_text(5, 80), random_text(7, 60)]])
def test_drops_only_contaminated_rows(spark, leaked):
    docs = create_documents_df(spark, edge_case_documents())
    clean_docs = drop_leaks(
        docs, spark.createDataFrame([(1, text, None) for text in leaked], ITEMS_SCHEMA)
    )
    assert clean_docs.schema == docs.schema
    expected = [row for row in edge_case_documents() if row[1] not in leaked]
    assert bag(clean_docs.select("doc_id", "text")) == bag(expected)


def test_drops_leaks_across_all_index_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_INDEX_WORDS", 150)
    items = [(n, random_text(200 + n, 30), None) for n in range(8)]
    docs = create_documents_df(
        spark, [*((100 + n, text) for n, text, _ in items), *edge_case_documents()]
    )
    clean_docs = drop_leaks(docs, spark.createDataFrame(items, ITEMS_SCHEMA))
    assert clean_docs.dtypes == docs.dtypes
    assert bag(clean_docs.select("doc_id", "text")) == bag(edge_case_documents())


@pytest.mark.parametrize("operator", [find_leaks, drop_leaks])
def test_plan_has_one_scan_one_udf_and_no_shuffle(spark, small_dir, operator):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = physical_plan(
        operator(
            docs, spark.createDataFrame([(1, random_text(1, 30), None)], ITEMS_SCHEMA)
        )
    )
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_benchmark_leaks_matches_substring_search_on_sample_corpus(spark, medium_dir):
    items = [
        text.upper() for (text,) in read_stored_rows(medium_dir, "benchmark", "text")
    ]
    texts = {doc_id: text.upper() for doc_id, text in read_stored_documents(medium_dir)}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = index_by_key(jobs.benchmark_leaks(spark, medium_dir), "doc_id")
    assert any(expected.values())
    assert {doc_id: row.contaminated for doc_id, row in actual.items()} == expected
