"""Tests for document quality metrics (against a Python reference) and host-level filtering."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from patronkit.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    split_into_words,
)
from tests.support import bag

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "<é🎭> ", "#|"]
    documents = [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    documents += edge_case_documents()
    metrics_df = evaluate_quality(create_documents_df(spark, documents)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert bag(metrics_df) == bag(
        (doc_id, *expected_metrics(text)) for doc_id, text in documents
    )


def test_rejects_high_failure_rate_host_only_with_large_sample(
    spark, as_on_large_tables
):
    # Synthetic hosts mapped to their (good, bad) document counts.
    hosts = {f"site{n}.example": (40 - n % 9, n % 9) for n in range(30)}
    hosts |= {"https://WWW.Farm.example:8080/a": (10, 90), "farm.example": (10, 90)}
    hosts |= {"unlucky.example": (1, 2), None: (3, 60)}
    rows = [
        (None, text, host)
        for host, (num_good, num_bad) in hosts.items()
        for text in [random_text(1, 60)] * num_good + ["too short"] * num_bad
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    passing_rows = evaluate_quality(docs_df).where("failed_rules = ''").collect()
    assert Counter(row.domain for row in passing_rows if not row.kept) == {
        "farm.example": 20
    }
    failure_rates = {row.domain: row.host_failure_rate for row in passing_rows}
    assert (
        0.85 < failure_rates["farm.example"] < 0.9
        and 0.2 < failure_rates["unlucky.example"] < 0.5
    )
    assert 0 < failure_rates["site0.example"] < 0.05 and failure_rates[None] is None


def test_drops_only_rows_that_fail_a_rule(spark):
    clean_docs = [(100 + n, random_text(n, 80)) for n in range(40)]
    low_quality_docs = [
        (20, random_text(1, 80).replace(" ", "$$ ")),
        (21, random_text(2, 90) + "\nagain" * 9),
    ]
    docs_df = create_documents_df(
        spark, clean_docs + low_quality_docs + edge_case_documents()
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.schema == docs_df.schema
    passing_edge_cases = [
        row for row in edge_case_documents() if not expected_metrics(row[1])[-1]
    ]
    assert bag(filtered_df.select("doc_id", "text")) == bag(
        clean_docs + passing_edge_cases
    )
