"""Tests for SimHash grouping against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from patronkit.llm import jobs
from patronkit.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    find_simhash_groups,
)
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_stored_documents,
    split_into_words,
)
from tests.support import bag


def reference_simhash(text: str | None) -> int:
    words = split_into_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_near_pairs(fingerprints, max_distance: int):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_rows(documents) -> list[tuple]:
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = reference_components(
        fingerprints, expected_near_pairs(fingerprints, 2)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(row for row in rows if row[0] is not None):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in rows
    ]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_edges_yield_same_components_as_brute_force(
    spark, as_on_large_tables, max_distance
):
    rng, fingerprints = Random(max_distance), set()
    # Generate small sparse clusters, plus two dense ones that overflow their buckets.
    for cluster_size, bits, max_flips in [(5, range(64), 3)] * 60 + [
        (250, range(44, 64), 6)
    ] * 2:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(1 << b for b in rng.sample(bits, rng.randint(0, max_flips)))
            )
    signed_rows = [
        (fingerprint - (fingerprint >> 63 << 64),) for fingerprint in fingerprints
    ]
    edge_rows = find_near_duplicate_edges(
        spark.createDataFrame(signed_rows, "fingerprint long"), max_distance
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in edge_rows]
    assert all((a ^ b).bit_count() <= max_distance for a, b in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_near_pairs(fingerprints, max_distance)
    )


def test_handles_edge_case_documents(spark):
    rows = find_simhash_groups(
        create_documents_df(spark, edge_case_documents())
    ).collect()
    actual = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in rows
    ]
    assert bag(actual) == bag(expected_rows(edge_case_documents()))


def test_keeps_one_row_per_group(spark):
    long_text = random_text(1, 5_000)
    other_text = random_text(2, 50)
    documents = [
        (7, long_text),
        (5, f"{long_text} end"),
        (None, long_text),
        (6, other_text),
        (6, other_text),
    ]
    docs_df = create_documents_df(
        spark, [*documents, (None, random_text(3, 9)), (2, None), (3, " ")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.schema == docs_df.schema
    expected = [
        (5, f"{long_text} end"),
        (6, other_text),
        (None, random_text(3, 9)),
        (2, None),
    ]
    assert bag(deduped_df.select("doc_id", "text")) == bag(expected)


def test_near_duplicate_groups_on_sample_corpus(spark, medium_dir):
    rows = expected_rows(read_stored_documents(medium_dir))
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in rows
    ]
    assert bag(jobs.near_duplicate_groups(spark, medium_dir)) == bag(expected)
