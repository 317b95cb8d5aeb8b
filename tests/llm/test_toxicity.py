"""Tests for the toxicity model on unseen documents."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from patronkit.llm import jobs
from patronkit.llm.ragged import HashIndex
from patronkit.llm.subword_model import SubwordClassifier, Subwords
from patronkit.llm.toxicity import ToxicityTrainingConfig, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_stored_rows,
)
from tests.support import bag, index_by_key

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ("grumbletoad", "snollywort")


@pytest.fixture(scope="module")
def model(spark) -> SubwordClassifier:
    documents = [
        (100 + n, f"{random_text(n, 30)} {INSULTS[n % 2] * (n < 60)}")
        for n in range(300)
    ]
    labels = [(100 + n, int(n < 60)) for n in range(300)]
    labels += [(100, 0), (None, 1), (1, 0), (2, None), (8, 0), (8, 0), (9999, 1)]
    docs_df = create_documents_df(spark, documents + edge_case_documents())
    config = ToxicityTrainingConfig(max_examples=200)
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), config)


def test_subwords_include_boundary_marked_ngrams_and_whole_word():
    subwords = Subwords.of(pa.array(["Café! -- café cafés"]))
    capitalized, dashes, lowercase, plural = (
        subwords.words[word_id] for word_id in subwords.texts[0]
    )
    assert (len(capitalized), len(dashes), len(plural)) == (
        4 + 3 + 2 + 1 + 1,
        0,
        5 + 4 + 3 + 2 + 1,
    )
    assert (
        capitalized.tolist() == lowercase.tolist()
        and len(set(capitalized) & set(plural)) == 3 + 2 + 1
    )


def test_score_is_softmax_of_projected_mean_embedding():
    rng = np.random.default_rng(1)
    texts = pa.array([random_text(1, 50) + " la la"])
    subwords = Subwords.of(texts)
    hashes = subwords.words.take(subwords.texts.values).values
    vocabulary = HashIndex(hashes[::2])
    embeddings, weights, bias = (
        rng.normal(size=shape) for shape in [(len(vocabulary), 4), (4, 2), 2]
    )
    vectors = dict(zip(vocabulary.hashes, embeddings, strict=True))
    exp_logits = np.exp(
        np.mean([vectors.get(h, np.zeros(4)) for h in hashes], axis=0) @ weights + bias
    )
    score = SubwordClassifier(vocabulary, embeddings, weights, bias).score(texts)
    assert score == pytest.approx([exp_logits[1] / exp_logits.sum()])


def test_scores_unseen_misspellings_as_toxic(model):
    spellings = [
        "GRUMBLETOAD!",
        "grumbletoadz",
        "grumbletoed",
        "snollyworrt",
        "$nollywort",
    ]
    assert (
        model.score(pa.array([f"{random_text(900, 20)} {word}" for word in spellings]))
        > 0.7
    ).all()
    assert (
        model.score(pa.array([random_text(n, 30) for n in range(900, 950)])) < 0.3
    ).all()


def test_scores_full_text_of_every_edge_case_document(spark, model):
    documents = [
        *edge_case_documents(),
        (77, f"{random_text(1, 20_000)} {'snollywort ' * 900}"),
    ]
    rows = score_toxicity(create_documents_df(spark, documents), model).collect()
    assert bag(row[:1] for row in rows) == bag(row[:1] for row in documents)
    assert all(
        0 <= row.score <= 1 and (row.score > 0.7) == (row.doc_id == 77) for row in rows
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(6, 0), (8, 0)], 0.0)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    classifier = fit_toxicity(
        create_documents_df(spark, edge_case_documents()),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert classifier.score(pa.array(["", "some words"])) == pytest.approx(
        [score] * 2, abs=0.01
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    predictions = index_by_key(jobs.toxicity_scores(spark, medium_dir), "doc_id")
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    confusion_matrix = Counter(
        (label, predictions[doc_id].predicted)
        for doc_id, label in read_stored_rows(medium_dir, "labels", "doc_id", "toxic")
        if predictions[doc_id].held_out
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )
