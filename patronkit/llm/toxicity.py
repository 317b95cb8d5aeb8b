"""Toxicity scoring with a subword classifier trained on labelled documents.

Spark samples the labelled documents, counts their subwords to select the vocabulary and converts
each document to a bag of subwords. Only the bags, not the texts, are collected for training in
NumPy. The model is then broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    least,
    log,
    when,
    xxhash64,
)

from patronkit.llm.corpus import doc_id, valid_utf8_text
from patronkit.llm.ragged import HashIndex
from patronkit.llm.runtime import Columns, ensure_parallelism, map_chunks, materialize
from patronkit.llm.subword_model import Bags, SubwordClassifier, Subwords, train
from patronkit.operators.combining import union_by_name


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sample size and feature selection settings for training.

    At most `max_examples` documents are used, half per class. A subword gets an embedding if it is
    at least `min_ratio` times as frequent in one class as in the other and its G statistic reaches
    `min_evidence`; only the top `max_subwords` by G statistic are kept. All others are treated as
    zero vectors, since they would only cause overfitting.
    """

    max_examples: int = 16_000
    max_subwords: int = 20_000
    min_ratio: float = 3.0
    min_evidence: float = 15.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier on the documents whose `toxic` value in `labels` is 0 or 1.

    Null labels and ids are ignored, and texts are deduplicated. An id or text with conflicting
    labels is treated as toxic. With no training examples, every score is 0.5.
    """
    examples = materialize(_sample_labelled_texts(docs, labels, config.max_examples))
    vocabulary = _choose_vocabulary(examples, config)
    bags = map_chunks(
        examples,
        partial(_to_bags, vocabulary),
        "example bigint, toxic int, subwords array<int>, shares array<float>",
    )
    # Reapply the limit because many texts may share a sampled id.
    table = bags.orderBy("example").limit(config.max_examples).toArrow()
    subwords, frequencies = (
        table[name].combine_chunks() for name in ("subwords", "shares")
    )
    coo_arrays = (
        subwords.value_parent_indices(),
        subwords.flatten(),
        frequencies.flatten(),
    )
    matrix = Bags(len(table), *(array.to_numpy() for array in coo_arrays))
    return train(vocabulary, matrix, table["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1, based solely on that row's full text.

    Null or empty text gets the same score as any text with no in-vocabulary subwords.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_chunks(
        ensure_parallelism(docs.select(doc_id(), valid_utf8_text())),
        lambda chunk: {
            "doc_id": chunk["doc_id"],
            "score": broadcast_model.value.score(chunk["text"]),
        },
        "doc_id bigint, score double",
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct labelled texts by id hash, so that the selection shuffles only ids."""
    toxic = col("toxic")
    doc_labels = (
        labels.select(doc_id(), toxic.cast("int").alias("toxic"))
        .where(isnotnull("doc_id") & toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    sampled_labels = union_by_name(
        doc_labels.where(toxic == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    return (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(valid_utf8_text())
        .agg(F.max(toxic).alias("toxic"))
        .withColumn("example", xxhash64("text"))
    )


def _choose_vocabulary(
    examples: DataFrame, config: ToxicityTrainingConfig
) -> HashIndex:
    classes = ("clean", "toxic")
    counts = materialize(
        map_chunks(
            examples,
            _count_subwords,
            "subword bigint, clean bigint, toxic bigint",
            chunk_bytes=2 * 1024 * 1024,
        )
        .groupBy("subword")
        .agg(*(F.sum(name).alias(name) for name in classes))
    )
    totals = counts.agg(*map(F.sum, classes)).first()
    if not all(totals):
        return HashIndex(np.zeros(0, np.uint64))
    rates = [col(name) / total for name, total in zip(classes, totals, strict=True)]
    pooled_rate = (col("clean") + col("toxic")) / sum(totals)

    def log_likelihood_ratio(name: str, rate: Column) -> Column:
        return when(rate > 0, col(name) * log(rate / pooled_rate)).otherwise(0)

    g_statistic = 2 * sum(map(log_likelihood_ratio, classes, rates))
    meets_min_ratio = greatest(*rates) >= config.min_ratio * least(*rates)
    top_subwords = (
        counts.where(meets_min_ratio & (g_statistic >= config.min_evidence))
        .orderBy(g_statistic.desc(), "subword")
        .limit(config.max_subwords)
    )
    return HashIndex(top_subwords.toArrow()["subword"].to_numpy().view(np.uint64))


def _count_subwords(chunk: pa.RecordBatch) -> Columns:
    """Count subword occurrences per class, counting each distinct word once per text."""
    subwords = Subwords.of(chunk["text"])
    texts, words = subwords.texts, subwords.words
    n_cols = max(len(words), 1)
    rows, word_ids = np.divmod(
        np.unique_counts(texts.rows() * n_cols + texts.values).values, n_cols
    )
    unique_hashes, inverse = np.unique(words.values, return_inverse=True)
    labels = chunk["toxic"].to_numpy()[rows]
    counts = {"subword": unique_hashes.view(np.int64)}
    for label, name in enumerate(("clean", "toxic")):
        doc_freqs = np.bincount(word_ids[labels == label], minlength=len(words))
        counts[name] = np.bincount(inverse, np.repeat(doc_freqs, words.lengths)).astype(
            np.int64
        )
    return counts


def _to_bags(vocabulary: HashIndex, chunk: pa.RecordBatch) -> Columns:
    bags = Subwords.of(chunk["text"]).bags(vocabulary)
    offsets = np.searchsorted(bags.rows, np.arange(bags.size + 1))
    return {
        "example": chunk["example"],
        "toxic": chunk["toxic"],
        "subwords": pa.ListArray.from_arrays(offsets, bags.subwords),
        "shares": pa.ListArray.from_arrays(offsets, bags.shares.astype(np.float32)),
    }
