"""A text classifier that averages subword embeddings and feeds them to a linear softmax layer.

A word's subwords are its character n-grams, including boundary markers, and the word itself. A
misspelled word retains most of its subwords, so its embedding stays similar. See Joulin et al., "Bag
of tricks for efficient text classification", and Bojanowski et al., "Enriching word vectors with
subword information", both 2017.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronkit.llm.ragged import (
    HASH_MULTIPLIER,
    HashIndex,
    RaggedArray,
    fold_words,
    hash_strings,
    split_words,
)

GRAM_LENGTHS = range(3, 7)
# Smaller bags are padded with zero vectors so that a single n-gram cannot dominate a short text.
MIN_BAG_SIZE = 500


@dataclass(frozen=True)
class Subwords:
    """Dictionary-encoded texts: word ids per text, and subword hashes per distinct word."""

    texts: RaggedArray
    words: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Subwords:
        """Extract hashed subwords from `texts`, ignoring case and punctuation."""
        raw_word_ids, raw_words = split_words(texts)
        normalized = fold_words(raw_words).dictionary_encode()
        words = normalized.dictionary.cast(pa.string())
        marked = RaggedArray.from_binary(
            pc.binary_join_element_wise("<", words, ">", "")
        )
        codepoints = np.frombuffer(
            marked.values.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        characters = RaggedArray.from_lengths(
            codepoints, pc.utf8_length(words).to_numpy() + 2
        )

        # One row of n-gram hashes per start character. A word's first row also holds the word hash.
        hashes = np.zeros((len(codepoints), len(GRAM_LENGTHS) + 1), np.uint64)
        valid = np.zeros(hashes.shape, bool)
        padded = np.pad(codepoints, (0, GRAM_LENGTHS.stop))
        rolling_hash = np.zeros(len(codepoints), np.uint64)
        for length in range(1, GRAM_LENGTHS.stop):
            rolling_hash = (
                rolling_hash + padded[length - 1 : length - 1 + len(codepoints)]
            ) * HASH_MULTIPLIER
            if length in GRAM_LENGTHS:
                hashes[:, GRAM_LENGTHS.index(length)] = rolling_hash
        valid[:, :-1] = characters.remaining()[:, None] >= GRAM_LENGTHS
        hashes[characters.offsets[:-1], -1] = hash_strings(words)
        valid[characters.offsets[:-1], -1] = characters.lengths > 2
        offsets = np.cumulative_sum(valid.sum(axis=1), include_initial=True)[
            characters.offsets
        ]
        return cls(
            RaggedArray(
                normalized.indices.to_numpy()[raw_word_ids.values], raw_word_ids.offsets
            ),
            RaggedArray(hashes[valid], offsets),
        )

    def bags(self, vocabulary: HashIndex) -> Bags:
        """Build a bag of subwords per text. Out-of-vocabulary subwords count only towards its size."""
        rows = self.texts.rows()
        bag_sizes = np.bincount(
            rows, self.words.lengths[self.texts.values], len(self.texts)
        )
        positions, subword_ids = vocabulary.look_up(self.words.values)
        ids_by_word = RaggedArray(
            subword_ids, np.searchsorted(positions, self.words.offsets)
        )
        ids_by_occurrence = ids_by_word.take(self.texts.values)
        n_cols = max(len(vocabulary), 1)
        flat_indices = (
            np.repeat(rows, ids_by_occurrence.lengths) * n_cols
            + ids_by_occurrence.values
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, subword_ids = np.divmod(flat_indices, n_cols)
        return Bags(
            len(self.texts),
            rows,
            subword_ids,
            counts / np.maximum(bag_sizes[rows], MIN_BAG_SIZE),
        )


@dataclass(frozen=True)
class Bags:
    """A sparse COO matrix of normalized subword frequencies (`shares`) for `size` texts."""

    size: int
    rows: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean subword vector for each text."""
        return self._product(vectors, self.subwords, self.rows, self.size)

    def spread(self, vectors: np.ndarray, vocabulary_size: int) -> np.ndarray:
        """Return the weighted sum of text vectors for each subword (the transpose of `average`)."""
        return self._product(vectors, self.rows, self.subwords, vocabulary_size)

    def _product(
        self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray, size: int
    ) -> np.ndarray:
        sums = [
            np.bincount(targets, self.shares * column[sources], size)
            for column in vectors.T
        ]
        return np.stack(sums, axis=1)


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier with one embedding per vocabulary subword and a softmax output layer."""

    vocabulary: HashIndex
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return self.probabilities(Subwords.of(texts).bags(self.vocabulary))[:, 1]

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return both class probabilities. The projection is linear, so it can precede averaging."""
        logits = bags.average(self.embeddings @ self.weights) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    vocabulary: HashIndex,
    bags: Bags,
    labels: np.ndarray,
    *,
    dimensions: int = 16,
    epochs: int = 300,
    learning_rate: float = 0.4,
    penalty: float = 1e-10,
) -> SubwordClassifier:
    """Jointly fit the embeddings and softmax layer using full-batch Adam on cross-entropy loss.

    Class weights are balanced, and training is deterministic.
    """
    model = SubwordClassifier(
        vocabulary,
        np.zeros((len(vocabulary), dimensions)),
        np.random.default_rng(0).normal(size=(dimensions, 2)),
        np.zeros(2),
    )
    one_hot_labels = np.eye(2)[labels]
    sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels, None]
    parameters = (model.embeddings, model.weights, model.bias)
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = np.zeros(len(parameters))
    for epoch in range(1, epochs + 1):
        errors = (model.probabilities(bags) - one_hot_labels) * sample_weights
        subword_grad = (
            bags.spread(errors, len(vocabulary))
            + penalty * model.embeddings @ model.weights
        )
        gradients = (
            subword_grad @ model.weights.T,
            model.embeddings.T @ subword_grad,
            errors.sum(axis=0),
        )
        for i, (param, gradient) in enumerate(zip(parameters, gradients, strict=True)):
            # Use one step size per matrix so rare subwords get smaller updates than common ones.
            first_moments[i] += 0.1 * (gradient - first_moments[i])
            second_moments[i] += 0.01 * (
                np.square(gradient).max(initial=0) - second_moments[i]
            )
            scale = np.sqrt(second_moments[i] / (1 - 0.99**epoch)) + 1e-12
            param -= learning_rate * first_moments[i] / (1 - 0.9**epoch) / scale
    return model
