"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 index of word trigrams. Each document is split into overlapping
passages, and each passage is used as a block-max WAND query to retrieve all items above a threshold.
A retrieved item counts as a leak if enough of its question or answer appears verbatim, ignoring
case and punctuation.

A leak consists of runs of matching words, and a passage may contain only one of them. Each item's
threshold is therefore at most the score of any of its runs, so retrieval has no false negatives.

The index is broadcast, so the documents are scanned once without a shuffle. An index too large to
broadcast is sharded: the corpus is then scanned once per shard and the results are joined back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_substr,
    size,
    sort_array,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from patronkit.llm.block_max import BlockMaxIndex
from patronkit.llm.corpus import (
    ROW_KEY,
    doc_id,
    row_key,
    valid_utf8_text,
    drop_rejected_rows,
)
from patronkit.llm.ragged import (
    HashIndex,
    RaggedArray,
    fold_words,
    hash_ngrams,
    word_hashes,
)
from patronkit.llm.runtime import (
    CHUNK_BYTES,
    Columns,
    ensure_parallelism,
    iter_chunks,
    map_chunks,
    materialize,
)
from patronkit.operators.combining import union_by_name
from patronkit.operators.joins import skew_join

TERM_WORDS = 3
# Only words within a matching run of this length count as overlap.
RUN_WORDS = 5
BM25_K1, BM25_B = 1.2, 0.75
# Limits each broadcast index shard to about 80 MB.
MAX_INDEX_WORDS = 1_000_000

# Indexed scores are normalized by their item's threshold, so the cutoff is 1 minus a rounding margin.
_THRESHOLD = 1 - 1e-9

_LEAK_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "item_id": pa.int64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Scoring parameters and thresholds for leak detection.

    Passages start every `stride` words and are `2 * stride` words long. A score is the item's BM25
    score for the passage, normalized by the score for `stride` words of the item itself (or the
    whole item, if shorter). A leak must match at least `min_shared_words` of the item (or the whole
    item, if shorter), covering at least `min_overlap` of either the question or the answer.
    """

    stride: int = 64
    min_shared_words: int = 13
    min_overlap: float = 0.3


def split_questions(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`. The answer is the text after the last
    question mark, falling back to the last sentence. A single sentence has an empty answer.
    """
    text = coalesce("text", lit(""))
    question = coalesce(
        regexp_substr(text, lit(r"(?s)^.*\?(?=\s+\S)")),
        regexp_substr(text, lit(r"(?s)^.*[.!](?=\s+\S)")),
        text,
    )
    answer = substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's `doc_id` and `leaks` (item id, score and overlaps), highest score first.

    `items` must have an integer `item_id`, a `question` and an `answer`. A null or empty question
    or answer has a null overlap. Items under five words are too short to be evidence of a leak and
    are ignored. Duplicate items count once. Null and empty texts have no leaks.
    """
    leaks, shard_results = _search_index_shards(docs, items, rules)
    doc_leaks = ensure_parallelism(docs).select(
        *row_key(), doc_id(), leaks.alias("leaks")
    )
    if shard_results:
        other_leaks = (
            union_by_name(shard_results)
            .groupBy(*ROW_KEY)
            .agg(collect_set("leak").alias("more"))
        )
        all_leaks = concat("leaks", coalesce("more", array()))
        doc_leaks = doc_leaks.join(other_leaks, ROW_KEY, "left").withColumn(
            "leaks", all_leaks
        )
    return doc_leaks.select(
        "doc_id", sort_array(array_distinct("leaks"), asc=False).alias("leaks")
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, leaving the rest unchanged."""
    leaks, shard_results = _search_index_shards(docs, items, rules)
    clean_docs = docs.where(size(leaks) == 0)
    return (
        drop_rejected_rows(clean_docs, union_by_name(shard_results))
        if shard_results
        else clean_docs
    )


@dataclass(frozen=True)
class _IndexShard:
    """Postings for a subset of the items, plus the word hashes needed to verify hits."""

    postings: BlockMaxIndex
    thresholds: np.ndarray
    runs: HashIndex
    item_ids: pa.Array
    question_words: np.ndarray
    words: RaggedArray

    def leaks_in(self, texts: RaggedArray, rules: LeakRules) -> list[list[tuple]]:
        """Return each text's leaks, verifying an item's passages best-first until one matches."""
        hits: dict[tuple[int, int], list[tuple[float, int]]] = {}
        for row, start, item, score in self.retrieve(texts, rules):
            hits.setdefault((row, item), []).append((score, start))
        leaks = [[] for _ in range(len(texts))]
        for (row, item), passages in hits.items():
            item_length = len(self.words[item])
            for score, start in _iter_candidate_passages(
                passages, item_length, rules.stride
            ):
                context = texts[row][
                    max(start - item_length, 0) : start + 2 * rules.stride + item_length
                ]
                if overlaps := self.verify(item, context, rules):
                    leaks[row].append((score, self.item_ids[item].as_py(), *overlaps))
                    break
        return leaks

    def retrieve(
        self, texts: RaggedArray, rules: LeakRules
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (row, passage start, item, score) for every hit."""
        starts, term_ids = _find_gram_passages(
            texts, self.postings.terms, TERM_WORDS, rules.stride
        )
        # Skip passages that share no run with any item (most of them): they cannot be part of a leak.
        has_run = np.isin(
            starts, _find_gram_passages(texts, self.runs, RUN_WORDS, rules.stride)[0]
        )
        n_terms = len(self.postings.best)
        starts, term_ids = np.divmod(
            np.unique((starts * n_terms + term_ids)[has_run]), n_terms
        )
        starts, lengths = np.unique(starts, return_counts=True)
        queries = RaggedArray.from_lengths(term_ids, lengths)
        for query_idx, start in enumerate(starts):
            row = int(texts.rows_at(start))
            for item, score in self.postings.search(queries[query_idx], _THRESHOLD):
                yield row, start - texts.offsets[row], item, score * self.thresholds[
                    item
                ]

    def verify(
        self, item: int, passage: np.ndarray, rules: LeakRules
    ) -> list[float | None] | None:
        """Return the item's question and answer overlaps, or None if the passage is not a leak."""
        passage_runs = set(hash_ngrams(passage, RUN_WORDS).tolist())
        run_matches = [
            run in passage_runs
            for run in hash_ngrams(self.words[item], RUN_WORDS).tolist()
        ]
        match_mask = np.convolve(run_matches, np.ones(RUN_WORDS)) > 0
        field_masks = np.split(match_mask, [self.question_words[item]])
        overlaps = [mask.mean() if len(mask) else None for mask in field_masks]
        has_min_words = match_mask.sum() >= min(rules.min_shared_words, len(match_mask))
        if (
            has_min_words
            and max(overlap or 0 for overlap in overlaps) >= rules.min_overlap
        ):
            return overlaps
        return None


def _find_gram_passages(
    texts: RaggedArray, ngram_index: HashIndex, words: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return passage starts and n-gram ids for the two passages covering each n-gram match."""
    positions, ngram_ids = ngram_index.look_up(hash_ngrams(texts.values, words))
    rows = texts.rows_at(positions)
    in_bounds = positions + words <= texts.offsets[rows + 1]
    positions = positions[in_bounds]
    ngram_ids = ngram_ids[in_bounds]
    row_starts = texts.offsets[rows[in_bounds]]
    passage_starts = positions - (positions - row_starts) % stride
    return np.concatenate(
        [passage_starts, np.maximum(passage_starts - stride, row_starts)]
    ), np.tile(ngram_ids, 2)


def _iter_candidate_passages(
    passages: list[tuple[float, int]], margin: int, stride: int
) -> Iterator[tuple[float, int]]:
    """Yield (score, start) for the hits, best first, then for passages within `margin` of two hits."""
    yield from sorted(passages, reverse=True)
    for (score, start), (next_score, next_start) in pairwise(
        sorted(passages, key=lambda hit: hit[1])
    ):
        if next_start - start <= 2 * (margin + 2 * stride):
            for gap_start in range(start + stride, next_start, stride):
                yield max(score, next_score), gap_start


def _search_index_shards(
    docs: DataFrame, items: DataFrame, rules: LeakRules
) -> tuple[Column, list[DataFrame]]:
    """Return a leaks column for the last shard and a (row key, `leak`) DataFrame per other shard.

    The other shards are searched eagerly and released, so an executor holds one shard at a time.
    """
    text_cols = [valid_utf8_text(name).alias(name) for name in ("question", "answer")]
    entries = materialize(
        map_chunks(
            items.select(col("item_id").cast("bigint"), *text_cols).distinct(),
            _tokenize_items,
            "item_id bigint, question_words int, words array<bigint>, terms array<bigint>",
            sized_by="question",
        )
        .where(size("words") >= RUN_WORDS)
        .withColumn("entry", monotonically_increasing_id())
    )
    postings = materialize(_build_bm25_postings(entries, rules.stride))

    def broadcast_shard(shard_filter: Column) -> Broadcast[_IndexShard]:
        shard = _load_index_shard(
            entries.where(shard_filter), postings.where(shard_filter)
        )
        return docs.sparkSession.sparkContext.broadcast(shard)

    *other_filters, last_filter = _build_shard_filters(entries)
    shard_results = []
    for shard_bc in map(broadcast_shard, other_filters):
        leak = explode(_detect_leaks(shard_bc, rules)).alias("leak")
        shard_results.append(
            materialize(ensure_parallelism(docs).select(*row_key(), leak))
        )
        shard_bc.destroy()
    return _detect_leaks(broadcast_shard(last_filter), rules), shard_results


def _detect_leaks(shard_bc: Broadcast[_IndexShard], rules: LeakRules) -> Column:
    @arrow_udf(from_arrow_type(pa.list_(_LEAK_TYPE)))
    def search_shard(texts: pa.Array) -> pa.Array:
        leaks = []
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts})], "text", CHUNK_BYTES
        ):
            leaks += shard_bc.value.leaks_in(
                word_hashes(chunk["text"], fold_words), rules
            )
        return pa.array(leaks, pa.list_(_LEAK_TYPE))

    return search_shard(valid_utf8_text())


def _tokenize_items(chunk: pa.RecordBatch) -> Columns:
    questions, answers = (
        word_hashes(chunk[name], fold_words) for name in ("question", "answer")
    )
    items = [
        np.concatenate([questions[row], answers[row]]) for row in range(len(chunk))
    ]
    return {
        "item_id": chunk["item_id"],
        "question_words": questions.lengths,
        "words": [words.view(np.int64) for words in items],
        "terms": [hash_ngrams(words, TERM_WORDS).view(np.int64) for words in items],
    }


def _build_bm25_postings(entries: DataFrame, stride: int) -> DataFrame:
    """Build postings of `term`, `entry`, `score` and a `threshold` that every run of the entry meets."""
    n_items, mean_length = entries.agg(F.count("*"), avg(size("terms"))).first()
    term_freqs = (
        entries.select(
            "entry", size("terms").alias("length"), explode("terms").alias("term")
        )
        .groupBy("term", "entry", "length")
        .agg(F.count("*").alias("frequency"))
    )
    doc_freqs = term_freqs.groupBy("term").count()
    length = col("length")
    frequency = col("frequency")
    idf = log1p((n_items - col("count") + 0.5) / (col("count") + 0.5))
    saturation = BM25_K1 * (1 - BM25_B + BM25_B * length / (mean_length or 1))
    bm25 = idf * frequency * (BM25_K1 + 1) / (frequency + saturation)
    normalizer = F.sum(bm25).over(Window.partitionBy("entry")) * least(
        stride / length, lit(1)
    )
    # A term that occurs several times in a run is scored only once.
    terms_per_run = RUN_WORDS - TERM_WORDS + 1
    min_term_score = F.min(bm25 / least(frequency, lit(terms_per_run))).over(
        Window.partitionBy("entry")
    )
    return skew_join(
        term_freqs, doc_freqs, "term", spread_by="entry", counts=doc_freqs
    ).select(
        "term",
        "entry",
        (bm25 / normalizer).alias("score"),
        (terms_per_run * min_term_score / normalizer).alias("threshold"),
    )


def _build_shard_filters(entries: DataFrame) -> list[Column]:
    """Build filters that hash-partition entries into shards of at most `MAX_INDEX_WORDS` plus one item."""
    n_words = size("words")
    for shard_bits in count():
        shard_id = pmod(xxhash64("entry"), lit(1 << shard_bits))
        shard_sizes = entries.groupBy(shard_id).agg(
            (F.sum(n_words) - F.max(n_words)).alias("size")
        )
        if shard_sizes.where(col("size") > MAX_INDEX_WORDS).isEmpty():
            return [shard_id == i for i in range(1 << shard_bits)]


def _load_index_shard(entries: DataFrame, postings: DataFrame) -> _IndexShard:
    items = entries.drop("terms").toArrow().sort_by("entry")
    postings_table = postings.toArrow()
    words = items["words"].combine_chunks()
    hashes = words.flatten().to_numpy().view(np.uint64)
    item_indices = np.searchsorted(
        items["entry"].to_numpy(), postings_table["entry"].to_numpy()
    )
    thresholds = np.zeros(len(items))
    thresholds[item_indices] = postings_table["threshold"].to_numpy()
    return _IndexShard(
        BlockMaxIndex(
            postings_table["term"].to_numpy().view(np.uint64),
            item_indices,
            postings_table["score"].to_numpy() / thresholds[item_indices],
        ),
        thresholds,
        HashIndex(hash_ngrams(hashes, RUN_WORDS)),
        items["item_id"].combine_chunks(),
        items["question_words"].to_numpy(),
        RaggedArray.from_lengths(hashes, words.value_lengths()),
    )
