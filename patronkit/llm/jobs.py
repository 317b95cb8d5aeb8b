"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    get,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from patronkit.llm.corpus import single_spaced
from patronkit.llm.decontamination import find_leaks, split_questions
from patronkit.llm.line_dedup import deduplicate_lines
from patronkit.llm.packing import tokenize_and_split, pack
from patronkit.llm.quality import evaluate_quality
from patronkit.llm.ragged import RaggedArray
from patronkit.llm.repeats import total_span_length
from patronkit.llm.runtime import materialize
from patronkit.llm.simhash import find_simhash_groups
from patronkit.llm.substring_dedup import remove_repeated_passages
from patronkit.llm.suffix_dedup import remove_repeated_bytes
from patronkit.llm.token_files import TokenFiles
from patronkit.llm.tokenization import ID_TYPE, TokenizerFile
from patronkit.llm.toxicity import fit_toxicity, score_toxicity
from patronkit.llm.url_filter import UrlRule, apply_url_rules
from patronkit.sources.shop import read_table
from patronkit.storage.workspace import resolve_output_folder

EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024
TOXICITY_THRESHOLD = 0.7

# Site-specific allow and block rules.
SITE_RULES = (
    UrlRule("block", "net/", priority=1),
    UrlRule("allow", "example.net/en/", priority=1),
    UrlRule("block", "example.com/de/", priority=1),
    UrlRule("allow", "org/fr/", priority=1),
)
# Hostname patterns typical of gambling, pharmacy, adult, advertising and spam sites.
SPAM_RULES = tuple(
    UrlRule("block", host)
    for host in ("*casino*", "*-bets.*", "*-pills.*", "adult-*", "ads-*", "spam-*")
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. A site `rule` takes precedence over a `spam_pattern`."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    is_site_rule = col("rule").isin([rule.pattern for rule in SITE_RULES])
    return apply_url_rules(pages, SITE_RULES + SPAM_RULES).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("spam_pattern"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that differ from an earlier line by at most one word."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents", ["doc_id", "text"])
    ).select("document.doc_id", "text", "n_lines", "n_exact", "n_near")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and mark documents as kept if they pass all rules and the host check."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "domain",
        "host_failure_rate",
        "host_rejected",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the strongest match for each."""
    benchmark_items = split_questions(read_table(spark, data_dir, "benchmark"))
    top_match = get("leaks", 0)
    match_fields = ("item_id", "score", "question_overlap", "answer_overlap")
    return find_leaks(read_table(spark, data_dir, "documents"), benchmark_items).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        *(top_match[name].alias(name) for name in match_fields),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and report per-document counts and checksums."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents"), 400).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return score_toxicity(docs, fit_toxicity(docs, labels.where(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints differ in at most two bits."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_simhash_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read them back to report each document's location and checksum."""
    token_files = TokenFiles(spark, resolve_output_folder(spark, out_dir))
    docs = read_table(spark, data_dir, "documents")
    token_files.write(docs, get_installed_tokenizer("word_bpe_49k.json", tokenizer_dir))
    checksum_udf = arrow_udf(_compute_checksums, "bigint")
    return materialize(
        token_files.documents().withColumn("ids_crc32", checksum_udf("ids")).drop("ids")
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized document chunks into as few 1,024-token sequences as possible."""
    tokenizer = get_installed_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    chunks = tokenize_and_split(
        read_table(spark, data_dir, "documents"), tokenizer, SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and report per-document counts and checksums."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), 35
    ).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_removed"),
        sha2(single_spaced(col("text")), 256).alias("kept_sha256"),
    )


JOBS = (
    url_verdicts,
    repeated_lines,
    quality_verdicts,
    benchmark_leaks,
    repeated_bytes,
    toxicity_scores,
    near_duplicate_groups,
    token_export,
    packing_plan,
    repeated_passages,
)


def get_installed_tokenizer(
    name: str, tokenizer_dir: str | None = None
) -> TokenizerFile:
    """Return a word-splitting tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerFile(os.path.join(directory, name), EOS_TOKEN_ID, by_word=True)


def _compute_checksums(lists: pa.Array) -> pa.Array:
    ids = RaggedArray.from_lengths(
        lists.flatten().to_numpy().astype(ID_TYPE), lists.value_lengths()
    )
    return pa.array(
        np.array([zlib.crc32(ids[row]) for row in range(len(ids))], np.int64)
    )
