"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is
checkpointed to Parquet, so completed stages survive executor loss or an interrupted run, and each
stage's output can be inspected.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from patronkit.llm.decontamination import drop_leaks, split_questions
from patronkit.llm.jobs import SEQUENCE_TOKENS, get_installed_tokenizer
from patronkit.llm.line_dedup import drop_repeated_lines
from patronkit.llm.packing import tokenize_and_split, pack
from patronkit.llm.quality import drop_low_quality
from patronkit.llm.simhash import drop_near_duplicates
from patronkit.session import build_session
from patronkit.sources.shop import read_table
from patronkit.storage.tables import Table
from patronkit.storage.workspace import resolve_output_folder, temporary_steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (as empty ones do) or whose source mostly fails."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-identical lines, keeping the first, and drop documents left empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_leaks(docs, split_questions(read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, assigned sequence and offset within it."""
    chunks = tokenize_and_split(
        docs, get_installed_tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS
    )
    return pack(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and pack the `documents` table, writing each stage's output under the stage name.

    Rerunning with the same `out_dir` resumes after the last completed stage.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{output_folder}/{name}")
        if not stage_table.exists():
            with temporary_steps(spark):
                stage_table.publish(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder, or that of a stopped run"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)
