"""Tests for the LLM jobs and the end-to-end corpus pipeline."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from tokenizers import Tokenizer

import corpus_pipeline
from patronkit.equivalent_sql import get_equivalent_sql
from patronkit.llm import __main__ as command_line
from patronkit.llm import jobs
from patronkit.storage.tables import Table
from patronkit.storage.workspace import materialize, get_checkpoint_root
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_stored_documents,
)
from tests.support import assert_matches_sql, bag


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.quality_verdicts, jobs.repeated_passages]
)
def test_jobs_match_equivalent_sql(spark, medium_dir, job):
    assert_matches_sql(job(spark, medium_dir), get_equivalent_sql(job), medium_dir)


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, small_dir, tmp_path, job):
    for table in ("documents", "pages", "benchmark", "labels"):
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_cli_writes_job_output(spark, small_dir, out, capsys, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["url_verdicts", "--data", small_dir, "--out", out])
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert bag(output_df) == bag(jobs.url_verdicts(spark, small_dir))


def test_failed_pipeline_resumes_and_cleans_up_checkpoints(
    spark, small_dir, out, monkeypatch
):
    stage_calls = []

    def stable_stage(spark, docs, data_dir):
        stage_calls.append("steady")
        return materialize(docs)

    def flaky_stage(spark, docs, data_dir):
        stage_calls.append("fails_once")
        return docs.where(
            assert_true((col("doc_id") != 7) | (len(stage_calls) > 2)).isNull()
        )

    def list_checkpoints() -> set[Path]:
        return set(Path(get_checkpoint_root(spark)).glob("patronkit/step-*"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stable_stage), ("second", flaky_stage)]
    )
    initial_checkpoints = list_checkpoints()
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, small_dir, out)
    result_df = corpus_pipeline.run(spark, small_dir, out)
    assert bag(result_df.select("doc_id", "text")) == bag(
        read_stored_documents(small_dir)
    )
    assert (
        stage_calls == ["steady", "fails_once", "fails_once"]
        and list_checkpoints() == initial_checkpoints
    )


def test_pipeline_applies_every_stage(spark, tmp_path, out):
    footer = "a made-up footer that many pages carry"
    benchmark_text = random_text(50, 30)
    clean_docs = {100 + n: random_text(100 + n, 80) for n in range(40)}
    dirty_docs = {
        201: "too short",
        202: clean_docs[100],
        203: clean_docs[101].replace("a", "A"),
        204: f"{random_text(51, 60)} {benchmark_text}",
        205: f"{random_text(52, 60)}\n{footer}",
        206: f"{random_text(53, 60)}\n{footer}",
    }
    docs_df = create_documents_df(
        spark, [*clean_docs.items(), *dirty_docs.items(), *edge_case_documents()]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), out).collect()

    for num_dropped, (stage_name, _) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        stage_df = Table(spark, f"{out}/{stage_name}").read()
        assert stage_df.dtypes == docs_df.dtypes
        rows = stage_df.select("doc_id", "text").collect()
        assert (
            sorted(row.doc_id for row in rows if row.doc_id in dirty_docs)
            == list(dirty_docs)[num_dropped:]
        )
    expected_texts = {
        **clean_docs,
        205: dirty_docs[205],
        206: random_text(53, 60),
        8: random_text(5, 80),
    }
    assert bag(row for row in rows if row.doc_id in expected_texts) == bag(
        expected_texts.items()
    )

    decode = Tokenizer.from_file(
        jobs.get_installed_tokenizer("byte_bpe_50k.json").path
    ).decode
    decoded = [
        (row.doc_id, decode(np.frombuffer(row.ids, "<u4")[:-1].tolist()))
        for row in pieces
    ]
    assert bag(row for row in decoded if row[0] in expected_texts) == bag(
        expected_texts.items()
    )
    assert sum(row.piece == 0 for row in pieces) == len(rows)
