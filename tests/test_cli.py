"""Tests for the command-line interface."""

from __future__ import annotations

from contextlib import suppress
from pathlib import Path

import pytest

from patronkit import cli
from patronkit.catalog import JOBS

SENDER_ARGS = [
    "--sender",
    "patronkit.delivery.senders:accept_all",
    "--max-parallel",
    "2",
]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("job", ["guest_aliases", "delivery_status"])
def test_run_writes_job_output(spark, small_dir, out, capsys, job):
    cli.main(["run", job, "--data", small_dir, "--out", out])
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert output_df.count() == JOBS[job](spark, small_dir).count()


def test_migrate_fails_while_entries_are_pending(small_dir, out, capsys):
    command = [
        "migrate",
        "--data",
        small_dir,
        "--out",
        out,
        "--max-parallel",
        "2",
        "--sender",
    ]
    with pytest.raises(SystemExit, match="pending"):
        cli.main([*command, "patronkit.delivery.senders:accept_eventually"])
    cli.main([*command, "patronkit.delivery.senders:accept_profiles"])
    first_report, second_report = capsys.readouterr().out.splitlines()
    assert first_report.startswith("mode: fresh") and second_report.startswith(
        "mode: resume"
    )
    assert second_report.endswith("pending: 0, complete: True")


def test_interrupted_run_supports_adopt_resume_feed_and_rollback(
    small_dir, out, capsys
):
    def run_command(*command: str) -> dict[str, str]:
        with suppress(SystemExit):
            cli.main([*command, "--out", out])
        return dict(
            field.split(": ") for field in capsys.readouterr().out.strip().split(", ")
        )

    adopted = run_command("adopt", "--data", small_dir)
    files_before = set(Path(out).rglob("*"))
    assert (
        run_command("status") == adopted and set(Path(out).rglob("*")) == files_before
    )
    resumed = run_command("resume", *SENDER_ARGS)
    assert 0 < int(resumed["sent"]) == int(adopted["pending"]) - int(resumed["pending"])
    assert int(run_command("feed", "--data", small_dir, *SENDER_ARGS)["staged"]) > int(
        resumed["staged"]
    )
    assert (
        run_command("rollback", "--data", small_dir, *SENDER_ARGS)["complete"] == "True"
    )
    assert run_command("status")["pending"] == "0"


def test_sync_fails_on_rejections_and_sends_nothing_once_complete(
    small_dir, out, capsys
):
    command = ["sync", "--data", small_dir, "--out", out]
    with pytest.raises(SystemExit, match="refused"):
        cli.main([*command, "--sender", "patronkit.delivery.senders:accept_eventually"])
    for _ in range(2):
        cli.main([*command, *SENDER_ARGS])
    reports = capsys.readouterr().out.splitlines()
    assert [report.startswith("sent: 0,") for report in reports] == [False, False, True]
