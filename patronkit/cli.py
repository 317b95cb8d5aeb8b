"""Command-line interface to list and run jobs and deliver profiles to a service."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, Row

from patronkit.catalog import JOBS
from patronkit.delivery.backlog import is_failure
from patronkit.delivery.targets import ServiceTarget
from patronkit.plans.migration import Migration
from patronkit.plans.refresh import ProfileStore
from patronkit.plans.rollback import Rollback
from patronkit.session import build_session
from patronkit.sources.schemas import BACKLOG_TABLES
from patronkit.sources.shop import has_table, read_shop, read_table, read_tables
from patronkit.storage.tables import Table

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process arguments."""
    arguments = _parser().parse_args(argv)
    arguments.command(arguments)


def _parser() -> argparse.ArgumentParser:
    data_parser, out_parser, sender_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    data_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    out_parser.add_argument(
        "--out", required=True, help="folder for results and saved progress"
    )
    sender_parser.add_argument(
        "--sender", required=True, help="the sender, as module:name"
    )
    sender_parser.add_argument(
        "--max-parallel", type=int, default=ServiceTarget.max_parallel
    )

    parser = argparse.ArgumentParser(prog="patronkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)
    add_command("run", _run_job, data_parser, out_parser).add_argument(
        "job", choices=JOBS, metavar="job"
    )
    add_command("migrate", _migrate, data_parser, out_parser, sender_parser)
    add_command("adopt", _adopt, data_parser, out_parser)
    add_command("status", _status, out_parser)
    add_command("resume", _resume, out_parser, sender_parser)
    add_command("feed", _feed, data_parser, out_parser, sender_parser)
    add_command("sync", _sync, data_parser, out_parser, sender_parser)
    add_command("rollback", _roll_back, data_parser, out_parser, sender_parser)
    return parser


def _list_jobs(_: Arguments) -> None:
    """List the available jobs."""
    lines = (
        f"{name:32} {inspect.getdoc(job).splitlines()[0]}\n"
        for name, job in JOBS.items()
    )
    print("".join(lines), end="")


def _run_job(arguments: Arguments) -> None:
    """Run a job and store its result."""
    spark, job = build_session(), JOBS[arguments.job]
    if "out_dir" in inspect.signature(job).parameters:
        job = partial(job, out_dir=arguments.out)
    result_table = Table(spark, f"{arguments.out}/result")
    result_table.publish(job(spark, arguments.data))
    print(result_table.latest())


def _migrate(arguments: Arguments) -> None:
    """Start or resume the migration of a shop."""
    spark = build_session()
    load_shop = partial(read_shop, spark, arguments.data)
    _report_and_check_complete(
        Migration(spark, arguments.out).start_from_shop(load_shop, _target(arguments))
    )


def _adopt(arguments: Arguments) -> None:
    """Initialize a run directory from an external run's backlog entries and receipts."""
    spark = build_session()
    migration = Migration(spark, arguments.out)
    migration.outbox.adopt(*read_tables(spark, arguments.data, *BACKLOG_TABLES))
    _print_report(migration.status())


def _status(arguments: Arguments) -> None:
    """Report on a run's backlog without changing it."""
    _print_report(Migration(build_session(), arguments.out).status())


def _resume(arguments: Arguments) -> None:
    """Send a run's pending profiles without reading the source data."""
    _report_and_check_complete(
        Migration(build_session(), arguments.out).resume(_target(arguments))
    )


def _feed(arguments: Arguments) -> None:
    """Send the prebuilt profiles in profile_feed through a run's backlog."""
    spark = build_session()
    feed = read_table(spark, arguments.data, "profile_feed")
    _report_and_check_complete(
        Migration(spark, arguments.out).add_feed(feed, _target(arguments))
    )


def _sync(arguments: Arguments) -> None:
    """Apply new order changes and send profiles that are missing or outdated in the target."""
    spark, data_dir = build_session(), arguments.data
    has_change_log = has_table(spark, data_dir, "order_changes")
    changes = read_table(spark, data_dir, "order_changes") if has_change_log else None
    store = ProfileStore(spark, arguments.out)
    receipts = store.sync(read_shop(spark, data_dir), changes, _target(arguments))
    _print_report(Migration(spark, arguments.out).report_on(receipts))
    # A rejected profile that reverted to a previously accepted payload does not count as pending.
    if num_rejected := receipts.where(is_failure()).count():
        raise SystemExit(
            f"{num_rejected} profiles were refused; run the same command again"
        )


def _roll_back(arguments: Arguments) -> None:
    """Restore the target from crm_users and cancel the rest of a run."""
    spark = build_session()
    rollback = Rollback(spark, arguments.out)
    rollback.run(read_table(spark, arguments.data, "crm_users"), _target(arguments))
    if not _print_report(rollback.outbox.progress()).complete:
        raise SystemExit("some records are pending; run the same command again")


def _target(arguments: Arguments) -> ServiceTarget:
    return ServiceTarget(
        resolve_name(arguments.sender), arguments.max_parallel, only_profiles=True
    )


def _print_report(report: DataFrame) -> Row:
    row = report.first()
    print(", ".join(f"{name}: {value}" for name, value in row.asDict().items()))
    return row


def _report_and_check_complete(report: DataFrame) -> None:
    row = _print_report(report)
    if not row.complete:
        raise SystemExit(
            f"{row.pending} profiles are pending; send them with the command resume"
        )
