"""Run one corpus job and store its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from patronkit.llm.jobs import JOBS
from patronkit.session import build_session
from patronkit.storage.tables import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv`, which defaults to the command-line arguments."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="patronkit.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument("--out", required=True, help="folder for results")
    args = parser.parse_args(argv)

    spark, job = build_session(), jobs[args.job]
    options = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result = Table(spark, f"{args.out}/result")
    result.publish(job(spark, args.data, **options))
    print(result.latest())


if __name__ == "__main__":
    main()
