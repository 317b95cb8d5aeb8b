"""Check that every job with an equivalent SQL query returns exactly the same result as that query.

Each job runs twice: on the unmodified sample dataset, and on the edge-case dataset with the
large-table code paths enabled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from patronkit.catalog import JOBS
from patronkit.equivalent_sql import get_equivalent_sql, has_equivalent_sql
from tests.support import assert_matches_sql, large_table_routes


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def comparisons(request, spark):
    """Return a comparison future per selected job. Jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)

    def compare_with_sql(job) -> None:
        assert_matches_sql(job(spark, data_dir), get_equivalent_sql(job), data_dir)

    execution_context = (
        large_table_routes(spark) if request.param == "awkward_dir" else nullcontext()
    )
    with execution_context, ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare_with_sql, job) for job in jobs}


@pytest.mark.parametrize("job", list(filter(has_equivalent_sql, JOBS.values())))
def test_job_matches_equivalent_sql(comparisons, job):
    comparisons[job].result()
