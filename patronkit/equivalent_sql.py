"""Equivalent SQL queries for validating jobs with DuckDB on a sample of the data.

Each query is named after its job and stored in the `sql` folder of the job's package. For
approximate or ML jobs, that folder provides an exact baseline to compare against instead. A query
may reference the source tables by name, and the shared CTEs in this package's own `sql` folder.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_equivalent_sql(job: Callable) -> bool:
    """Return whether `job` has an equivalent SQL query, which requires a deterministic result."""
    package = _get_job_package(job)
    return bool(package) and _get_sql_file(package, job.__name__).is_file()


def get_equivalent_sql(job: Callable) -> str:
    """Return the SQL query that produces the same result as `job`."""
    return read_sql(_get_job_package(job), job.__name__)


def read_sql(package: str, name: str) -> str:
    """Read a package's SQL query and prepend the shared CTEs it references."""
    query = _get_sql_file(package, name).read_text("utf-8")
    ctes = _collect_used_definitions(query, {})
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _get_job_package(job: Callable) -> str:
    return job.__module__.rpartition(".")[0]


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"


def _collect_used_definitions(query: str, ctes: dict[str, str]) -> dict[str, str]:
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", query):
        cte_file = _get_sql_file(__package__, name)
        if name not in ctes and cte_file.is_file():
            cte_sql = cte_file.read_text("utf-8")
            _collect_used_definitions(cte_sql, ctes)
            ctes[name] = cte_sql
    return ctes
