"""Registry of jobs by name. A job takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

import patronkit.analytics.jobs
import patronkit.crm.jobs
import patronkit.delivery.jobs
import patronkit.learning.jobs
import patronkit.matching.jobs
import patronkit.plans.jobs
import patronkit.profiles.jobs
import patronkit.profiles.steps
import patronkit.quality.jobs
import patronkit.sources.jobs
import patronkit.streaming.jobs

JOB_MODULES = (
    patronkit.sources.jobs,
    patronkit.profiles.jobs,
    patronkit.profiles.steps,
    patronkit.plans.jobs,
    patronkit.delivery.jobs,
    patronkit.crm.jobs,
    patronkit.quality.jobs,
    patronkit.matching.jobs,
    patronkit.analytics.jobs,
    patronkit.learning.jobs,
    patronkit.streaming.jobs,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
