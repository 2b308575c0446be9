"""Built-in jobs. Each takes a Spark session and an export directory, and returns its result as a DataFrame.

Jobs that write tables, or that depend on the funnel, the session rules or a date, also take :class:`Options`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import (
    funnels,
    identity,
    journeys,
    learning,
    marketing,
    quality,
    sessions,
    staging,
    streaming,
    traffic,
)
from clickloom.jobs.options import DEFAULTS, Options

__all__ = ["Options", "all_jobs", "run_job"]

_JOB_MODULES = (
    staging,
    quality,
    sessions,
    funnels,
    marketing,
    traffic,
    journeys,
    identity,
    streaming,
    learning,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Every public function defined in a job module is a job."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_job(
    name: str, spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Run a job by name, passing ``options`` if the job accepts it."""
    job = all_jobs()[name]
    takes_options = "options" in inspect.signature(job).parameters
    return job(spark, input_dir, options) if takes_options else job(spark, input_dir)
