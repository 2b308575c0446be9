"""Intermediate DataFrames shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.options import Options
from clickloom.plans.models import build_funnel_sessions
from clickloom.sources import Exports


def build_sessions_with_counts(
    spark: SparkSession,
    input_dir: str,
    options: Options,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Generate sessions with funnel counts from the exports in ``input_dir``."""
    exports = Exports(spark, input_dir)
    return build_funnel_sessions(
        exports.events(), exports.pageviews(), options.funnel, options.rules, attributes
    )
