"""User journey and path analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import journeys
from clickloom.jobs.options import DEFAULTS, Options
from clickloom.sources import Exports


def screen_flow(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute screen transitions, exits and dwell times for app users."""
    return journeys.compute_screen_flow(
        Exports(spark, input_dir).pageviews(), options.rules
    )


def conversion_paths(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List the 50 most common action sequences preceding a first conversion."""
    return journeys.find_top_conversion_paths(
        Exports(spark, input_dir).events(), options.funnel
    )


def conversion_lift_by_event(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute each event's lift in subsequent conversion, to identify candidate funnel steps."""
    return journeys.compute_conversion_lift(
        Exports(spark, input_dir).events(), options.funnel
    )


def event_conversion_odds(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate the probability that a session converts after each action."""
    return journeys.compute_conversion_probabilities(
        Exports(spark, input_dir).events(), options.funnel
    )


def frequent_event_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine candidate funnels: ordered action sequences that occur in at least 2% of sessions."""
    return journeys.mine_frequent_sequences(Exports(spark, input_dir).events())
