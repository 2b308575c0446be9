"""Session- and user-level analysis jobs for the selected funnel and the other configured funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import configured, funnels
from clickloom.jobs.inputs import build_sessions_with_counts
from clickloom.jobs.options import DEFAULTS, Options
from clickloom.operators.relational import filter_not_null
from clickloom.operators.sessionize import generate_sessions
from clickloom.plans import models
from clickloom.sources import Exports


def funnel_event_sources(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List the sources that emit each funnel event, based on the per-event tables."""
    return configured.get_event_sources(
        configured.union_event_tables(Exports(spark, input_dir), options.funnel)
    )


def funnel_events_stacked(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Union the funnel's per-event tables, whose schemas differ, into one labelled, deduplicated table."""
    return configured.union_event_tables(
        Exports(spark, input_dir), options.funnel
    ).distinct()


def events_source_by_name(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Join sources on event name to reproduce the fan-out that explains the legacy events fact's row counts."""
    sources = funnel_event_sources(spark, input_dir, options)
    return configured.join_sources_by_name(Exports(spark, input_dir).events(), sources)


def funnel_position_values(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List the observed positions of each configured funnel, most frequent first, with their pivot columns."""
    exports = Exports(spark, input_dir)
    return configured.get_funnel_positions(
        exports.events(), exports.funnel_steps(), options.funnel.prefix
    )


def session_pivot_discovered(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Pivot each native session's events into one count column per observed funnel position."""
    exports = Exports(spark, input_dir)
    prefix = options.funnel.prefix
    return configured.pivot_observed_positions(
        exports.events(), exports.funnel_steps(), options.pivot_funnel, prefix
    )


def funnel_catalog_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count users and converted users at each position of every configured funnel."""
    exports = Exports(spark, input_dir)
    return configured.build_catalog_report(exports.events(), exports.funnel_steps())


def funnel_by_session(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count each generated session's events by funnel position, to preview a funnel without writing tables."""
    exports = Exports(spark, input_dir)
    sessions = generate_sessions(exports.pageviews(), options.rules)
    events = models.build_events_fact(
        exports.events(), sessions, options.funnel, options.rules
    )
    return models.aggregate_funnel_by_session(
        filter_not_null(events, "session_id"), options.funnel, ["session_id", "user_id"]
    )


def funnel_by_user(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Aggregate funnel step counts and converting sessions per user with a session, including anonymous users."""
    return models.aggregate_funnel_by_user(
        build_sessions_with_counts(spark, input_dir, options), options.funnel
    )


def funnel_drop_off(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute session progress and drop-off at each funnel step."""
    return funnels.compute_drop_off(
        build_sessions_with_counts(spark, input_dir, options), options.funnel
    )


def funnel_ordered(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute each user's progress through the ordered funnel within a seven-day window, across sessions."""
    return funnels.compute_ordered_progress(
        Exports(spark, input_dir).events(), options.funnel
    )


def funnel_weekly_trend(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute funnel progress by weekly entry cohort, to track step conversion over time."""
    return funnels.compute_weekly_trend(
        Exports(spark, input_dir).events(), options.funnel
    )


def funnel_by_property(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Break down user conversion by funnel event property, such as offer or form."""
    funnel_events = configured.union_event_tables(
        Exports(spark, input_dir), options.funnel
    )
    return funnels.compute_conversion_by_property(
        funnel_events, configured.get_property_columns(funnel_events)
    )


def funnel_step_times(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Measure how long users take from one funnel step to the next."""
    return funnels.compute_time_between_steps(
        Exports(spark, input_dir).events(), options.funnel
    )


def funnel_abandoners(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the audience of identified users who started signup but did not complete it under any of their IDs."""
    exports = Exports(spark, input_dir)
    audience = funnels.find_abandoning_users(
        exports.events(), exports.users(), options.funnel
    )
    return options.warehouse(spark).store("funnel_abandoners", audience)


def sessions_to_conversion(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each user's first converting session, with the number of sessions and pageviews to conversion."""
    return funnels.count_sessions_to_conversion(
        build_sessions_with_counts(spark, input_dir, options)
    )
