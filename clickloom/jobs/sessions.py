"""Jobs that generate sessions, attribute events to them, and evaluate the sessionization rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import sessions
from clickloom.jobs.options import DEFAULTS, Options
from clickloom.operators.native import complete_native_sessions
from clickloom.operators.sessionize import generate_sessions, sessionize
from clickloom.plans.models import PAGEVIEW_PROPERTIES, SESSION_COLUMNS
from clickloom.sources import Exports

GAP_SWEEP_MINUTES = (1, 5, 10, 15, 30, 60, 120)


def pageviews_sessionized(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Sessionize pageviews, adding the inactivity gap, start flag, generated session and session end columns."""
    return sessionize(Exports(spark, input_dir).pageviews(), options.rules).drop(
        "session_source"
    )


def pageviews_with_properties(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Sessionize pageviews, keeping each pageview's device, location, campaign and screen properties."""
    return sessionize(
        Exports(spark, input_dir).pageviews(), options.rules, PAGEVIEW_PROPERTIES
    ).drop("session_source")


def sessions_generated(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Generate sessions from pageviews by inactivity, with their sequence number, time range and first pageview."""
    return generate_sessions(Exports(spark, input_dir).pageviews(), options.rules)


def sessions_native(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List the tracker's native sessions that have a pageview, with sequence number, end and look-forward times."""
    exports = Exports(spark, input_dir)
    native_sessions = complete_native_sessions(
        exports.native_sessions(), exports.pageviews(), options.rules
    )
    return native_sessions.select(*SESSION_COLUMNS, "session_source")


def events_look_forward(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Attribute events to sessions up to the look-forward time, to include actions after the last pageview."""
    generated_sessions = sessions_generated(spark, input_dir, options)
    events = sessions.join_sessions_with_look_forward(
        Exports(spark, input_dir).events(), generated_sessions, options.rules
    )
    return events.select(
        "event_id",
        "user_id",
        "event_name",
        "event_time",
        "session_id",
        "after_last_pageview",
    )


def events_latest_session(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Join each event to its user's latest session on any source, so that server-side events are attributed too."""
    generated_sessions = sessions_generated(spark, input_dir, options)
    return sessions.join_latest_session(
        Exports(spark, input_dir).events(), generated_sessions
    )


def attribution_coverage(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Break down events and conversions outside the generated sessions by source and reason."""
    generated_sessions = sessions_generated(spark, input_dir, options)
    return sessions.compute_attribution_coverage(
        Exports(spark, input_dir).events(),
        generated_sessions,
        options.funnel,
        options.rules,
    )


def sessions_legacy_rules(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Reproduce the legacy warehouse's session numbers and IDs, and report ID collisions."""
    return sessions.build_legacy_sessions(
        Exports(spark, input_dir).pageviews(), options.rules
    )


def session_changes(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the session inserts, updates and deletes since the initial load, for downstream replicas."""
    pageviews = Exports(spark, input_dir).pageviews()
    old_snapshot, new_snapshot = sessions.build_session_snapshots(
        pageviews, options.first_load, options.rules
    )
    return options.warehouse(spark).store(
        "session_changes", sessions.diff_sessions(old_snapshot, new_snapshot)
    )


def sessions_native_vs_generated(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Measure how generated sessions split and merge native sessions, to help choose a session mode."""
    return sessions.compare_with_native(
        Exports(spark, input_dir).pageviews(), options.rules
    )


def session_gap_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each source's session counts and lengths across a range of inactivity timeouts."""
    return sessions.sweep_gap_limits(
        Exports(spark, input_dir).pageviews(), GAP_SWEEP_MINUTES
    )


def cross_source_visits(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Merge each user's overlapping web and app sessions into single visits."""
    return sessions.merge_cross_source_visits(
        sessions_generated(spark, input_dir, options)
    )
