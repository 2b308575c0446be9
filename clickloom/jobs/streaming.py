"""Jobs that backfill a streaming consumer from the exported data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.options import DEFAULTS, Options
from clickloom.sources import Exports
from clickloom.streaming import events, sessions
from clickloom.streaming.backfill import backfill
from clickloom.streaming.consumer import Consumer
from clickloom.streaming.identity import IdentityMap


def stream_event_ingest(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Append streamed events to a labelled table exactly once, quarantining those missing a user or timestamp."""
    return _run_backfill(events.EventIngest, spark, input_dir, options)


def stream_sessions(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Incrementally update a sessions table from the pageview stream without dropping late data."""
    return _run_backfill(sessions.CurrentSessions, spark, input_dir, options)


def stream_closed_sessions(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Emit each session once, when it is final, quarantining pageviews that arrive over a day late."""
    return _run_backfill(sessions.ClosedSessions, spark, input_dir, options)


def stream_sessions_fact(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Incrementally refresh sessions and their funnel counts, matching the result of a full rebuild."""
    fact = _run_backfill(sessions.SessionsFactRefresh, spark, input_dir, options)
    session_columns = (
        "session_id",
        "user_id",
        "session_start_time",
        "session_end_time",
    )
    return fact.select(*session_columns, *options.funnel.columns, "conversion")


def stream_event_pageviews(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Join streamed funnel events to the preceding pageview, for live reports by landing page and screen."""
    return _run_backfill(sessions.EventPageviews, spark, input_dir, options)


def stream_funnel_hourly(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Incrementally update hourly counts for each step of every configured funnel from the event stream."""
    return _run_backfill(events.FunnelHourly, spark, input_dir, options)


def stream_funnel_progress(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Incrementally update each user's funnel progress from the event stream."""
    return _run_backfill(events.FunnelProgress, spark, input_dir, options)


def stream_abandonment(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Raise an alert when a sign-up isn't completed within a day, and retract it if the completion arrives late."""
    return _run_backfill(events.AbandonmentAlerts, spark, input_dir, options)


def stream_active_users(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count active users per source over a 30-minute window that slides every 10 minutes."""
    return _run_backfill(events.ActiveUsers, spark, input_dir, options)


def stream_identity_map(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Upsert streamed identify calls into a table that maps each old id to its current target."""
    return _run_backfill(IdentityMap, spark, input_dir, options)


def _run_backfill(
    kind: type[Consumer], spark: SparkSession, input_dir: str, options: Options
) -> DataFrame:
    return backfill(
        kind(
            Exports(spark, input_dir),
            options.warehouse(spark),
            options.funnel,
            options.rules,
        )
    )
