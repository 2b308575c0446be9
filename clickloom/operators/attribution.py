"""Attribute events to sessions or pageviews.

A range join on user alone compares each of an account's events with each of its sessions. These joins add a time
bucket to the join key, and only a few sessions overlap each bucket. The cost is then linear in the number of events,
and the events of a shared account are spread over one join key per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.config import DEFAULT_RULES, SessionRules
from clickloom.functions.labels import session_timeout
from clickloom.functions.time import micros_between, bucket_start, time_bucket
from clickloom.operators.ordered import SLICE_WIDTH
from clickloom.operators.relational import filter_not_null, join_lookup, stack
from clickloom.operators.sessionize import TIMELINE_KEY, get_time_cell

_SESSION_COLUMNS = ["session_id", "session_start_time", "session_end_time"]


def attribute_events(
    events: DataFrame, sessions: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Set each event's ``session_id`` to the generated session of the same user and source that contains its time.

    Session bounds are inclusive. Also adds ``session_start_time`` and ``session_end_time``. All three columns are null
    for events outside any session.
    """
    events = events.drop("session_id")
    joined = _join_in_cells(events, sessions, rules, "left")
    return joined.select(
        "event.*", *(f"session.{name}" for name in _SESSION_COLUMNS)
    ).drop("_cell")


def aggregate_in_sessions(
    sessions: DataFrame,
    events: DataFrame,
    aggregates: Sequence[Column],
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``aggregates`` computed over the events of each generated session. The sessions are scanned once."""
    # Pass numeric and timestamp columns through an aggregate instead of grouping by them, so Spark can prune them.
    group_keys = [
        name
        for name, sql_type in sessions.dtypes
        if name in TIMELINE_KEY or sql_type == "string"
    ]
    passthrough_aggs = [
        F.max(f"session.{name}").alias(name)
        for name in sessions.columns
        if name not in group_keys
    ]
    joined = _join_in_cells(events, sessions, rules, "right")
    return joined.groupBy(*(f"session.{name}" for name in group_keys)).agg(
        *passthrough_aggs, *aggregates
    )


def attach_latest_session(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Set each event's ``session_id`` to its user's most recently started session, across all sources.

    This is an as-of join with unlimited lookback. A session starting exactly at the event time matches, and ties on
    start time go to the smallest first pageview id. Also adds ``session_start_time`` and ``session_end_time``.

    Sessions are forward-filled to the start of each time bucket in which the user has events, not to every event.
    Each window partition thus holds only a user's sessions and buckets, both bounded by the time range.
    """
    events = events.drop("session_id")
    bucket = time_bucket("event_time", SLICE_WIDTH)
    active_buckets = filter_not_null(events, "user_id", "event_time").select(
        "user_id", bucket_start(bucket, SLICE_WIDTH).alias("_from")
    )
    session_starts = sessions.select(
        "user_id",
        "first_pageview_id",
        F.col("session_start_time").alias("_from"),
        F.struct(*_SESSION_COLUMNS).alias("_session"),
    )
    window = Window.partitionBy("user_id").orderBy(
        "_from", F.desc_nulls_first("first_pageview_id")
    )
    intervals = stack([session_starts, active_buckets.distinct()]).select(
        "user_id",
        time_bucket("_from", SLICE_WIDTH).alias("_slot"),
        "_from",
        F.lead("_from").over(window).alias("_until"),
        F.last("_session", ignorenulls=True)
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_session"),
    )
    in_interval = F.expr(
        "event_time >= _from AND (event_time < _until OR _until IS NULL)"
    )
    joined = join_lookup(
        events.withColumn("_slot", _salt_null_slot(bucket)),
        intervals,
        ["user_id", "_slot"],
        "left",
        in_interval,
    )
    return joined.select(*events.columns, "_session.*")


def attach_preceding_pageview(
    events: DataFrame,
    pageviews: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the latest preceding pageview of the same user and source within the session timeout.

    Adds ``pageview_id``, ``pageview_time``, the ``attributes`` and ``delay_micros``. Unmatched events are dropped.
    Ties on pageview time go to the largest id.

    The matching pageview is in the event's time cell or the previous one, so each pageview is replicated to two cells
    and forward-filled to the events within each.
    """
    keys = ["user_id", "event_source", "_cell"]
    cell = get_time_cell("event_time", rules, "event_source")
    keyed_events = filter_not_null(
        events, "user_id", "event_source", "event_time"
    ).withColumn("_cell", cell)
    replicated_pageviews = (
        filter_not_null(pageviews, "user_id", "pageview_source", "pageview_time")
        .select(
            "user_id",
            F.col("pageview_source").alias("event_source"),
            F.col("pageview_time").alias("event_time"),
            F.struct("pageview_id", "pageview_time", *attributes).alias("_pageview"),
        )
        .withColumn("_cell", F.explode(F.array(cell, cell + 1)))
    )
    candidates = join_lookup(
        replicated_pageviews, keyed_events.select(*keys).distinct(), keys, "left_semi"
    ).distinct()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("event_time", F.asc_nulls_last("_pageview.pageview_id"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        stack([keyed_events, candidates])
        .withColumn(
            "_match", F.last("_pageview", ignorenulls=True).over(running_window)
        )
        .where("_pageview IS NULL")
        .select(*events.columns, "_match.*")
        .where(
            F.col("event_time")
            <= F.col("pageview_time") + session_timeout("event_source", rules)
        )
        .withColumn("delay_micros", micros_between("pageview_time", "event_time"))
    )


def _join_in_cells(
    events: DataFrame, sessions: DataFrame, rules: SessionRules, how: str
) -> DataFrame:
    """Join each ``event`` to the ``session`` that contains it. At most two sessions per timeline overlap a cell."""
    end_column = (
        "session_look_forward"
        if rules.attribute_to_look_forward
        else "session_end_time"
    )
    session_cells = F.sequence(
        get_time_cell("session_start_time", rules), get_time_cell(end_column, rules)
    )
    sessions = sessions.withColumn("_cell", F.explode(session_cells)).alias("session")
    events = events.withColumn(
        "_cell", _salt_null_slot(get_time_cell("event_time", rules, "event_source"))
    ).alias("event")
    join_conditions = [
        F.col("event.user_id") == F.col("session.user_id"),
        F.col("event._cell") == F.col("session._cell"),
        F.col("event_source") == F.col("session_source"),
        F.col("event_time").between(F.col("session_start_time"), F.col(end_column)),
    ]
    return events.join(sessions, join_conditions, how)


def _salt_null_slot(bucket: Column) -> Column:
    """Salt null time buckets to avoid skew. This is safe because events without a timestamp never match."""
    return F.coalesce(bucket, F.xxhash64("event_id"))
