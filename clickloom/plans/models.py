"""Lazy DataFrame plans for the events fact, sessions fact and users dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.config import DEFAULT_RULES, SIGNUP_FUNNEL, Funnel, SessionRules
from clickloom.functions.labels import (
    funnel_position,
    is_conversion,
    is_funnel_event,
    is_identified,
    position_counts,
)
from clickloom.operators.attribution import aggregate_in_sessions, attribute_events
from clickloom.operators.native import NATIVE_SESSION_KEY, complete_native_sessions
from clickloom.operators.relational import deduplicate_by_key
from clickloom.operators.sessionize import (
    generate_sessions,
    restore_session_ids,
    shorten_session_ids,
)
from clickloom.sources.schemas import (
    ENTRY_COLUMNS,
    LOCATION_COLUMNS,
    SCREEN_COLUMNS,
    UTM_COLUMNS,
)

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "session_id",
    "event_name",
    "event_time",
    "event_source",
)
SESSIONLESS_EVENT_COLUMNS = tuple(
    name for name in EVENT_COLUMNS if name != "session_id"
)
SESSION_COLUMNS = (
    "session_id",
    "user_id",
    "session_index",
    "session_start_time",
    "session_end_time",
    "session_look_forward",
)
SESSION_ATTRIBUTES = (*LOCATION_COLUMNS, *ENTRY_COLUMNS, *UTM_COLUMNS)
PAGEVIEW_PROPERTIES = (
    "device_type",
    *SESSION_ATTRIBUTES,
    "carrier",
    "app_name",
    *SCREEN_COLUMNS,
)
USER_COLUMNS = (
    "user_id",
    "first_session_time",
    "last_updated",
    "identity",
    "email",
    "bets_id",
    "bets_approved",
    "signup_type",
)


def build_native_pageviews(pageviews: DataFrame) -> DataFrame:
    """Deduplicate pageviews, keeping the tracker's native session IDs."""
    base_columns = (
        "pageview_id",
        "user_id",
        "session_id",
        "pageview_time",
        "pageview_source",
    )
    return deduplicate_by_key(
        pageviews.select(*base_columns, *PAGEVIEW_PROPERTIES), "pageview_id"
    )


def label_events(events: DataFrame, funnel: Funnel = SIGNUP_FUNNEL) -> DataFrame:
    """Add ``funnel_position`` and ``is_conversion_event``."""
    return events.withColumns(
        {
            "funnel_position": funnel_position("event_name", funnel),
            "is_conversion_event": is_conversion("event_name", funnel),
        }
    )


def build_native_events_fact(
    events: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Deduplicate and label events, keeping their existing ``session_id``."""
    return label_events(
        deduplicate_by_key(events.select(*EVENT_COLUMNS), "event_id"), funnel
    )


def build_events_fact(
    events: DataFrame,
    sessions: DataFrame,
    funnel: Funnel = SIGNUP_FUNNEL,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Attribute events to generated sessions, then deduplicate and label them.

    Deduplication runs after the join so that it shares a shuffle with the repartitioning for the table write.
    """
    attributed_events = attribute_events(events, shorten_session_ids(sessions), rules)
    return restore_session_ids(build_native_events_fact(attributed_events, funnel))


def with_funnel_sources_only(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Set ``event_source`` to null for non-funnel events, for compatibility with consumers of the legacy warehouse."""
    return events.withColumn(
        "event_source",
        F.when(is_funnel_event("event_name", funnel), F.col("event_source")),
    )


def aggregate_funnel_by_session(
    labelled_events: DataFrame,
    funnel: Funnel = SIGNUP_FUNNEL,
    key: Sequence[str] = ("session_id",),
) -> DataFrame:
    """Compute event counts per funnel position (including 0) and ``conversion_cnt`` for each session with events."""
    return labelled_events.groupBy(*key).agg(
        *position_counts([0, *funnel.positions], funnel.prefix),
        F.count_if("is_conversion_event").alias("conversion_cnt"),
    )


def sessions_fact(
    sessions: DataFrame,
    labelled_events: DataFrame,
    funnel: Funnel = SIGNUP_FUNNEL,
    attributes: Sequence[str] = SESSION_ATTRIBUTES,
    key: Sequence[str] = ("session_id",),
) -> DataFrame:
    """Return sessions with their attributes and funnel counts. Counts are null for sessions without events.

    Args:
        key: The join key between events and sessions.
    """
    return sessions.join(
        aggregate_funnel_by_session(labelled_events, funnel, key), list(key), "left"
    ).select(
        *SESSION_COLUMNS,
        funnel.column(0),
        *funnel.columns,
        "conversion_cnt",
        F.when(F.col("conversion_cnt") > 0, 1).otherwise(0).alias("conversion"),
        *attributes,
    )


def build_native_sessions_fact(
    native_sessions: DataFrame,
    pageviews: DataFrame,
    labelled_events: DataFrame,
    funnel: Funnel = SIGNUP_FUNNEL,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply :func:`sessions_fact` to native sessions. Wide attributes are joined last to shuffle them once."""
    sessions = complete_native_sessions(native_sessions, pageviews, rules)
    sessions_with_counts = sessions_fact(
        sessions, labelled_events, funnel, attributes=(), key=NATIVE_SESSION_KEY
    )
    attributes = deduplicate_by_key(
        native_sessions.select("session_id", *SESSION_ATTRIBUTES), "session_id"
    )
    return sessions_with_counts.join(attributes, "session_id")


def aggregate_funnel_by_user(
    sessions_with_counts: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Sum step counts and converting sessions (as ``registration_cnt``) for each user with sessions."""
    return sessions_with_counts.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in funnel.columns),
        F.sum("conversion").alias("registration_cnt"),
    )


def filter_identified_users(users: DataFrame) -> DataFrame:
    """Return the users who have an account."""
    return users.where(is_identified("identity"))


def build_users_dim(
    users: DataFrame, sessions_with_counts: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Return identified users with their funnel totals. Totals are null for users without sessions."""
    identified_users = filter_identified_users(users).select(*USER_COLUMNS)
    return identified_users.join(
        aggregate_funnel_by_user(sessions_with_counts, funnel), "user_id", "left"
    )


def build_funnel_sessions(
    events: DataFrame,
    pageviews: DataFrame,
    funnel: Funnel = SIGNUP_FUNNEL,
    rules: SessionRules = DEFAULT_RULES,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Generate sessions with non-null step counts, a ``conversion`` flag and the first ``conversion_time``.

    This is a lightweight version of the sessions fact used as the input to reports. Non-funnel events aren't counted,
    so they are filtered out at the scan.
    """
    funnel_events = (
        events.where(is_funnel_event("event_name", funnel))
        .select(*SESSIONLESS_EVENT_COLUMNS)
        .distinct()
    )
    aggregates = [
        *position_counts(funnel.positions, funnel.prefix),
        F.min(F.when(F.col("is_conversion_event"), F.col("event_time"))).alias(
            "conversion_time"
        ),
    ]
    sessions = generate_sessions(pageviews, rules, attributes)
    sessions_with_counts = aggregate_in_sessions(
        sessions, label_events(funnel_events, funnel), aggregates, rules
    )
    return sessions_with_counts.withColumn(
        "conversion", F.isnotnull("conversion_time").cast("int")
    )
