"""Column expressions that label rows using session rules and funnel definitions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.config import UNKNOWN_SOURCE, Funnel, SessionRules
from clickloom.functions.columns import ColumnLike, as_column
from clickloom.functions.time import interval

# Events that the tracker records automatically, without a user action.
AUTOMATIC_EVENTS = ("pageviews", "sessions")


def source_or_unknown(source: ColumnLike) -> Column:
    """Replace a null source with ``UNKNOWN_SOURCE``."""
    return F.coalesce(as_column(source), F.lit(UNKNOWN_SOURCE))


def session_timeout(source: ColumnLike, rules: SessionRules) -> Column:
    """Return the maximum inactivity gap allowed within a session on this source, as an interval."""
    return F.when(
        as_column(source) == rules.web_source, interval(rules.web_gap)
    ).otherwise(interval(rules.other_gap))


def funnel_position(event_name: ColumnLike, funnel: Funnel) -> Column:
    """Return the event's funnel position, or 0 if it is not in the funnel."""
    name = as_column(event_name)
    return F.coalesce(
        *(F.when(name == step.event_name, step.position) for step in funnel.steps),
        F.lit(0),
    )


def is_funnel_event(event_name: ColumnLike, funnel: Funnel) -> Column:
    """Return whether the event is in the funnel, in a form that supports Parquet predicate pushdown."""
    return as_column(event_name).isin(funnel.event_names)


def is_conversion(event_name: ColumnLike, funnel: Funnel) -> Column:
    """Return whether the event is a funnel conversion, or null if its name is null."""
    name = as_column(event_name)
    return (
        name.isin(funnel.conversion_names)
        if funnel.conversion_names
        else F.when(name.isNotNull(), False)
    )


def is_action(event_name: ColumnLike) -> Column:
    """Return whether the event is a user action, or null if its name is null."""
    return ~as_column(event_name).isin(*AUTOMATIC_EVENTS)


def is_identified(identity: ColumnLike) -> Column:
    """Return whether a user has an account. The tracker writes null or the string ``null`` for anonymous users."""
    return as_column(identity) != "null"


def position_counts(positions: Iterable[int], prefix: str) -> list[Column]:
    """Build aggregates that pivot ``funnel_position`` into one count per position, with 0 for absent positions."""
    position = F.col("funnel_position")
    return [
        F.count_if(position == value).alias(f"{prefix}{value}") for value in positions
    ]
