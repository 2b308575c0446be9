"""Enrich the tracker's native sessions so they can be used in place of generated sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.config import DEFAULT_RULES, SessionRules
from clickloom.functions.time import time_bucket
from clickloom.operators.ordered import SLICE_WIDTH, Ordering, with_row_number
from clickloom.operators.relational import deduplicate_by_key
from clickloom.operators.sessionize import TIMELINE_KEY, look_forward

# Composite key: a row belongs to a native session only if both ids match.
NATIVE_SESSION_KEY = ["user_id", "session_id"]

# Sessions with a null start time are ordered by id only, and sliced by roughly this many leading digits of the id.
_ID_SLICE_DIGITS = 3


def complete_native_sessions(
    sessions: DataFrame, pageviews: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated sessions with their timeline key, start time, and derived end, look-forward time and index.

    Sessions with no pageview from the same user are dropped.
    """
    starts = deduplicate_by_key(
        sessions.select(*NATIVE_SESSION_KEY, "session_source", "session_start_time"),
        *NATIVE_SESSION_KEY,
    )
    ends = pageviews.groupBy(*NATIVE_SESSION_KEY).agg(
        F.max("pageview_time").alias("session_end_time")
    )
    numbered = with_row_number(
        starts.join(ends, NATIVE_SESSION_KEY),
        _order_by_start_and_id(sessions),
        "session_index",
    )
    return numbered.withColumn("session_look_forward", look_forward(rules))


def _order_by_start_and_id(sessions: DataFrame) -> Ordering:
    """Order by start time, then id. Sessions with a null start sort last and are sliced by id to avoid skew."""
    start = F.col("session_start_time")
    session_id = F.col("session_id")
    if dict(sessions.dtypes)["session_id"] == "string":
        id_slice = F.left(session_id, F.lit(_ID_SLICE_DIGITS))
    else:
        magnitude = F.log1p(F.abs(session_id.cast("double")))
        id_slice = F.floor(F.signum(session_id) * magnitude * 10**_ID_SLICE_DIGITS)
    slice_key = F.struct(
        start.isNull().alias("untimed"),
        time_bucket(start, SLICE_WIDTH),
        F.when(start.isNull(), id_slice),
    )
    return Ordering(TIMELINE_KEY, [start, session_id], slice_key)
