"""Build examples for conversion and return propensity models. All features are point-in-time correct."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.config import DEFAULT_RULES, SIGNUP_FUNNEL, Funnel, SessionRules
from clickloom.functions.labels import is_conversion, is_funnel_event
from clickloom.functions.time import DAY, calendar_date, seconds_between, timestamp
from clickloom.functions.urls import campaign_tag, marketing_channel
from clickloom.operators.relational import filter_not_null, join_lookup
from clickloom.plans.models import build_funnel_sessions

SESSION_FEATURES = (
    "channel",
    "campaign_source",
    "session_source",
    "device_type",
    "funnel_history",
    "log_visit_number",
)
USER_FEATURES = (
    "log_idle_days",
    "log_recent_days",
    "log_active_days",
    "log_events_per_day",
    "has_converted",
)
# Laplace's rule of succession for a user who was active on one day and has been inactive since.
RECENCY_RULE = "2 / (2 + exp(log_idle_days))"

_RECENCY_HALF_LIFE_DAYS = 14


def build_session_examples(
    events: DataFrame,
    pageviews: DataFrame,
    funnel: Funnel = SIGNUP_FUNNEL,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Build each session's features as of its first pageview. The ``outcome`` label is whether it converted."""
    sessions = build_funnel_sessions(
        events, pageviews, funnel, rules, ["utm_medium", "utm_source", "device_type"]
    )
    milestones = (
        filter_not_null(events, "user_id")
        .where(is_funnel_event("event_name", funnel))
        .groupBy("user_id")
        .agg(
            F.min("event_time").alias("entered_at"),
            F.min(
                F.when(is_conversion("event_name", funnel), F.col("event_time"))
            ).alias("converted_at"),
        )
    )
    funnel_history = """CASE WHEN converted_at < session_start_time THEN 'converted'
                             WHEN entered_at < session_start_time THEN 'entered'
                             ELSE 'none' END"""
    return join_lookup(sessions, milestones, ["user_id"], "left").select(
        "session_id",
        "session_start_time",
        "session_end_time",
        F.expr("conversion = 1 AS outcome"),
        marketing_channel("utm_medium").alias("channel"),
        campaign_tag("utm_source").alias("campaign_source"),
        "session_source",
        "device_type",
        F.expr(funnel_history).alias("funnel_history"),
        F.log("session_index").alias("log_visit_number"),
    )


def aggregate_daily_activity(
    events: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Return one row per user and active day, with the last event time, event count and a conversion flag."""
    return (
        filter_not_null(events, "user_id", "event_time")
        .groupBy("user_id", calendar_date("event_time").alias("day"))
        .agg(
            F.max("event_time").alias("last_time"),
            F.count_distinct("event_id").alias("events"),
            (F.count_if(is_conversion("event_name", funnel)) > 0).alias("converted"),
        )
    )


def compute_training_horizon(
    activity: DataFrame, cutoff: datetime, max_horizon: timedelta
) -> timedelta:
    """Return the length of the training label window that ends at ``cutoff``, capped at ``max_horizon``.

    At least half of the users must have been seen before the window starts.
    """
    first_seen = (
        activity.where(F.col("last_time") < timestamp(cutoff))
        .groupBy("user_id")
        .agg(F.min("day").alias("day"))
    )
    median_tenure_days = first_seen.agg(
        F.median(F.datediff(F.lit(cutoff.date()), "day") - 1)
    ).first()[0]
    return min(max_horizon, int(median_tenure_days or 0) * DAY)


def build_user_examples(
    activity: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build features for each user seen before ``cutoff``. ``outcome`` is whether they return within ``horizon``.

    ``activity`` has daily granularity, so the cutoff must be at midnight and the horizon a whole number of days.
    """
    if cutoff.time() != datetime.min.time() or horizon % DAY:
        raise ValueError(
            "the cutoff must be a midnight and the horizon a number of days"
        )
    last_time = F.col("last_time")
    days_ago = seconds_between(last_time, timestamp(cutoff)) / DAY.total_seconds()

    def when_before_cutoff(value: Column) -> Column:
        return F.when(last_time < timestamp(cutoff), value)

    by_user = activity.where(last_time < timestamp(cutoff + horizon)).groupBy("user_id")
    examples = by_user.agg(
        F.max(last_time >= timestamp(cutoff)).alias("outcome"),
        F.log1p(F.min(when_before_cutoff(days_ago))).alias("log_idle_days"),
        F.log1p(
            F.sum(when_before_cutoff(F.pow(0.5, days_ago / _RECENCY_HALF_LIFE_DAYS)))
        ).alias("log_recent_days"),
        F.log(F.count(when_before_cutoff(last_time))).alias("log_active_days"),
        F.log(F.avg(when_before_cutoff(F.col("events")))).alias("log_events_per_day"),
        F.max(when_before_cutoff(F.col("converted"))).alias("has_converted"),
    )
    return filter_not_null(examples, "log_idle_days")
