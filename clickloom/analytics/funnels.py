"""Funnel analysis for sessions and users: progression, drop-off and time to convert."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.config import SIGNUP_FUNNEL, Funnel
from clickloom.functions.labels import is_funnel_event
from clickloom.functions.time import DAY, interval, micros_between, week_start
from clickloom.operators.ordered import (
    MergeableAggregate,
    Ordering,
    with_running_aggregates,
)
from clickloom.operators.quantiles import compute_exact_percentiles
from clickloom.operators.relational import filter_not_null, join_lookup
from clickloom.plans.models import filter_identified_users, label_events
from clickloom.storage import materialize

CONVERSION_WINDOW = 7 * DAY


def filter_funnel_events(
    events: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Return the labelled funnel events with a non-null ``user_id``."""
    return label_events(
        filter_not_null(events, "user_id").where(is_funnel_event("event_name", funnel)),
        funnel,
    )


def compute_drop_off(
    sessions_with_counts: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """For each step, count the sessions that contain it, that reach at least its depth, and that stop there.

    A session's depth is its highest step, regardless of event order.
    """
    step_flags = [
        (position, F.col(funnel.column(position)) > 0) for position in funnel.positions
    ]
    depth = F.coalesce(
        *(F.when(has_step, position) for position, has_step in reversed(step_flags)),
        F.lit(0),
    )
    counts = {"reached_0": F.count("*")}
    for position, has_step in step_flags:
        counts[f"with_{position}"] = F.count_if(has_step)
        counts[f"reached_{position}"] = F.count_if(depth >= position)
        counts[f"stopped_{position}"] = F.count_if(depth == position)
    counts_by_user = sessions_with_counts.groupBy("user_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )

    def build_step_metrics(previous: int, position: int) -> Column:
        def sum_metric(metric: str) -> Column:
            return F.coalesce(F.sum(f"{metric}_{position}"), F.lit(0))

        return F.struct(
            F.lit(position).alias("step"),
            sum_metric("with").alias("sessions_with_step"),
            sum_metric("reached").alias("sessions_reached"),
            sum_metric("stopped").alias("sessions_stopped"),
            F.count_if(F.col(f"reached_{position}") > 0).alias("users_reached"),
            F.try_divide(sum_metric("reached"), F.sum(f"reached_{previous}")).alias(
                "continue_rate"
            ),
        )

    step_metrics = [
        build_step_metrics(previous, position)
        for previous, position in pairwise([0, *funnel.positions])
    ]
    return counts_by_user.agg(F.array(*step_metrics).alias("steps")).select(
        F.inline("steps")
    )


def build_step_sequences(
    events: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Build a step sequence for each funnel entry, linking each step to the earliest later event of the next step.

    Returns ``user_id`` and one ``time_<position>`` per position, null from the first unreached step onward. Each event
    has at most one successor, which avoids a many-to-many self-join of a user's events.
    """
    position = F.col("funnel_position")
    transitions = list(pairwise(funnel.positions))
    steps = (
        filter_not_null(filter_funnel_events(events, funnel), "event_time")
        .select("user_id", position, "event_time")
        .distinct()
    )
    if transitions:
        # On timestamp ties the later step sorts first, so it doesn't count as following the earlier one.
        ordering = Ordering.in_time(["user_id"], "event_time", -position)
        next_times = {
            f"time_{to_step}": MergeableAggregate(
                F.min, F.when(position == to_step, F.col("event_time"))
            )
            for _, to_step in transitions
        }
        steps = with_running_aggregates(
            materialize(steps, "funnel-steps"), ordering, next_times, reverse=True
        )
        steps = materialize(steps, "next-steps")

    def get_step_events(step: int, *columns: str) -> DataFrame:
        return steps.where(position == step).select(
            "user_id", F.col("event_time").alias(f"time_{step}"), *columns
        )

    sequences = get_step_events(funnel.positions[0])
    for from_step, to_step in transitions:
        sequences = join_lookup(
            sequences,
            get_step_events(from_step, f"time_{to_step}"),
            ["user_id", f"time_{from_step}"],
            "left",
        )
    return sequences


def build_funnel_attempts(
    events: DataFrame,
    funnel: Funnel = SIGNUP_FUNNEL,
    conversion_window: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Return each funnel entry's ``user_id`` and the ``times`` of steps reached in order within the window."""
    times = [F.col(f"time_{position}") for position in funnel.positions]
    times_in_window = F.filter(
        F.array(*times), lambda time: time <= times[0] + interval(conversion_window)
    )
    return build_step_sequences(events, funnel).select(
        "user_id", times_in_window.alias("times")
    )


def compute_ordered_progress(
    events: DataFrame,
    funnel: Funnel = SIGNUP_FUNNEL,
    conversion_window: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Return each user's deepest ordered attempt within the conversion window, breaking ties by earliest entry."""
    return (
        build_funnel_attempts(events, funnel, conversion_window)
        .groupBy("user_id")
        .agg(F.expr("min_by(times, struct(-size(times), times[0])) AS times"))
        .selectExpr(
            "user_id",
            "size(times) AS depth",
            "times[0] AS entry_time",
            "array_max(times) AS reached_time",
        )
    )


def compute_weekly_trend(
    events: DataFrame,
    funnel: Funnel = SIGNUP_FUNNEL,
    conversion_window: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Count the users in each weekly entry cohort who reach each step in order within the conversion window.

    A user is counted in every week in which they enter. ``reach_rate`` is the share of the cohort reaching the step.
    """
    depths = (
        build_funnel_attempts(events, funnel, conversion_window)
        .groupBy("user_id", week_start(F.col("times")[0]).alias("entry_week"))
        .agg(F.max(F.size("times")).alias("depth"))
    )
    step_metrics = [
        F.struct(
            F.lit(position).alias("step"),
            F.count_if(F.col("depth") >= depth).alias("user_count"),
        )
        for depth, position in enumerate(funnel.positions, start=1)
    ]
    return (
        depths.groupBy("entry_week")
        .agg(F.count("*").alias("entrants"), F.array(*step_metrics).alias("steps"))
        .select("*", F.inline("steps"))
        .selectExpr(
            "entry_week", "step", "user_count", "user_count / entrants AS reach_rate"
        )
    )


def compute_conversion_by_property(
    labelled_events: DataFrame, properties: Sequence[str]
) -> DataFrame:
    """Compute the user count and subsequent conversion rate for each property value of each non-conversion event."""
    if not properties:
        raise ValueError("the funnel's events have no properties")
    valid_events = filter_not_null(labelled_events, "user_id", "event_time")
    converters = (
        valid_events.where("is_conversion_event")
        .groupBy("user_id")
        .agg(F.max("event_time").alias("converted_at"))
    )
    values = (
        valid_events.where("NOT is_conversion_event")
        .withColumns({name: F.col(name).cast("string") for name in properties})
        .unpivot(
            ["event_name", "user_id", "event_time"],
            list(properties),
            "property",
            "value",
        )
    )
    variant_keys = ["event_name", "property", "value"]
    first_exposures = (
        filter_not_null(values, "value")
        .groupBy(*variant_keys, "user_id")
        .agg(F.min("event_time").alias("met_at"))
    )
    return (
        join_lookup(first_exposures, converters, ["user_id"], "left")
        .groupBy(*variant_keys)
        .agg(
            F.count("*").alias("user_count"),
            F.expr("count_if(converted_at > met_at) AS converted_users"),
        )
        .withColumn("conversion_rate", F.col("converted_users") / F.col("user_count"))
    )


def compute_time_between_steps(
    events: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Summarize the time between consecutive steps, using each user's first funnel entry. Percentiles are exact."""
    # An earlier entry never reaches a step later, so the minimum of each time belongs to the first entry.
    reached_at = {position: F.min(f"time_{position}") for position in funnel.positions}
    transitions = [
        F.struct(
            F.lit(to_step).alias("to_step"),
            micros_between(reached_at[from_step], reached_at[to_step]).alias("wait"),
        )
        for from_step, to_step in pairwise(funnel.positions)
    ]
    if not transitions:
        raise ValueError("step times need a funnel with at least two positions")
    user_transitions = (
        build_step_sequences(events, funnel)
        .groupBy("user_id")
        .agg(F.array(*transitions).alias("hops"))
    )
    durations = materialize(
        filter_not_null(user_transitions.select("user_id", F.inline("hops")), "wait"),
        "waits",
    )
    aggregates = {
        "user_count": MergeableAggregate(F.sum, F.lit(1)),
        "all_micros": MergeableAggregate(F.sum, F.col("wait").cast("double")),
        "max_micros": MergeableAggregate(F.max, "wait"),
    }
    return compute_exact_percentiles(
        durations,
        ["to_step"],
        "wait",
        {"median_micros": 50, "p90_micros": 90},
        aggregates,
    ).selectExpr(
        "to_step",
        "user_count",
        "all_micros / user_count AS mean_micros",
        "median_micros",
        "p90_micros",
        "max_micros",
    )


def find_abandoning_users(
    events: DataFrame, users: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Find identified users who reached at least the funnel's start but never converted under any of their ids."""
    position = F.col("funnel_position")
    progress = (
        filter_funnel_events(events, funnel)
        .groupBy("user_id")
        .agg(
            F.max(position).alias("furthest_step"),
            F.count_distinct(
                F.when(position == funnel.start_position, F.col("event_id"))
            ).alias("attempts"),
            F.max("event_time").alias("last_step_time"),
            F.max("is_conversion_event").alias("converted"),
        )
    )
    accounts = (
        filter_identified_users(users)
        .select("user_id", "identity", "email")
        .join(progress, "user_id")
    )
    accounts = materialize(accounts, "account-progress")
    converted_identities = accounts.where("converted").select("identity").distinct()
    entrants = accounts.where(F.col("furthest_step") >= funnel.start_position).drop(
        "converted"
    )
    return join_lookup(entrants, converted_identities, ["identity"], "left_anti")


def count_sessions_to_conversion(sessions_with_counts: DataFrame) -> DataFrame:
    """Count each converted user's sessions, pageviews and sources through their first converting session."""
    sort_key = F.struct("session_start_time", "first_pageview_id")
    # The inactivity timeout bounds a user's sessions per day, so window partitions stay small even for shared accounts.
    first_conversion_key = F.min(F.when(F.col("conversion") == 1, sort_key)).over(
        Window.partitionBy("user_id")
    )
    return (
        sessions_with_counts.withColumn("leads_up", sort_key <= first_conversion_key)
        .where("leads_up")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions_needed"),
            F.sum("pageview_count").alias("pageviews_needed"),
            F.count_distinct("session_source").alias("libraries_used"),
            F.min("session_start_time").alias("first_start"),
            F.min("conversion_time").alias("conversion_time"),
        )
    )
