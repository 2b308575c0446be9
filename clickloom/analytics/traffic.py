"""Traffic metrics: daily totals, active users, cohort retention and session concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.config import SIGNUP_FUNNEL, Funnel
from clickloom.functions.columns import or_zero
from clickloom.functions.labels import is_conversion
from clickloom.functions.time import (
    HOUR,
    MICROSECOND,
    calendar_date,
    interval,
    seconds_between,
    bucket_start,
    time_bucket,
    week_start,
)
from clickloom.operators.ordered import compute_peak_concurrency
from clickloom.operators.relational import filter_not_null, global_aggregate
from clickloom.storage import materialize

ACTIVITY_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}


def daily_traffic(sessions_with_counts: DataFrame) -> DataFrame:
    """Aggregate dashboard metrics per source and date. Each session is attributed entirely to its start date."""
    group_keys = [
        calendar_date("session_start_time").alias("session_date"),
        F.col("session_source").alias("library"),
    ]
    return sessions_with_counts.groupBy(*group_keys).agg(
        F.count("*").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.expr("count_if(session_index = 1) AS first_sessions"),
        F.sum("pageview_count").alias("pageview_count"),
        F.expr("avg(IF(pageview_count = 1, 1, 0)) AS bounce_rate"),
        F.avg(seconds_between("session_start_time", "session_end_time")).alias(
            "mean_seconds"
        ),
        F.sum("conversion").alias("converting_sessions"),
    )


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and new user counts for every date from the first event to the last.

    On any date, only a user's latest active day contributes. Users can therefore be pre-aggregated by active day
    and days until their next activity, and only that small aggregate is exploded over the following dates.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS.values())
    valid_events = filter_not_null(events, "user_id", "event_time")
    active_days = valid_events.select(
        "user_id", calendar_date("event_time").alias("day")
    ).distinct()
    user_window = Window.partitionBy("user_id").orderBy("day")
    daily_activity = (
        active_days.select(
            "day",
            F.lag("day").over(user_window).isNull().alias("is_new"),
            F.least(
                F.datediff(F.lead("day").over(user_window), "day"),
                F.lit(max_window_days),
            ).alias("days_as_latest"),
        )
        .groupBy("day", "is_new", "days_as_latest")
        .agg(F.count("*").alias("users"))
    )
    daily_activity = materialize(daily_activity, "returns")
    counts = (
        daily_activity.selectExpr(
            "*", "explode(sequence(0, days_as_latest - 1)) AS age"
        )
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            *(
                F.expr(f"sum(IF(age < {days}, users, 0)) AS {name}")
                for name, days in ACTIVITY_WINDOW_DAYS.items()
            ),
            F.expr("sum(IF(age = 0 AND is_new, users, 0)) AS new_users"),
        )
    )
    date_spine = daily_activity.selectExpr(
        "explode(sequence(min(day), max(day))) AS activity_date"
    )
    return (
        date_spine.join(counts, "activity_date", "left")
        .select("activity_date", *map(or_zero, [*ACTIVITY_WINDOW_DAYS, "new_users"]))
        .withColumn("stickiness", F.try_divide("daily_users", "monthly_users"))
    )


def compute_weekly_retention(
    events: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Compute weekly cohort retention, segmented by whether users converted in their first week."""
    cohort_keys = ["cohort_week", "converted"]
    active_weeks = (
        filter_not_null(events, "user_id", "event_time")
        .groupBy("user_id", week_start("event_time").alias("week"))
        .agg((F.count_if(is_conversion("event_name", funnel)) > 0).alias("converted"))
    )
    user_window = Window.partitionBy("user_id").orderBy("week")
    activity = (
        active_weeks.withColumns(
            {
                "cohort_week": F.first("week").over(user_window),
                "converted": F.first("converted").over(user_window),
            }
        )
        .groupBy(*cohort_keys, "week")
        .agg(F.count("*").alias("users"))
    )
    activity = materialize(activity, "cohort-activity")
    # The map stays small: a cohort has at most one entry per calendar week.
    cohorts = activity.groupBy(*cohort_keys).agg(
        F.expr("map_from_entries(collect_list(struct(week, users))) AS users")
    )
    return (
        cohorts.withColumn("last_week", global_aggregate(activity, F.max("week")))
        .selectExpr(
            "*",
            "posexplode(sequence(cohort_week, last_week, INTERVAL 7 DAYS)) AS (week_offset, week)",
        )
        .selectExpr(
            *cohort_keys,
            "week_offset",
            "users[cohort_week] AS cohort_users",
            "coalesce(users[week], 0) AS active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def count_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Count started, open and peak concurrent sessions for each hour.

    A session is open from its first pageview (inclusive) to its look-forward time (exclusive).
    """
    open_time = F.col("session_start_time")
    close_time = F.col("session_look_forward")
    hour_start = F.col("hour_start")
    hour_buckets = F.sequence(
        time_bucket(open_time, HOUR),
        time_bucket(close_time - interval(MICROSECOND), HOUR),
    )
    session_hours = sessions.select(
        open_time, close_time, F.explode(hour_buckets).alias("hour")
    )
    session_hours = session_hours.withColumn("hour_start", bucket_start("hour", HOUR))
    counts = session_hours.groupBy("hour_start").agg(
        F.count_if(open_time >= hour_start).alias("started_sessions"),
        F.count("*").alias("open_sessions"),
    )
    # None of these sessions closes before the hour or opens after it, so their peak concurrency falls within it.
    peaks = compute_peak_concurrency(
        session_hours, ["hour_start"], open_time, close_time, "peak_sessions"
    )
    return counts.join(peaks, "hour_start")
