"""Jobs that compute exact and sketch-based traffic metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.analytics import approximate, traffic
from clickloom.jobs.inputs import build_sessions_with_counts
from clickloom.jobs.options import DEFAULTS, Options
from clickloom.operators.relational import stack
from clickloom.operators.sessionize import generate_sessions
from clickloom.sources import Exports


def daily_traffic(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Aggregate daily sessions, users, pageviews, bounces, duration and converting sessions per source."""
    return traffic.daily_traffic(build_sessions_with_counts(spark, input_dir, options))


def rolling_active_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for every date."""
    return traffic.count_rolling_active_users(Exports(spark, input_dir).events())


def weekly_retention(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute weekly cohort retention, split by whether users converted in their first week."""
    return traffic.compute_weekly_retention(
        Exports(spark, input_dir).events(), options.funnel
    )


def concurrent_sessions(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find the peak number of concurrent sessions per hour."""
    return traffic.count_concurrent_sessions(
        generate_sessions(Exports(spark, input_dir).pageviews(), options.rules)
    )


def approx_active_users(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Store daily user sketches and estimate daily, weekly and monthly active users from the sketches alone."""
    sketches = approximate.build_daily_user_sketches(Exports(spark, input_dir).events())
    return approximate.estimate_active_users(
        options.warehouse(spark).store("daily_user_sketches", sketches)
    )


def approx_session_quantiles(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate percentiles of session duration and depth for each source."""
    return approximate.estimate_session_quantiles(
        generate_sessions(Exports(spark, input_dir).pageviews(), options.rules)
    )


def approx_heavy_hitters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most frequent landing pages, referrers and IP addresses, with approximate pageview counts."""
    return approximate.find_heavy_hitters(
        Exports(spark, input_dir).pageviews(), ["landing_page", "referrer", "ip"]
    )


def approx_audience_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many users each pair of campaign sources shares."""
    return approximate.estimate_audience_overlaps(
        Exports(spark, input_dir).native_sessions()
    )


def user_sample(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Store all events and pageviews for a deterministic 10% sample of users, and count them per user."""
    exports = Exports(spark, input_dir)
    warehouse = options.warehouse(spark)
    events = warehouse.store(
        "sampled_events", approximate.sample_by_user(exports.events()).distinct()
    )
    pageviews = warehouse.store(
        "sampled_pageviews", approximate.sample_by_user(exports.pageviews()).distinct()
    )
    counts = F.count("event_id").alias("event_count"), F.count("pageview_id").alias(
        "pageview_count"
    )
    return stack([events, pageviews]).groupBy("user_id").agg(*counts)
