"""Approximate aggregations using mergeable sketches, and deterministic user sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.time import calendar_date, micros_between, week_start
from clickloom.functions.urls import normalize_tag
from clickloom.operators.relational import filter_not_null

# Sketches have 2**14 entries, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The count error is at most 3.5 / MAX_ITEMS_TRACKED of the total count.
MAX_ITEMS_TRACKED = 10_000

# Number of intermediate groups in the two-stage sketch merge, so that no single task has to merge every sketch.
_MERGE_GROUPS = 256
_TILES_PER_SIDE = 8


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active users per ``day``."""
    by_day = filter_not_null(events, "user_id", "event_time").groupBy(
        calendar_date("event_time").alias("day")
    )
    return by_day.agg(F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"))


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users by merging the daily sketches."""
    period_starts = daily_sketches.withColumns(
        {"week": week_start("day"), "month": F.trunc("day", "month")}
    )
    periods = period_starts.unpivot(
        "users", ["day", "week", "month"], "grain", "period_start"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return periods.groupBy("grain", "period_start").agg(estimate.alias("user_estimate"))


def estimate_session_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of session duration and pageview count per source."""
    fractions = [percentile / 100 for percentile in percentiles]
    measures = {
        "duration_micros": micros_between("session_start_time", "session_end_time"),
        "pageviews": F.col("pageview_count"),
    }
    source_stats = sessions.groupBy(F.col("session_source").alias("library")).agg(
        F.count("*").alias("session_count"),
        *(
            F.percentile_approx(value, fractions, QUANTILE_ACCURACY).alias(name)
            for name, value in measures.items()
        ),
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percentile", "estimate")
    return (
        source_stats.unpivot(
            ["library", "session_count"], list(measures), "measure", "estimates"
        )
        .select("*", exploded_estimates)
        .select("library", "measure", "percentile", "session_count", "estimate")
    )


def find_heavy_hitters(
    pageviews: DataFrame, attributes: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find each attribute's values whose estimated count is at least ``min_share`` of its non-null pageviews.

    The default threshold returns every value with a share of at least 0.5% and none with a share below 0.4%.
    """
    top_k = math.ceil(2 / min_share)
    values = (
        pageviews.select("pageview_id", *attributes)
        .distinct()
        .unpivot([], list(attributes), "attribute", "value")
    )
    return (
        filter_not_null(values, "value")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("attribute", "merge_group")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(value, {MAX_ITEMS_TRACKED}) AS sketch"),
        )
        .groupBy("attribute")
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_ITEMS_TRACKED}) AS sketch"),
        )
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, count_estimate)",
        )
        .where(F.col("count_estimate") >= F.col("total") * min_share)
        .select("attribute", "value", "count_estimate")
    )


def estimate_audience_overlaps(native_sessions: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of campaign sources.

    Each audience is aggregated into one theta sketch, which avoids a user-level self-join. The output still has one
    row per pair of sources, so the pair matrix is partitioned into tiles that are computed in parallel.
    """
    audiences = (
        filter_not_null(native_sessions, "user_id", "utm_source")
        .select("user_id", normalize_tag("utm_source").alias("source"))
        .where("source != ''")
        .groupBy("source")
        .agg(F.theta_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"))
        .selectExpr(
            "*",
            f"pmod(hash(source), {_TILES_PER_SIDE}) AS own_band",
            f"explode(sequence(0, {_TILES_PER_SIDE - 1})) AS other_band",
        )
    )
    left = audiences.toDF("source_a", "users_a", "tile_row", "tile_column")
    right = audiences.toDF("source_b", "users_b", "tile_column", "tile_row")
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", HLL_LG_CONFIG_K)
    )
    overlap_size = F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b"))
    return (
        left.join(right, ["tile_row", "tile_column"])
        .where("source_a < source_b")
        .select(
            "source_a",
            "source_b",
            union_size.alias("union_estimate"),
            F.least(overlap_size, union_size).alias("overlap_estimate"),
        )
    )


def sample_by_user(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample users and keep all their rows. Hashing only the id and seed keeps the sample consistent across tables."""
    normalized_hash = F.xxhash64(F.lit(seed), "user_id") / 2.0**64 + 0.5
    return filter_not_null(df, "user_id").where(normalized_hash < fraction)
