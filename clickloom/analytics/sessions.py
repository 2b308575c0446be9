"""Sessionization analytics: comparisons across rules and loads, and event attribution coverage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.config import DEFAULT_RULES, SIGNUP_FUNNEL, Funnel, SessionRules
from clickloom.functions.labels import is_conversion, source_or_unknown
from clickloom.functions.time import (
    MINUTE,
    interval,
    micros_between,
    seconds_between,
    timestamp,
)
from clickloom.operators.attribution import attach_latest_session, attribute_events
from clickloom.operators.relational import filter_not_null, join_lookup, stack
from clickloom.operators.sessionize import (
    TIMELINE_KEY,
    generate_sessions,
    number_islands,
    build_pageview_spans,
    build_sessions_from_spans,
    with_session_id,
)
from clickloom.plans.models import SESSIONLESS_EVENT_COLUMNS
from clickloom.storage import materialize


def join_sessions_with_look_forward(
    events: DataFrame, sessions: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Attribute events to sessions, including the look-forward window, and flag those after the last pageview."""
    look_forward_rules = replace(rules, attribute_to_look_forward=True)
    attributed = attribute_events(
        events.select(*SESSIONLESS_EVENT_COLUMNS).distinct(),
        sessions,
        look_forward_rules,
    )
    return attributed.withColumn(
        "after_last_pageview", F.col("event_time") > F.col("session_end_time")
    )


def join_latest_session(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """As-of join each event to its user's most recently started session on any source, and add elapsed times."""
    joined = attach_latest_session(
        events.select("event_id", "user_id", "event_time").distinct(), sessions
    )
    micros_after_end = micros_between(
        "session_end_time", F.greatest("session_end_time", "event_time")
    )
    return joined.select(
        "event_id",
        "session_id",
        micros_between("session_start_time", "event_time").alias("micros_since_start"),
        micros_after_end.alias("micros_after_end"),
    )


def compute_attribution_coverage(
    events: DataFrame,
    sessions: DataFrame,
    funnel: Funnel = SIGNUP_FUNNEL,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Count events and conversions by source and by placement relative to the user's sessions on that source."""
    first_starts = sessions.groupBy(
        "user_id", F.col("session_source").alias("event_source")
    ).agg(F.min("session_start_time").alias("first_start"))
    initial_placement = F.expr(
        """CASE WHEN user_id IS NULL OR event_time IS NULL OR event_source IS NULL THEN 'incomplete'
                WHEN NOT after_last_pageview THEN 'inside'
                WHEN after_last_pageview THEN 'look_forward' END"""
    )
    # Only events outside all sessions still need their timestamp, so pre-aggregate the rest before the second join.
    partial_counts = (
        join_sessions_with_look_forward(events, sessions, rules)
        .withColumn("placement", initial_placement)
        .withColumn("event_time", F.when(F.isnull("placement"), F.col("event_time")))
        .groupBy("user_id", "event_source", "placement", "event_time")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_conversion("event_name", funnel)).alias("conversions"),
        )
    )
    placement = F.expr("""CASE WHEN placement IS NOT NULL THEN placement
                WHEN first_start IS NULL THEN 'no_sessions'
                WHEN event_time < first_start THEN 'before_first'
                ELSE 'gap' END""")
    return (
        join_lookup(partial_counts, first_starts, ["user_id", "event_source"], "left")
        .groupBy(
            source_or_unknown("event_source").alias("library"),
            placement.alias("placement"),
        )
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("conversions").alias("conversion_count"),
        )
        .withColumn(
            "event_share",
            F.col("event_count")
            / F.sum("event_count").over(Window.partitionBy("library")),
        )
    )


def build_legacy_sessions(
    pageviews: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Build sessions with the legacy warehouse's numbering, and count the sessions that share each legacy id."""
    legacy_rules = replace(
        rules, first_pageview_starts_session=False, id_includes_source=False
    )
    return generate_sessions(pageviews, legacy_rules).selectExpr(
        "user_id",
        "session_source AS library",
        "session_index",
        "session_id AS legacy_session_id",
        "session_start_time",
        "session_end_time",
        "pageview_count",
        "count(*) OVER (PARTITION BY user_id, session_index) AS id_shared_by",
    )


def build_session_snapshots(
    pageviews: DataFrame, loaded_before: datetime, rules: SessionRules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Build two session snapshots in a single scan: from pageviews loaded before the cutoff, and from all of them."""
    flagged = pageviews.withColumn(
        "is_old", F.col("synced_at") < timestamp(loaded_before)
    )
    spans = materialize(build_pageview_spans(flagged, rules, by=["is_old"]), "spans")
    return build_sessions_from_spans(
        spans.where("is_old"), rules
    ), build_sessions_from_spans(spans, rules)


def diff_sessions(old_sessions: DataFrame, new_sessions: DataFrame) -> DataFrame:
    """Return ``added``, ``changed`` and ``removed`` session ids with their old and new bounds and pageview counts."""

    def select_diff_columns(sessions: DataFrame, prefix: str) -> DataFrame:
        return sessions.selectExpr(
            "session_id",
            f"session_start_time AS {prefix}_start",
            f"session_end_time AS {prefix}_end",
            f"pageview_count AS {prefix}_pageviews",
        )

    joined = select_diff_columns(old_sessions, "old").join(
        select_diff_columns(new_sessions, "new"), "session_id", "full"
    )
    changed = joined.where(
        "NOT (old_start, old_end, old_pageviews) <=> (new_start, new_end, new_pageviews)"
    )
    change_type = "CASE WHEN old_start IS NULL THEN 'added' WHEN new_start IS NULL THEN 'removed' ELSE 'changed' END"
    return changed.selectExpr(
        "session_id", f"{change_type} AS change_type", "* EXCEPT (session_id)"
    )


def compare_with_native(
    pageviews: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Count splits, merges and exact matches between generated and native tracker sessions, per source."""
    spans = build_pageview_spans(
        pageviews.withColumnRenamed("session_id", "native_id"), rules, by=["native_id"]
    )
    spans = materialize(spans.drop("pageview_count", "first_pageview"), "spans")
    id_pairs = (
        with_session_id(spans, spans, rules)
        .select("session_source", "session_id", "native_id")
        .distinct()
    )

    # Key each generated session by the native id that all of its pageviews share, or by null if there is none.
    generated = id_pairs.groupBy("session_source", "session_id").agg(
        F.expr("IF(count(*) = 1, max(native_id), NULL) AS native_id"),
        F.count("native_id").alias("ids_held"),
    )
    native_matches = filter_not_null(id_pairs, "native_id").withColumn(
        "found", F.lit(True)
    )
    native_id_stats = (
        stack([generated, native_matches])
        .groupBy("session_source", "native_id")
        .agg(
            F.count("found").alias("found_in"),
            F.count("ids_held").alias("filed"),
            F.expr("count_if(ids_held > 1) AS merged"),
        )
    )
    return native_id_stats.groupBy(F.col("session_source").alias("library")).agg(
        F.sum("filed").alias("generated_sessions"),
        F.count("native_id").alias("native_sessions"),
        F.expr("count_if(found_in > 1) AS split_native"),
        F.sum("merged").alias("merged_generated"),
        F.expr("count_if(found_in = 1 AND filed = 1) AS identical_sessions"),
    )


def sweep_gap_limits(pageviews: DataFrame, gap_minutes: Sequence[int]) -> DataFrame:
    """Compute session counts and lengths per source for each timeout, with one scan and one sort of the pageviews."""
    min_gap = min(gap_minutes) * MINUTE
    timeline_window = Window.partitionBy(*TIMELINE_KEY).orderBy("session_start_time")
    spans = build_pageview_spans(
        pageviews, SessionRules(web_gap=min_gap, other_gap=min_gap)
    ).withColumn(
        "pause",
        F.col("session_start_time") - F.lag("session_end_time").over(timeline_window),
    )

    def build_session_key(minutes: int) -> Column:
        boundary_count = F.count_if(F.col("pause") > interval(minutes * MINUTE)).over(
            timeline_window
        )
        return F.struct(
            F.lit(minutes).alias("gap_minutes"), boundary_count.alias("breaks")
        )

    sessions = (
        spans.withColumn("numberings", F.array(*map(build_session_key, gap_minutes)))
        .select("*", F.inline("numberings"))
        .groupBy(*TIMELINE_KEY, "gap_minutes", "breaks")
        .agg(
            F.sum("pageview_count").alias("pageviews"),
            seconds_between(
                F.min("session_start_time"), F.max("session_end_time")
            ).alias("seconds"),
        )
    )
    return sessions.groupBy(
        F.col("session_source").alias("library"), "gap_minutes"
    ).agg(
        F.count("*").alias("session_count"),
        F.expr("count_if(pageviews = 1) AS single_page_sessions"),
        F.max("pageviews").alias("longest_pageviews"),
        F.avg("seconds").alias("mean_seconds"),
    )


def merge_cross_source_visits(sessions: DataFrame) -> DataFrame:
    """Merge each user's overlapping sessions into visits, treating a session as open until its look-forward time."""
    # The session timeout bounds a user's sessions per day, so window partitions stay small even for shared accounts.
    numbered = number_islands(
        sessions,
        ["user_id"],
        "session_start_time",
        F.col("session_look_forward"),
        "visit_index",
    )
    return numbered.groupBy("user_id", "visit_index").agg(
        F.min("session_start_time").alias("visit_start"),
        F.max("session_end_time").alias("visit_end"),
        F.count("*").alias("session_count"),
        F.sum("pageview_count").alias("pageview_count"),
        F.sort_array(F.collect_set("session_source")).alias("libraries"),
    )
