"""Traffic source reports and conversion attribution by campaign and channel."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.config import DEFAULT_RULES, SIGNUP_FUNNEL, Funnel, SessionRules
from clickloom.functions.columns import or_zero
from clickloom.functions.labels import is_conversion
from clickloom.functions.time import DAY
from clickloom.functions.urls import (
    NO_TAG,
    campaign_tag,
    form_decode,
    marketing_channel,
    query_parameter,
    referrer_host,
)
from clickloom.operators.markov import solve_markov_chain
from clickloom.operators.nearby import aggregate_in_time_range
from clickloom.operators.ordered import MergeableAggregate
from clickloom.operators.relational import (
    filter_not_null,
    join_lookup,
    filter_by_users,
    global_aggregate,
    top_n_per_key,
    with_share,
)
from clickloom.operators.sessionize import generate_sessions
from clickloom.sources.schemas import UTM_COLUMNS
from clickloom.storage import materialize

CAMPAIGN_TAGS = ("utm_source", "utm_medium", "utm_campaign")
SEGMENT_ATTRIBUTES = ("device_type", "country")
LOOKBACK = 30 * DAY

_NEGLIGIBLE_EFFECT = 1e-9


def parse_campaign_tags(native_sessions: DataFrame) -> DataFrame:
    """Parse UTM tags from each session's landing page query string and count mismatches with the stored tags."""
    encoded = native_sessions.select(
        "session_id",
        *(F.col(tag).alias(f"stored_{tag}") for tag in UTM_COLUMNS),
        *(query_parameter("landing_page_query", tag).alias(tag) for tag in UTM_COLUMNS),
    )
    decoded = encoded.distinct().withColumns(
        {tag: form_decode(tag) for tag in UTM_COLUMNS}
    )
    mismatch_count_sql = " + ".join(
        f"IF({tag} <=> stored_{tag}, 0, 1)" for tag in UTM_COLUMNS
    )
    return decoded.selectExpr(
        "session_id", *UTM_COLUMNS, f"{mismatch_count_sql} AS mismatches"
    )


def referrer_hosts(native_sessions: DataFrame) -> DataFrame:
    """Count sessions, users and tagged sessions per referrer host."""
    sessions = native_sessions.select(
        "session_id",
        "user_id",
        referrer_host("referrer").alias("host"),
        F.isnotnull("utm_source").alias("tagged"),
    )
    return (
        sessions.distinct()
        .groupBy("host")
        .agg(
            F.count("*").alias("session_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.count_if("tagged").alias("tagged_sessions"),
        )
    )


def rank_landing_pages(
    native_sessions: DataFrame,
    events: DataFrame,
    funnel: Funnel = SIGNUP_FUNNEL,
    limit: int = 10,
) -> DataFrame:
    """Return each country's top landing pages by native session count, with their converting session counts."""
    session_keys = ["user_id", "session_id"]
    converting_sessions = (
        events.where(is_conversion("event_name", funnel))
        .selectExpr(*session_keys, "true AS converts")
        .distinct()
    )
    pages = (
        filter_not_null(native_sessions, "landing_page")
        .select(*session_keys, "country", "landing_page")
        .distinct()
        .join(converting_sessions, session_keys, "left")
        .groupBy("country", "landing_page")
        .agg(
            F.count("*").alias("session_count"),
            F.count("converts").alias("converting_sessions"),
        )
    )
    pages = with_share(pages, ["country"], "session_count", "session_share")
    ranked = top_n_per_key(
        pages,
        ["country"],
        [F.desc("session_count"), F.asc("landing_page")],
        limit,
        "page_rank",
    )
    return ranked.select("country", "page_rank", *pages.drop("country").columns)


def aggregate_funnel_by_campaign(
    sessions_with_counts: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Count sessions, users and sessions containing each step per normalized source, medium and campaign."""
    return sessions_with_counts.groupBy(
        *(campaign_tag(tag).alias(tag) for tag in CAMPAIGN_TAGS)
    ).agg(
        F.count("*").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
        *(
            F.count_if(F.col(step) > 0).alias(f"{step}_sessions")
            for step in funnel.columns
        ),
        F.avg("conversion").alias("conversion_rate"),
    )


def compute_conversion_by_segment(sessions_with_counts: DataFrame) -> DataFrame:
    """Cube conversion metrics by source, device type and country. ``rolled_up`` is the grouping id bitmask."""
    dimensions = ["library", *SEGMENT_ATTRIBUTES]
    # The cube expands each input row into eight, so pre-aggregate sessions per user.
    counts_by_user = (
        sessions_with_counts.withColumnRenamed("session_source", "library")
        .groupBy(*dimensions, "user_id")
        .agg(F.count("*").alias("sessions"), F.sum("conversion").alias("converting"))
    )
    cube = counts_by_user.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("sessions").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.sum("converting").alias("converting_sessions"),
    )
    rate = (F.col("converting_sessions") / F.col("session_count")).alias(
        "conversion_rate"
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "session_count",
        "user_count",
        "converting_sessions",
        rate,
    )


def build_channel_touches(
    pageviews: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Build one marketing touch per session, with ``user_id``, ``time``, ``first_pageview_id`` and ``channel``."""
    return generate_sessions(pageviews, rules, ["utm_medium"]).select(
        "user_id",
        F.col("session_start_time").alias("time"),
        "first_pageview_id",
        marketing_channel("utm_medium").alias("channel"),
    )


def get_valid_conversions(
    events: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Return deduplicated conversions with a non-null user and timestamp, as ``event_id``, ``user_id`` and ``time``."""
    conversions = filter_not_null(events, "user_id", "event_time").where(
        is_conversion("event_name", funnel)
    )
    return conversions.selectExpr(
        "event_id", "user_id", "event_time AS time"
    ).distinct()


def attribute_first_and_last_touch(
    conversions: DataFrame, touches: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return each conversion's touch count and first, last and last tagged channel within the lookback window."""
    touch = F.struct("time", "first_pageview_id", "channel")
    channel_aggregates = {
        "first_channel": MergeableAggregate(F.min, touch),
        "last_channel": MergeableAggregate(F.max, touch),
        "last_tagged_channel": MergeableAggregate(
            F.max, F.when(F.col("channel") != NO_TAG, touch)
        ),
    }
    aggregates = {
        "touch_count": MergeableAggregate(F.sum, F.lit(1))
    } | channel_aggregates
    attributed = aggregate_in_time_range(
        *_materialize_conversions_and_touches(conversions, touches),
        ["user_id"],
        "time",
        lookback,
        aggregates,
    )
    channels = [F.col(f"{name}.channel").alias(name) for name in channel_aggregates]
    return attributed.select("event_id", "user_id", or_zero("touch_count"), *channels)


def allocate_channel_credit(
    conversions: DataFrame,
    touches: DataFrame,
    lookback: timedelta = LOOKBACK,
    half_life: timedelta = 7 * DAY,
) -> DataFrame:
    """Compute linear and time-decay attribution credit per channel.

    The first pass computes the total touch weight for each conversion. The second sums each touch's credit from the
    conversions that follow it. Neither pass needs a many-to-many join between conversions and touches.
    """
    conversions, touches = _materialize_conversions_and_touches(conversions, touches)
    row_count = MergeableAggregate(F.sum, F.lit(1))
    weight_aggregates = {"touches": row_count, "weight": row_count}
    conversion_weights = aggregate_in_time_range(
        conversions,
        touches,
        ["user_id"],
        "time",
        lookback,
        weight_aggregates,
        half_lives={"weight": half_life},
    )
    conversion_weights = materialize(
        filter_not_null(conversion_weights, "touches"), "weights"
    )
    credit_aggregates = {
        "touch_count": row_count,
        "linear_credit": MergeableAggregate(F.sum, 1 / F.col("touches")),
        "decay_credit": MergeableAggregate(F.sum, 1 / F.col("weight")),
    }
    touch_credits = aggregate_in_time_range(
        touches,
        conversion_weights,
        ["user_id"],
        "time",
        lookback,
        credit_aggregates,
        look_ahead=True,
        half_lives={"decay_credit": half_life},
    )
    return (
        filter_not_null(touch_credits, "touch_count")
        .groupBy("channel")
        .agg(*(F.sum(name).alias(name) for name in credit_aggregates))
    )


def compute_removal_effects(conversions: DataFrame, touches: DataFrame) -> DataFrame:
    """Compute each channel's Markov removal effect: the share of conversion probability lost by removing it.

    By the Markov property, the loss is the probability of reaching the channel times the probability of converting
    from it, so the chain only needs to be solved once for all channels.
    """
    probabilities = solve_markov_chain(
        materialize(_count_channel_transitions(conversions, touches), "channel-moves")
    )
    base_probability = global_aggregate(
        probabilities.where("state IS NULL"), F.max("converts")
    )
    effect = F.expr("try_divide(loss, base_probability)")
    return (
        filter_not_null(probabilities, "state")
        .withColumns({"channel": F.col("state"), "base_probability": base_probability})
        .withColumn("loss", F.expr("least(reaches * converts, base_probability)"))
        .select(
            "channel",
            "base_probability",
            F.expr("base_probability - loss AS probability_without"),
            F.when(effect < _NEGLIGIBLE_EFFECT, 0.0)
            .otherwise(effect)
            .alias("removal_effect"),
        )
    )


def _materialize_conversions_and_touches(
    conversions: DataFrame, touches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize conversions and their users' touches. Both are small relative to their sources and are reused."""
    conversions = materialize(conversions, "conversions")
    return conversions, materialize(
        filter_by_users(touches, conversions.select("user_id").distinct()), "touches"
    )


def _count_channel_transitions(conversions: DataFrame, touches: DataFrame) -> DataFrame:
    """Count channel transitions up to each user's first conversion. Null represents the start or end state."""
    first_conversions = conversions.groupBy("user_id").agg(
        F.min("time").alias("converted_at")
    )
    eligible_touches = join_lookup(
        touches, first_conversions, ["user_id"], "left"
    ).where("converted_at IS NULL OR time <= converted_at")
    # The inactivity timeout bounds a user's sessions per day, so window partitions stay small even for shared accounts.
    journey_window = Window.partitionBy("user_id").orderBy("time", "first_pageview_id")
    steps = eligible_touches.select(
        "channel",
        F.lag("channel").over(journey_window).isNull().alias("is_first"),
        F.lead("channel").over(journey_window).alias("following"),
        F.isnotnull("converted_at").alias("converts"),
    )
    transitions_sql = "stack(2, channel, following, true, NULL, channel, is_first) AS (origin, target, made)"
    transitions = steps.selectExpr(transitions_sql, "converts").where("made")
    return transitions.groupBy("origin", "target", "converts").agg(
        F.count("*").alias("move_count")
    )
