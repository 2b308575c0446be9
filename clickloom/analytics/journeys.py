"""User journey analysis: screen flows, conversion paths, conversion drivers and sequential patterns."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.config import DEFAULT_RULES, SIGNUP_FUNNEL, Funnel, SessionRules
from clickloom.functions.columns import or_zero
from clickloom.functions.labels import is_action, is_conversion
from clickloom.functions.time import seconds_between
from clickloom.operators.markov import solve_markov_chain
from clickloom.operators.ordered import Ordering, with_lags
from clickloom.operators.relational import (
    filter_not_null,
    join_lookup,
    global_aggregate,
    stack,
    top_n,
    top_n_per_key,
    with_share,
)
from clickloom.operators.sequences import mine_frequent_patterns
from clickloom.operators.sessionize import (
    TIMELINE_KEY,
    get_time_cell,
    filter_sessionizable_pageviews,
    build_pageview_spans,
    with_session_id,
)
from clickloom.storage import materialize

# A journey is the sequence of one user's actions within one native session.
JOURNEY_KEYS = ["user_id", "session_id"]
EVENT_ORDER = ["event_time", "event_id"]


def filter_journey_actions(events: DataFrame) -> DataFrame:
    """Keep the actions with non-null journey keys and event time. Redelivered rows are not deduplicated."""
    actions = filter_not_null(events, *JOURNEY_KEYS, "event_time").where(
        is_action("event_name")
    )
    return actions.select(*JOURNEY_KEYS, *EVENT_ORDER, "event_name")


def compute_screen_flow(
    pageviews: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate transitions between app screens within generated sessions. A null ``to_screen`` marks an exit."""
    screens = (
        filter_sessionizable_pageviews(filter_not_null(pageviews, "view_controller"))
        .select(
            *TIMELINE_KEY,
            "pageview_time",
            "pageview_id",
            F.col("view_controller").alias("from_screen"),
        )
        .distinct()
        .withColumn("cell", get_time_cell("pageview_time", rules))
    )
    ordering = Ordering.in_time(
        ["session_source", "session_id"], "pageview_time", "pageview_id"
    )
    lead_columns = {"to_screen": ("from_screen", -1), "left_at": ("pageview_time", -1)}
    transitions = (
        with_lags(
            with_session_id(screens, build_pageview_spans(pageviews, rules), rules),
            ordering,
            lead_columns,
        )
        .groupBy(F.col("session_source").alias("library"), "from_screen", "to_screen")
        .agg(
            F.count("*").alias("move_count"),
            F.avg(seconds_between("pageview_time", "left_at")).alias("mean_seconds"),
        )
    )
    shares = with_share(
        materialize(transitions, "screen-moves"),
        ["library", "from_screen"],
        "move_count",
        "move_share",
    )
    return shares.select(
        "library",
        "from_screen",
        "to_screen",
        "move_count",
        "move_share",
        "mean_seconds",
    )


def find_top_conversion_paths(
    events: DataFrame, funnel: Funnel = SIGNUP_FUNNEL, length: int = 4, limit: int = 50
) -> DataFrame:
    """Rank paths of the last ``length`` actions before a user's first conversion, collapsing consecutive repeats."""
    sort_key = F.struct(*EVENT_ORDER)
    actions = filter_not_null(events, "user_id", "event_time").where(
        is_action("event_name")
    )
    conversions = actions.where(is_conversion("event_name", funnel))
    converters = materialize(
        conversions.groupBy("user_id").agg(F.min(sort_key).alias("goal")), "converters"
    )
    prior_actions = (
        join_lookup(actions, converters, ["user_id"])
        .where(sort_key < F.col("goal"))
        .select("user_id", *EVENT_ORDER, "event_name")
        .distinct()
    )
    lagged_actions = with_lags(
        prior_actions,
        Ordering.in_time(["user_id"], *EVENT_ORDER),
        {"previous_name": ("event_name", 1)},
    )
    collapsed_actions = lagged_actions.where(
        "event_name IS DISTINCT FROM previous_name"
    )
    last_actions = top_n_per_key(
        collapsed_actions,
        ["user_id"],
        [F.desc(name) for name in EVENT_ORDER],
        length,
        "from_end",
    )
    ordered_names = F.sort_array(
        F.collect_list(F.struct("from_end", "event_name")), asc=False
    )["event_name"]
    paths = last_actions.groupBy("user_id").agg(
        F.array_join(ordered_names, " > ").alias("path")
    )
    path_counts = (
        converters.join(paths, "user_id", "left")
        .groupBy(F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.count("*").alias("user_count"))
    )
    share = F.col("user_count") / global_aggregate(converters, F.count("*"))
    ranked = top_n(
        path_counts, [F.desc("user_count"), F.asc("path")], limit, "path_rank"
    )
    return ranked.select("path_rank", "path", "user_count", share.alias("user_share"))


def compute_conversion_lift(
    events: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Compute each event's conversion rate lift: users who had it before any conversion versus all other users."""
    by_user_and_name = filter_not_null(events, "user_id", "event_time").groupBy(
        "user_id", "event_name"
    )
    first_events = materialize(
        by_user_and_name.agg(F.min("event_time").alias("first_time")), "first-events"
    )
    conversions = first_events.where(is_conversion("event_name", funnel))
    converters = conversions.groupBy("user_id").agg(
        F.min("first_time").alias("converted_at")
    )
    event_stats = (
        join_lookup(
            filter_not_null(first_events, "event_name"), converters, ["user_id"], "left"
        )
        .where("converted_at IS NULL OR first_time < converted_at")
        .groupBy("event_name")
        .agg(
            F.count("*").alias("user_count"),
            F.count("converted_at").alias("converted_users"),
        )
    )
    other_users = global_aggregate(first_events, F.count_distinct("user_id")) - F.col(
        "user_count"
    )
    other_converters = global_aggregate(converters, F.count("*")) - F.col(
        "converted_users"
    )
    rates = {
        "conversion_rate": F.col("converted_users") / F.col("user_count"),
        "other_rate": F.try_divide(other_converters, other_users),
    }
    return event_stats.withColumns(rates).withColumn(
        "lift", F.try_divide("conversion_rate", "other_rate")
    )


def compute_conversion_probabilities(
    events: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Compute the probability of converting from each action before the journey ends, using a Markov chain."""
    is_conversion_event = is_conversion("event_name", funnel)
    sort_key = F.struct(*EVENT_ORDER)
    actions = filter_journey_actions(events)
    first_conversions = (
        actions.where(is_conversion_event)
        .groupBy(*JOURNEY_KEYS)
        .agg(F.min(sort_key).alias("goal"))
    )
    truncated_journeys = join_lookup(
        actions,
        materialize(first_conversions, "goals"),
        JOURNEY_KEYS,
        "left_anti",
        sort_key > F.col("goal"),
    ).distinct()
    inbound_counts = (
        with_lags(
            truncated_journeys,
            Ordering.in_time(JOURNEY_KEYS, *EVENT_ORDER),
            {"origin": ("event_name", 1)},
        )
        .groupBy("origin", F.col("event_name").alias("target"))
        .agg(F.count("*").alias("move_count"))
    )
    inbound_counts = materialize(inbound_counts, "event-moves")
    event_counts = inbound_counts.groupBy(F.col("target").alias("event_name")).agg(
        F.sum("move_count").alias("occurrences")
    )

    # The number of journeys ending at a state is its inbound minus its outbound transition count.
    exit_counts = (
        inbound_counts.selectExpr(
            "stack(2, target, move_count, origin, -move_count) AS (origin, balance)"
        )
        .groupBy("origin")
        .agg(F.sum("balance").alias("move_count"))
    )
    transitions = filter_not_null(
        stack(
            [
                inbound_counts,
                exit_counts.withColumn("converts", is_conversion("origin", funnel)),
            ]
        ),
        "origin",
    )
    probabilities = solve_markov_chain(transitions).selectExpr(
        "state AS event_name", "converts AS conversion_probability"
    )
    return event_counts.join(probabilities, "event_name", "left").select(
        "event_name", "occurrences", or_zero("conversion_probability")
    )


def mine_frequent_sequences(
    events: DataFrame, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Mine sequential patterns of two to four actions that occur in at least ``min_support`` of all journeys."""
    patterns = mine_frequent_patterns(
        filter_journey_actions(events),
        JOURNEY_KEYS,
        EVENT_ORDER,
        "event_name",
        min_support,
    )
    return patterns.withColumnRenamed("sequence_count", "journey_count")
