"""Predict a user's next action from their previous one or two actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.analytics.journeys import (
    EVENT_ORDER,
    JOURNEY_KEYS,
    filter_journey_actions,
)
from clickloom.operators.ordered import Ordering, with_lags
from clickloom.operators.relational import (
    filter_not_null,
    join_lookup,
    global_aggregate,
    stack,
)
from clickloom.storage import materialize

CONTEXT_COLUMNS = ["previous_name", "second_previous_name"]

# A second-order rule is kept only if it outperforms the first-order rule by this many standard errors.
_MIN_Z_SCORE = 3


def with_previous_actions(events: DataFrame) -> DataFrame:
    """Return each action with the names of the previous two actions in its journey, or null where missing."""
    lags = {
        name: ("event_name", offset)
        for offset, name in enumerate(CONTEXT_COLUMNS, start=1)
    }
    actions = with_lags(
        filter_journey_actions(events).distinct(),
        Ordering.in_time(JOURNEY_KEYS, *EVENT_ORDER),
        lags,
    )
    return actions.select(*EVENT_ORDER, "event_name", *CONTEXT_COLUMNS)


def train(actions: DataFrame) -> DataFrame:
    """Train a back-off model and return it as a table of rules: the context columns and ``predicted_name``.

    A null context value is a wildcard, and the most specific matching rule takes precedence.
    """
    counts = materialize(
        actions.groupBy(*CONTEXT_COLUMNS, "event_name").agg(F.count("*").alias("uses")),
        "successors",
    )

    def build_rules(context: list[str]) -> DataFrame:
        totals = (
            filter_not_null(counts, *context, "event_name")
            .groupBy(*context, "event_name")
            .agg(F.sum("uses").alias("uses"))
        )
        top_action = F.expr(
            "min_by(event_name, struct(-uses, event_name)) AS predicted_name"
        )
        return totals.groupBy(*context).agg(top_action, F.max("uses").alias("hits"))

    first_order = build_rules(CONTEXT_COLUMNS[:1])
    baseline_hits = (
        join_lookup(counts, first_order, CONTEXT_COLUMNS[:1])
        .where("event_name = predicted_name")
        .selectExpr(*CONTEXT_COLUMNS, "uses AS plain_hits")
    )
    second_order = (
        build_rules(CONTEXT_COLUMNS)
        .join(baseline_hits, CONTEXT_COLUMNS, "left")
        .fillna(0, ["plain_hits"])
        .where(f"hits - plain_hits > {_MIN_Z_SCORE} * sqrt(hits + plain_hits)")
    )
    return stack([second_order, first_order, build_rules([])]).select(
        *CONTEXT_COLUMNS, "predicted_name"
    )


def predict(rules: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the ``predicted_name`` of the most specific rule that matches each action's context."""
    second_order = filter_not_null(rules, *CONTEXT_COLUMNS).withColumnRenamed(
        "predicted_name", "after_two"
    )
    first_order = filter_not_null(rules, "previous_name").where(
        "second_previous_name IS NULL"
    )
    fallback = global_aggregate(
        rules.where("previous_name IS NULL"), F.max("predicted_name")
    )
    matched = join_lookup(actions, second_order, CONTEXT_COLUMNS, "left")
    matched = join_lookup(
        matched,
        first_order.selectExpr("previous_name", "predicted_name AS after_one"),
        CONTEXT_COLUMNS[:1],
        "left",
    )
    return matched.select(
        *actions.columns,
        F.coalesce("after_two", "after_one", fallback).alias("predicted_name"),
    )
