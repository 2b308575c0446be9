from dataclasses import replace

import pytest

from clickloom import generate_sessions
from clickloom.analytics.configured import pivot_observed_positions
from clickloom.plans import models
from tests import example
from tests.comparing import assert_same_rows, query
from tests.example import FUNNEL


@pytest.fixture(scope="module")
def sessions(spark):
    return generate_sessions(example.pageviews(spark))


@pytest.fixture(scope="module")
def events(spark, sessions):
    return models.build_events_fact(example.events(spark), sessions, FUNNEL)


def test_events_fact_has_one_labelled_row_per_event(events):
    positions = [1, 2, 3, 2, 0, 3, 1, 3, 0]
    conversions = [False, False, True, False, False, True, False, True, None]
    labels = events.select("event_id", "funnel_position", "is_conversion_event")
    assert_same_rows(labels, zip(range(1, 10), positions, conversions, strict=True))


def test_event_source_can_be_restricted_to_funnel_events(events):
    null_source_df = models.with_funnel_sources_only(events, FUNNEL).where(
        "event_source IS NULL"
    )
    assert_same_rows(null_source_df.select("event_id"), [(5,), (7,), (9,)])


def test_counts_are_null_for_sessions_without_events(sessions, events):
    fact = models.sessions_fact(sessions, events, FUNNEL, attributes=())
    no_event_metrics = (None, None, None, None, None, 0)
    expected = [
        ("u1_ios_1", 0, 0, 1, 0, 0, 0),
        ("u1_ios_2", *no_event_metrics),
        ("u1_web_1", 0, 1, 0, 0, 0, 0),
        ("u1_web_2", 0, 0, 0, 1, 1, 1),
        ("u2_web_1", *no_event_metrics),
        ("u2_web_2", 0, 0, 0, 1, 1, 1),
        ("u3_unknown_1", *no_event_metrics),
    ]
    assert_same_rows(
        fact.select(
            "session_id", "step_0", *FUNNEL.columns, "conversion_cnt", "conversion"
        ),
        expected,
    )


@pytest.mark.parametrize("prefix", ["step_", ""])
def test_users_dim_aggregates_session_counts_for_identified_users(
    spark, sessions, events, prefix
):
    funnel = replace(FUNNEL, prefix=prefix)
    fact = models.sessions_fact(sessions, events, funnel, attributes=())
    users = models.build_users_dim(example.users(spark), fact, funnel)
    expected = [("u1", 1, 1, 1, 1), ("u2", 0, 0, 1, 1), ("u5", None, None, None, None)]
    assert_same_rows(
        users.select("user_id", *funnel.columns, "registration_cnt"), expected
    )


@pytest.mark.parametrize(
    ("funnel_name", "positions"),
    [("signup", [0, 1, 2, 3, 4]), ("social", [0, 1, 3, 4]), ("unused", [0])],
)
def test_dynamic_pivot_has_columns_only_for_observed_positions(
    awkward, funnel_name, positions
):
    pivot = pivot_observed_positions(
        awkward.events(), awkward.funnel_steps(), funnel_name
    )
    count_exprs = ", ".join(
        f"count(*) FILTER (coalesce(funnel_position, 0) = {position})"
        for position in positions
    )
    expected_sql = f"""
        SELECT user_id, session_id, {count_exprs}, count(*) FILTER (is_conversion)
        FROM (SELECT DISTINCT * FROM all_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL)
        LEFT JOIN funnel_steps ON event_name = event_table_name AND funnel_name = '{funnel_name}'
        GROUP BY ALL"""
    assert pivot.columns == [
        "user_id",
        "session_id",
        *(f"step_{position}" for position in positions),
        "conversion_cnt",
    ]
    assert_same_rows(pivot, query(awkward.location, expected_sql))
