from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clickloom import SessionRules, attribute_events, generate_sessions, sessionize
from clickloom.jobs.sessions import pageviews_with_properties
from clickloom.operators.attribution import (
    attach_latest_session,
    attach_preceding_pageview,
)
from clickloom.operators.native import complete_native_sessions
from tests import example
from tests.comparing import assert_same_rows
from tests.example import at


def test_sessionization_preserves_pageview_properties(spark, export):
    pageviews = [
        ("09:00", "Peru", " Mail"),
        ("09:10", None, ""),
        ("10:00", "peru", None),
    ]
    rows = [
        {
            "event_id": event_id,
            "user_id": 1,
            "library": "web",
            "time": at(time),
            "country": country,
            "utm_source": utm_source,
        }
        for event_id, (time, country, utm_source) in enumerate(pageviews)
    ]
    actual = pageviews_with_properties(spark, export(pageviews=rows * 2).location)
    expected = [
        ("1_web_1", "Peru", " Mail"),
        ("1_web_1", None, ""),
        ("1_web_2", "peru", None),
    ]
    assert_same_rows(actual.select("session_id", "country", "utm_source"), expected)


def sessionize_sequentially(pageviews, rules):
    """Sessionize sorted pageviews in plain Python, starting a session on a new user, new source or inactivity timeout."""
    unique_pageviews = {
        (
            (row["user_id"], "unknown" if row["library"] is None else row["library"]),
            row["time"],
            row["event_id"],
        )
        for row in pageviews
        if row["user_id"] is not None and row["time"] is not None
    }
    sessions = []
    for partition_key, time, pageview_id in sorted(unique_pageviews):
        previous = (
            sessions[-1]
            if sessions and sessions[-1]["timeline"] == partition_key
            else None
        )
        if previous and time - previous["end"] <= (
            rules.web_gap if partition_key[1] == rules.web_source else rules.other_gap
        ):
            previous.update(end=time, count=previous["count"] + 1)
        else:
            index = previous["index"] + 1 if previous else 1
            sessions.append(
                dict(
                    timeline=partition_key,
                    index=index,
                    start=time,
                    end=time,
                    count=1,
                    first=pageview_id,
                )
            )
    return [(*session.pop("timeline"), *session.values()) for session in sessions]


def test_session_ends_only_when_gap_exceeds_source_timeout(spark):
    sessions = generate_sessions(example.pageviews(spark)).drop(
        "user_id", "session_source", "session_index"
    )
    expected = [
        ("u1_ios_1", at("10:00:00"), at("10:05:00"), at("10:10:00"), 2, 4),
        ("u1_ios_2", at("10:10:01"), at("10:10:01"), at("10:15:01"), 1, 6),
        ("u1_web_1", at("10:00:00"), at("10:30:00"), at("11:00:00"), 2, 1),
        ("u1_web_2", at("11:00:01"), at("11:00:01"), at("11:30:01"), 1, 3),
        ("u2_web_1", at("09:00:00"), at("09:00:00"), at("09:30:00"), 1, 7),
        ("u2_web_2", at("09:45:00"), at("09:45:00"), at("10:15:00"), 2, 8),
        ("u3_unknown_1", at("09:00:00"), at("09:04:00"), at("09:09:00"), 2, 10),
    ]
    assert_same_rows(sessions, expected)


@pytest.mark.parametrize(
    "rules",
    [
        SessionRules(),
        SessionRules(web_gap=timedelta(hours=24), other_gap=timedelta(hours=8)),
        SessionRules(
            web_gap=timedelta(microseconds=1),
            other_gap=timedelta(seconds=419),
            web_source="ios",
        ),
    ],
)
def test_sessions_match_sequential_reference(awkward, awkward_rows, rules):
    sessions = generate_sessions(awkward.pageviews(), rules).drop(
        "session_id", "session_look_forward"
    )
    assert_same_rows(
        sessions, sessionize_sequentially(awkward_rows["pageviews"], rules)
    )


def test_sessions_match_spark_session_window(awkward):
    web_pageviews = awkward.pageviews().where(
        "pageview_source = 'web' AND user_id IS NOT NULL"
    )
    windows = web_pageviews.groupBy(
        "user_id", F.session_window("pageview_time", "30 minutes")
    )
    expected = windows.agg(F.min("pageview_time"), F.max("pageview_time")).drop(
        "session_window"
    )
    assert_same_rows(
        generate_sessions(web_pageviews).select(
            "user_id", "session_start_time", "session_end_time"
        ),
        expected,
    )


def test_sessionize_adds_gap_and_session_boundary_columns(spark):
    pageviews = sessionize(example.pageviews(spark)).where("pageview_source = 'web'")
    expected = [
        (1, None, 1, "u1_web_1", 2),
        (2, 1_800_000_000, 0, "u1_web_1", 2),
        (3, 1_801_000_000, 1, "u1_web_2", 3),
        (7, None, 1, "u2_web_1", 7),
        (8, 2_700_000_000, 1, "u2_web_2", 9),
        (9, 0, 0, "u2_web_2", 9),
    ]
    actual = pageviews.select(
        "pageview_id",
        "gap_micros",
        "session_start_flag",
        "session_id",
        "last_pageview_id",
    )
    assert_same_rows(actual, expected)


def test_legacy_rules_skip_first_sessions_and_reuse_ids_across_sources(spark):
    rules = SessionRules(first_pageview_starts_session=False, id_includes_source=False)
    sessions = generate_sessions(example.pageviews(spark), rules)
    assert_same_rows(
        sessions.select("session_id", "first_pageview_id"),
        [("u1_1", 3), ("u1_1", 6), ("u2_1", 8)],
    )


@pytest.mark.parametrize(
    ("look_forward", "gained"), [(False, {}), (True, {2: "u1_web_1", 5: "u1_ios_1"})]
)
def test_events_are_attributed_to_sessions_by_user_and_source(
    spark, look_forward, gained
):
    rules = SessionRules(attribute_to_look_forward=look_forward)
    actual = attribute_events(
        example.events(spark).distinct(),
        generate_sessions(example.pageviews(spark)),
        rules,
    )
    expected = (
        dict.fromkeys(range(1, 10))
        | {1: "u1_web_1", 3: "u1_web_2", 4: "u1_ios_1", 6: "u2_web_2"}
        | gained
    )
    assert_same_rows(actual.select("event_id", "session_id"), expected.items())


def test_attach_latest_session_matches_across_sources(spark):
    actual = attach_latest_session(
        example.events(spark).distinct(), generate_sessions(example.pageviews(spark))
    )
    expected = [
        "u1_ios_2",
        "u1_ios_2",
        "u1_web_2",
        "u1_web_1",
        "u1_web_1",
        "u2_web_2",
        "u3_unknown_1",
        None,
        None,
    ]
    assert_same_rows(
        actual.select("event_id", "session_id"), enumerate(expected, start=1)
    )


def test_events_are_matched_to_preceding_pageview(spark):
    actual = attach_preceding_pageview(
        example.events(spark).distinct(), example.pageviews(spark)
    )
    expected = [
        (1, 1, 900_000_000),
        (2, 2, 900_000_000),
        (3, 3, 0),
        (4, 5, 0),
        (5, 5, 300_000_000),
        (6, 9, 0),
    ]
    assert_same_rows(actual.select("event_id", "pageview_id", "delay_micros"), expected)


@pytest.mark.parametrize(
    ("id_type", "ids"),
    [
        ("long", [-(2**63), -(10**12), -(10**8), -(10**7), -1, 0, 10**8, 2**63 - 1]),
        ("string", ["", "a", "abcd", "abce"]),
    ],
)
def test_native_sessions_with_null_start_time_sort_last_by_id(spark, id_type, ids):
    rows = [
        (session_id, at("10:00") if session_id == ids[-1] else None)
        for session_id in ids
    ]
    sessions = spark.createDataFrame(
        rows, f"session_id {id_type}, session_start_time timestamp_ntz"
    ).selectExpr("*", "1 AS user_id", "'web' AS session_source")
    actual = complete_native_sessions(
        sessions, sessions.withColumnRenamed("session_start_time", "pageview_time")
    )
    assert_same_rows(
        actual.select("session_index", "session_id"),
        enumerate([ids[-1], *ids[:-1]], start=1),
    )
