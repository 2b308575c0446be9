from datetime import datetime, timedelta
from pathlib import Path

import pytest

from clickloom import Exports
from clickloom.functions.time import DAY, HOUR
from clickloom.streaming import (
    AbandonmentAlerts,
    ClosedSessions,
    CurrentSessions,
    EventPageviews,
    IdentityMap,
)
from clickloom.streaming.backfill import backfill
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.example import at


@pytest.fixture
def deliver(export, warehouse):
    """Provides a helper that writes new export files, runs a consumer on them, and returns its result."""
    parts = iter(range(100))

    def export_and_consume(consumer_cls, **tables):
        consumer = consumer_cls(export(next(parts), **tables), warehouse)
        consumer.start().awaitTermination()
        return consumer.result()

    return export_and_consume


def make_event(event_id, time, event_table_name=None, **overrides):
    return {
        "event_id": event_id,
        "user_id": 1,
        "library": "web",
        "time": time,
        "event_table_name": event_table_name,
    } | overrides


def test_late_pageview_merges_two_stored_sessions(deliver):
    first_batch = [
        make_event(1, at("09:00")),
        make_event(2, at("10:00"), landing_page="/second"),
    ]
    assert deliver(CurrentSessions, pageviews=first_batch).count() == 2
    sessions = deliver(
        CurrentSessions, pageviews=[make_event(3, at("09:30")), *first_batch]
    )
    assert_same_rows(sessions, [(1, "web", at("09:00"), at("10:00"), 1, None, 3)])


def test_alert_is_raised_after_deadline_and_retracted_by_late_completion(deliver):
    start, deadline = at("09:00"), at("09:00") + DAY
    assert deliver(
        AbandonmentAlerts,
        all_events=[make_event(1, start, "start_signup"), make_event(2, deadline)],
    ).isEmpty()
    assert_same_rows(
        deliver(AbandonmentAlerts, all_events=[make_event(3, deadline + HOUR)]),
        [(1, 1, start, deadline)],
    )
    assert deliver(
        AbandonmentAlerts, all_events=[make_event(4, deadline, "complete_signup")]
    ).isEmpty()


def test_event_is_rematched_when_closer_preceding_pageview_arrives(deliver):
    assert deliver(
        EventPageviews, all_events=[make_event(1, at("10:10"), "view_offer")]
    ).isEmpty()
    assert (
        deliver(EventPageviews, pageviews=[make_event(2, at("09:40"))])
        .first()
        .pageview_id
        == 2
    )
    pageviews_around_event = [make_event(3, at("10:05")), make_event(4, at("10:11"))]
    assert (
        deliver(EventPageviews, pageviews=pageviews_around_event).first().pageview_id
        == 3
    )
    assert (
        deliver(EventPageviews, pageviews=[make_event(5, at("09:50"))])
        .first()
        .pageview_id
        == 3
    )


def test_clock_skew_does_not_close_sessions_early(deliver):
    future_pageview = make_event(
        2, datetime(2024, 2, 1), user_id=2, synced_at=at("10:00")
    )
    assert deliver(
        ClosedSessions,
        pageviews=[make_event(1, at("09:00"), synced_at=at("10:00")), future_pageview],
    ).isEmpty()
    second_batch = [
        make_event(3, at("09:20"), synced_at=at("09:20") + DAY),
        make_event(4, at("09:30"), synced_at=at("12:00") + DAY),
    ]
    assert_same_rows(
        deliver(ClosedSessions, pageviews=second_batch),
        [(1, "web", at("09:00"), at("09:20"), 2)],
    )


def test_multi_day_session_is_extended_at_both_ends(deliver):
    start = at("00:10") + DAY
    step = timedelta(minutes=30)
    deliver(
        CurrentSessions, pageviews=[make_event(i, start + i * step) for i in range(144)]
    )
    sessions = deliver(
        CurrentSessions,
        pageviews=[make_event(-1, start - step), make_event(144, start + 144 * step)],
    )
    assert_same_rows(
        sessions, [(1, "web", start - step, start + 144 * step, -1, None, 146)]
    )


def test_out_of_order_load_does_not_split_closed_session_or_lose_pageviews(
    deliver, warehouse, caplog
):
    later_pageview = make_event(
        2, at("09:00") + 5 * DAY, synced_at=at("10:00") + 5 * DAY
    )
    deliver(
        ClosedSessions,
        pageviews=[make_event(1, at("09:00"), synced_at=at("10:00")), later_pageview],
    )
    delayed_pageviews = [
        make_event(3, at("09:10"), synced_at=at("11:00")),
        make_event(4, at("09:20"), synced_at=later_pageview["synced_at"]),
    ]
    closed_sessions = deliver(
        ClosedSessions,
        pageviews=[
            *delayed_pageviews,
            make_event(1, at("09:00"), synced_at=at("10:00")),
        ],
    )

    assert_same_rows(closed_sessions, [(1, "web", at("09:00"), at("09:00"), 1)])
    assert_same_rows(
        ClosedSessions(None, warehouse)
        .open_sessions()
        .select("first_pageview.pageview_id"),
        [(2,)],
    )
    assert_same_rows(
        warehouse.table("overtaken_pageviews").read().select("pageview_id"), [(3,)]
    )
    assert_same_rows(
        warehouse.table("late_pageviews").read().select("pageview_id"), [(4,)]
    )
    assert "out of load order" in caplog.text


def test_backfill_compacts_periodically_without_copying_exports(
    export, awkward_rows, warehouse
):
    for part in range(4):
        exports = export(part, pageviews=awkward_rows["pageviews"][part::4])
    sessions = backfill(
        CurrentSessions(exports, warehouse, compact_every=2), max_batch_bytes=20_000
    )
    assert_matches_sql(sessions, "stream_sessions", exports.location)
    table = warehouse.table(CurrentSessions.name)
    assert table.batch == 3 and table.file_count() == len(table.partitions)
    written_tables = {
        path.relative_to(warehouse.path("")).parts[0]
        for path in Path(warehouse.folder).rglob("*.parquet")
    }
    assert written_tables == {"current_sessions", "current_sessions_pageviews"}


def test_running_query_ingests_new_files_and_keeps_latest_migration(export, warehouse):
    exports = export(
        user_migrations=[{"from_user_id": 1, "to_user_id": 2, "time": at("10:00")}]
    )
    consumer = IdentityMap(exports, warehouse)
    query = consumer.start(every=timedelta(milliseconds=200))
    try:
        query.processAllAvailable()
        export(
            1,
            user_migrations=[
                {"from_user_id": 1, "to_user_id": 3, "time": at("09:00")},
                {"from_user_id": 4},
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(consumer.result(), [(1, 2, at("10:00"), 2)])
    rejected = warehouse.table("rejected_migrations").read()
    assert_same_rows(
        rejected.select("from_user_id", "reject_reason"), [(4, "missing to_user_id")]
    )


def test_single_file_export_can_be_streamed(spark, samples, warehouse):
    consumer = IdentityMap(Exports(spark, str(samples / "sf0.001")), warehouse)
    consumer.start().awaitTermination()
    assert_matches_sql(
        consumer.result(), "stream_identity_map", consumer.exports.location
    )


def test_consumer_can_start_streaming_after_backfill(export, awkward_rows, warehouse):
    pageviews = awkward_rows["pageviews"]
    consumer = CurrentSessions(export(pageviews=pageviews[:500]), warehouse)
    backfill(consumer, min_batches=4)
    export(1, pageviews=pageviews[500:])
    consumer.start().awaitTermination()
    assert_matches_sql(consumer.result(), "stream_sessions", consumer.exports.location)
