from datetime import datetime

import pytest

from clickloom import Exports, SessionMode, SessionRules, run_staging
from clickloom.analytics.configured import get_catalog_funnel
from clickloom.config import SIGNUP_FUNNEL
from clickloom.functions.time import DAY, HOUR
from clickloom.plans.runs import ACTIVE_USERS, RUN_LOG, StagingRunner
from clickloom.plans.staging import (
    EVENTS_FACT,
    SESSIONS_FACT,
    USERS_DIM,
    StagingSettings,
    StagingTables,
)
from tests.comparing import assert_same_rows
from tests.example import at
from tests.running import Stopped, stop_before_each_publish


@pytest.fixture
def load(export):
    """Return a function that writes a numbered load of ``(user_id, time_of_day)`` pageviews, each also a conversion."""

    def write_load(load_number, *pageviews):
        common_fields = {
            "library": "web",
            "event_table_name": "complete_signup",
            "synced_at": at("23:00") + load_number * DAY,
        }
        rows = [
            common_fields
            | {
                "event_id": 100 * load_number + index,
                "user_id": user_id,
                "time": at(time_of_day),
            }
            for index, (user_id, time_of_day) in enumerate(pageviews)
        ]
        accounts = [
            {"user_id": user_id, "identity": f"account {user_id}"}
            for user_id in (1, 2)
            if load_number == 0
        ]
        return export(load_number, all_events=rows, pageviews=rows, raw_users=accounts)

    return write_load


@pytest.fixture
def run(spark, load, warehouse):
    """Seed the warehouse with two sessions for user 1 and one for user 2, and return a function that reruns staging."""
    exports = load(0, (1, "09:00"), (1, "10:00"), (2, "11:00"))

    def run_job(**options):
        return run_staging(spark, exports.location, warehouse.folder, **options)

    run_job()
    return run_job


def read_session_bounds(tables):
    return tables.read(SESSIONS_FACT).select(
        "session_id", "session_start_time", "session_end_time"
    )


def test_late_pageview_merges_sessions_once_user_is_active_again(run, load):
    load(1, (1, "09:30"), (2, "11:10"))
    tables = run()
    assert read_session_bounds(tables).count() == 3
    assert_same_rows(
        tables.read(USERS_DIM).select("user_id", "step_4", "registration_cnt"),
        [(1, 2, 2), (2, 2, 1)],
    )

    load(2, (1, "10:30"), (1, "11:00"), (1, "11:20"))
    tables = run()
    assert_same_rows(
        read_session_bounds(tables),
        [("1_web_1", at("09:00"), at("11:20")), ("2_web_1", at("11:00"), at("11:10"))],
    )
    assert_same_rows(
        tables.read(EVENTS_FACT).groupBy("session_id").count(),
        [("1_web_1", 6), ("2_web_1", 2)],
    )
    assert_same_rows(
        tables.read(USERS_DIM).select("user_id", "step_4", "registration_cnt"),
        [(1, 6, 1), (2, 2, 1)],
    )


@pytest.mark.parametrize(
    "options",
    [{"lateness": 2 * HOUR}, {"refresh_by": "arrival"}, {"full_refresh": True}],
)
def test_late_pageview_can_be_processed_immediately(run, load, options):
    load(1, (1, "09:30"))
    expected = [
        ("1_web_1", at("09:00"), at("10:00")),
        ("2_web_1", at("11:00"), at("11:00")),
    ]
    assert_same_rows(read_session_bounds(run(**options)), expected)


def test_resumed_run_keeps_active_users_after_watermark_advances(run, load, warehouse):
    load(1, (2, "11:10"))
    with stop_before_each_publish(of=SESSIONS_FACT), pytest.raises(Stopped):
        run()
    load(2, (1, "12:00"))
    assert_same_rows(
        run().read(USERS_DIM).select("user_id", "step_4"), [(1, 3), (2, 2)]
    )
    assert_same_rows(warehouse.table(ACTIVE_USERS).read(), [(1,)])
    run_log = (
        warehouse.table(RUN_LOG)
        .read()
        .select("run", "watermark", "active_users", "events_stored")
    )
    assert_same_rows(
        run_log, [(1, None, None, 3), (2, at("11:00"), 1, 4), (3, at("11:10"), 1, 5)]
    )


def test_run_is_skipped_without_new_load_and_changed_settings_require_full_refresh(
    run, warehouse
):
    run()
    assert warehouse.table(RUN_LOG).read().count() == 1
    rules = SessionRules(web_gap=HOUR)
    with pytest.raises(ValueError, match="full refresh"):
        run(rules=rules)
    assert read_session_bounds(run(rules=rules, full_refresh=True)).count() == 2


def test_future_watermark_logs_warning(spark, export, warehouse, caplog):
    exports = export(
        all_events=[{"event_id": 1, "user_id": 1, "time": datetime(2031, 1, 1)}]
    )
    tables = StagingTables(
        warehouse, StagingSettings(SessionMode.NATIVE, tables=(EVENTS_FACT,))
    )
    StagingRunner(exports, tables).catch_up(
        [datetime(2024, 2, 1), datetime(2024, 2, 2)]
    )
    assert "wrong clock" in caplog.text


def test_invalid_funnel_is_rejected_before_any_write(spark, awkward, warehouse):
    with pytest.raises(ValueError, match="position"):
        run_staging(
            spark,
            awkward.location,
            warehouse.folder,
            funnel=[{"event_name": "view_offer"}],
        )
    assert warehouse.table_names() == []


@pytest.mark.parametrize("first_part", [0, 1])
def test_run_during_partial_load_loses_no_data(run, export, first_part):
    common_fields = {
        "library": "web",
        "time": at("15:00"),
        "synced_at": at("23:00") + DAY,
    }
    rows = [
        common_fields | {"event_id": 100 + user_id, "user_id": user_id}
        for user_id in (1, 2)
    ]
    export(1, all_events=rows, pageviews=rows[:first_part])
    run(refresh_by="arrival")
    exports = export(2, pageviews=rows[first_part:])
    tables = run(refresh_by="arrival")
    assert read_session_bounds(tables).count() == 5
    assert (
        tables.drift(exports)
        .where("outdated_rows + missing_rows + superfluous_rows > 0")
        .isEmpty()
    )


def test_unselected_table_is_unchanged_until_next_run_rebuilds_it(run, load):
    load(1, (2, "15:00"))
    summary = (
        run(select=[EVENTS_FACT, USERS_DIM])
        .summary()
        .select("table_name", "last_run", "conversions")
    )
    assert_same_rows(
        summary, [(EVENTS_FACT, 2, 4), (SESSIONS_FACT, 1, 3), (USERS_DIM, 2, 3)]
    )
    summary = run().summary().select("table_name", "last_run", "conversions")
    assert_same_rows(
        summary, [(EVENTS_FACT, 3, 4), (SESSIONS_FACT, 3, 4), (USERS_DIM, 3, 4)]
    )


def test_selecting_table_with_unbuilt_upstream_is_rejected(spark, awkward, warehouse):
    with pytest.raises(ValueError, match="hasn't been built"):
        run_staging(spark, awkward.location, warehouse.folder, select=[USERS_DIM])


def test_event_source_can_be_limited_to_funnel_events(spark, export, warehouse):
    event_names = ["view_offer", "log_in", None]
    exports = export(
        all_events=[
            {"event_id": n, "library": "ios", "event_table_name": event_names[n]}
            for n in range(3)
        ]
    )
    options = {"tables": [EVENTS_FACT], "source_for_funnel_events_only": True}
    events = run_staging(spark, exports.location, warehouse.folder, **options).read(
        EVENTS_FACT
    )
    assert_same_rows(
        events.select("event_id", "event_source"), [(0, "ios"), (1, None), (2, None)]
    )
    assert warehouse.table_names() == [EVENTS_FACT, RUN_LOG]


@pytest.mark.parametrize("mode", list(SessionMode))
def test_relabel_matches_full_refresh_without_reading_exports(
    spark, awkward, warehouse, mode
):
    run_staging(spark, awkward.location, warehouse.folder, session_mode=mode)
    tables = StagingTables(
        warehouse,
        StagingSettings(mode, get_catalog_funnel(awkward.funnel_steps(), "social")),
    )
    StagingRunner(Exports(spark, "nowhere"), tables).relabel(previous=SIGNUP_FUNNEL)
    assert (
        "step_7" in tables.read(USERS_DIM).columns
        and "step_2" not in tables.read(SESSIONS_FACT).columns
    )
    assert (
        tables.drift(awkward)
        .where("outdated_rows + missing_rows + superfluous_rows > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("mode", list(SessionMode))
def test_incremental_refresh_by_arrival_matches_full_refresh(
    spark, awkward, warehouse, mode
):
    load_times = [datetime(2024, 3, 10, 3), datetime(2024, 3, 25), None]
    tables = run_staging(
        spark,
        awkward.location,
        warehouse.folder,
        session_mode=mode,
        refresh_by="arrival",
        load_times=load_times,
    )
    for drift in tables.drift(awkward).collect():
        assert drift.current_rows > 0
        assert (drift.outdated_rows, drift.missing_rows, drift.superfluous_rows) == (
            0,
            0,
            0,
        )
