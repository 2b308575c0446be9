import pytest

from clickloom import Warehouse
from clickloom.cli import main
from clickloom.jobs import all_jobs
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.example import at


@pytest.fixture
def settings(tmp_path):
    def write_settings(text):
        (tmp_path / "settings.toml").write_text(text)
        return ["--settings", str(tmp_path / "settings.toml")]

    return write_settings


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )


def test_run_prints_and_writes_result_with_flags_overriding_settings(
    export, warehouse, settings, capsys
):
    exports = export(all_events=[{"event_id": 1, "time": at("09:00")}])
    path_args = ["--input", exports.location, "--output", warehouse.folder]
    settings_args = settings("checked_at = 2030-01-01T00:00:00")
    assert (
        main(
            [
                "run",
                "source_freshness",
                *path_args,
                *settings_args,
                "--checked-at",
                "2024-01-01 10:00",
            ]
        )
        == 0
    )
    assert "pass" in capsys.readouterr().out
    fresh_df = (
        warehouse.table("source_freshness_result").read().where("status = 'pass'")
    )
    assert_same_rows(fresh_df, [("all_events", at("09:00"), 3_600, "pass")])


def test_check_fails_on_key_violation_but_only_warns_on_stale_exports(export, caplog):
    exports = export(pageviews=[{"event_id": 1, "time": at("09:00")}])
    command = ["check", "--input", exports.location, "--checked-at", "2024-01-01 10:00"]
    assert main(command) == 0
    assert (
        "all_events is stale" in caplog.text and "pageviews is stale" not in caplog.text
    )
    export(1, pageviews=[{"event_id": 1}])
    assert main(command) == 1


def test_staging_applies_settings(spark, awkward, warehouse, settings):
    settings_args = settings(
        'funnel = { prefix = "", steps = [{ event_name = "log_in", funnel_position = 2 }] }'
    )
    common_args = [
        "--input",
        awkward.location,
        "--output",
        warehouse.folder,
        "--environment",
        "prod",
    ]
    assert (
        main(["staging", *common_args, *settings_args, "--session-mode", "native"]) == 0
    )
    sessions = (
        Warehouse(spark, warehouse.folder, "staging").table("sessions_fact").read()
    )
    assert {"session_id": "bigint", "0": "bigint", "2": "bigint"}.items() <= dict(
        sessions.dtypes
    ).items()


def test_invalid_funnel_returns_nonzero_exit_code(awkward, warehouse, settings, caplog):
    settings_args = settings('funnel = { steps = [{ event_name = "log_in" }] }')
    assert (
        main(
            [
                "staging",
                "--input",
                awkward.location,
                "--output",
                warehouse.folder,
                *settings_args,
            ]
        )
        == 1
    )
    assert "needs a position" in caplog.text


def test_streaming_table_can_be_compacted_and_registered(spark, awkward, warehouse):
    assert (
        main(
            [
                "stream",
                "identity_map",
                "--input",
                awkward.location,
                "--output",
                warehouse.folder,
            ]
        )
        == 0
    )
    assert main(["compact", "--output", warehouse.folder, "--register"]) == 0
    assert_matches_sql(
        spark.table("default.identity_map"), "stream_identity_map", awkward.location
    )
    assert warehouse.table("compaction_log").read().count() == 3
