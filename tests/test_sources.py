from datetime import datetime

import pytest

from clickloom import Exports
from clickloom.functions.time import DAY
from clickloom.jobs import sessions
from clickloom.plans import loading
from clickloom.sources import SchemaMismatch, schemas
from clickloom.streaming import IdentityMap
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.example import at


def rewrite_export(exports, source, output_dir, *columns):
    rewritten_exports = Exports(exports.spark, str(output_dir))
    exports.raw(source).selectExpr(*columns).write.parquet(
        rewritten_exports.path(source)
    )
    return rewritten_exports


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        (["* EXCEPT (library)"], "library is missing"),
        (
            ["* EXCEPT (time)", "string(time) AS time"],
            "time is string, not timestamp_ntz",
        ),
    ],
)
def test_load_fails_on_missing_column_or_type_mismatch(
    awkward, warehouse, tmp_path, columns, problem
):
    with pytest.raises(SchemaMismatch, match=problem):
        loading.load_sources(
            rewrite_export(awkward, schemas.EVENTS, tmp_path, *columns), warehouse
        )
    assert warehouse.table_names() == []


def test_report_rejects_export_with_missing_column(spark, awkward, tmp_path):
    invalid_exports = rewrite_export(
        awkward, schemas.PAGEVIEWS, tmp_path, "* EXCEPT (library)", "library AS lib"
    )
    with pytest.raises(SchemaMismatch, match="library is missing"):
        sessions.sessions_generated(spark, invalid_exports.location)


def test_missing_optional_column_defaults_to_null(awkward, tmp_path):
    legacy_exports = rewrite_export(
        awkward, schemas.USERS, tmp_path, "* EXCEPT (bets_approved)", "1 AS extra"
    )
    users = legacy_exports.validate([schemas.USERS]).users()
    assert users.columns == awkward.users().columns
    assert users.where("bets_approved IS NOT NULL").isEmpty()


def test_partition_column_is_readable_in_batch_but_not_streaming(
    spark, awkward, tmp_path
):
    events = awkward.raw(schemas.EVENTS).where("library IN ('web', 'ios')")
    partitioned = Exports(spark, str(tmp_path))
    events.selectExpr("*", "1 AS shard").write.partitionBy("shard", "library").parquet(
        partitioned.path(schemas.EVENTS)
    )
    assert_same_rows(partitioned.raw(schemas.EVENTS), events)
    with pytest.raises(SchemaMismatch, match="library is missing"):
        partitioned.stream(schemas.EVENTS)


def test_exports_can_be_read_from_catalog_tables(spark, awkward, warehouse):
    spark.sql("CREATE SCHEMA tracker LOCATION {home}", home=warehouse.path("tracker"))
    for name in ("user_migrations", "view_offer"):
        spark.catalog.createTable(
            f"tracker.{name}", f"{awkward.location}/{name}.parquet", "parquet"
        )
    exports = Exports(spark, "catalog:tracker").validate([schemas.MIGRATIONS])
    assert_same_rows(exports.migrations(), awkward.migrations())
    assert_same_rows(
        exports.event_table("view_offer"), awkward.event_table("view_offer")
    )

    consumer = IdentityMap(exports, warehouse)
    consumer.start().awaitTermination()
    assert_matches_sql(consumer.result(), "stream_identity_map", awkward.location)


def test_exports_can_be_filtered_by_load_time(export):
    first_load = datetime(2024, 1, 2)
    second_load = datetime(2024, 1, 3)
    exports = export(
        all_events=[
            {"event_id": 1, "synced_at": first_load},
            {"event_id": 2, "synced_at": second_load},
        ]
    )
    assert [
        (file.first_load, file.last_load) for file in exports.files(schemas.EVENTS)
    ] == [(first_load, second_load)]
    assert_same_rows(exports.since(second_load).events().select("event_id"), [(2,)])
    assert_same_rows(exports.as_of(second_load).events().select("event_id"), [(1,)])


def test_load_quarantines_incomplete_rows_and_is_idempotent(export, warehouse):
    valid_row = {"event_id": 1, "user_id": 5, "time": at("10:00"), "library": " web"}
    exports = export(
        all_events=[
            valid_row,
            valid_row,
            {"event_id": 2, "user_id": 5},
            {"event_id": 3},
            {"event_id": 3},
        ]
    )
    for _ in range(2):
        report = loading.load_sources(exports, warehouse)
    assert_same_rows(report.where("rows_read > 0"), [("all_events", 5, 2, 2, 1)])
    clean_df, rejected_df = (
        warehouse.table(f"all_events_{suffix}").read()
        for suffix in ("clean", "rejected")
    )
    assert_same_rows(
        clean_df.select("event_id", "event_time", "event_source"),
        [(1, at("10:00"), " web")],
    )
    expected_reasons = [(2, "missing event_time"), (3, "missing user_id, event_time")]
    assert_same_rows(rejected_df.select("event_id", "reject_reason"), expected_reasons)


def test_compaction_merges_daily_load_files_and_preserves_rows(export, warehouse):
    rows = [
        {
            "event_id": n,
            "time": at("10:00") - n * DAY,
            "synced_at": at("12:00") + n % 5 * DAY,
        }
        for n in range(20)
    ]
    events = export(all_events=rows * 2).events()
    loading.store_daily_loads(events, warehouse, "events")
    for _ in range(2):
        assert_same_rows(
            loading.compact_table(warehouse, "events").read(), events.distinct()
        )
    assert_same_rows(
        warehouse.table(loading.COMPACTION_LOG).read(),
        [("events", 5, 1), ("events", 1, 1)],
    )
