"""Use Spark task metrics to verify that a single-row refresh or micro-batch processes little data."""

from pathlib import Path

import pytest

from clickloom import Exports, run_staging
from clickloom.runtime import map_concurrently
from clickloom.sources.exports import LOAD_DATE_COLUMN
from clickloom.sources.schemas import EVENTS, FUNNEL_STEPS, MIGRATIONS, PAGEVIEWS, USERS
from clickloom.streaming import CONSUMERS
from tests.running import measured_work

NUM_ROWS = 45_000


def append_export_rows(exports, start, end):
    """Append rows with IDs in ``[start, end)`` to exports partitioned by load date. ``NUM_ROWS`` rows span 90 days."""
    df = exports.spark.range(start, end, numPartitions=4).selectExpr(
        "id AS event_id",
        "id % 9000 AS user_id",
        "user_id AS from_user_id",
        "-id - 1 AS to_user_id",
        f"TIMESTAMP_NTZ '2024-01-01' + id * (INTERVAL 90 DAYS / {NUM_ROWS}) AS time",
        "'web' AS library",
        "IF(id % 7 = 3, 'complete_signup', 'start_signup') AS event_table_name",
        "time AS synced_at",
        f"date(synced_at) AS {LOAD_DATE_COLUMN}",
    )
    for source in (EVENTS, PAGEVIEWS, MIGRATIONS):
        schema = source.schema.add(LOAD_DATE_COLUMN, "date")
        df.to(schema).write.partitionBy(LOAD_DATE_COLUMN).parquet(
            exports.path(source), mode="append"
        )


@pytest.fixture(scope="module")
def ninety_days(spark, awkward, tmp_path_factory):
    """Process 90 days of exports with a staging run and every consumer, then append one new row."""
    input_dir = tmp_path_factory.mktemp("dated")
    output_dir = str(tmp_path_factory.mktemp("state"))
    exports = Exports(spark, str(input_dir))
    for source in (USERS, FUNNEL_STEPS):
        Path(exports.path(source)).symlink_to(awkward.path(source))
    append_export_rows(exports, 0, NUM_ROWS)
    with measured_work(spark) as build_metrics:
        warehouse = run_staging(spark, exports.location, output_dir).warehouse
    map_concurrently(
        spark,
        lambda cls: cls(exports, warehouse).start().awaitTermination(),
        CONSUMERS.values(),
    )
    append_export_rows(exports, NUM_ROWS, NUM_ROWS + 1)
    return exports, warehouse, build_metrics


def test_single_user_refresh_has_minimal_shuffle_and_scans_each_table_once(
    spark, ninety_days
):
    exports, warehouse, build_metrics = ninety_days
    with measured_work(spark) as metrics:
        tables = run_staging(
            spark, exports.location, warehouse.folder, refresh_by="arrival"
        )
    stored_count = sum(tables.table(name).row_count for name in tables.settings.tables)
    assert metrics["shuffled"] < NUM_ROWS / 100
    assert (
        metrics["read"] < 1.02 * (2 * NUM_ROWS + stored_count)
        and metrics["read"] < build_metrics["read"] / 2
    )


@pytest.mark.parametrize("name", CONSUMERS)
def test_single_row_batch_reads_small_fraction_of_state(spark, ninety_days, name):
    exports, warehouse, _ = ninety_days
    with measured_work(spark) as metrics:
        CONSUMERS[name](exports, warehouse).start().awaitTermination()
    state_count = sum(
        warehouse.table(table).read().count()
        for table in warehouse.table_names()
        if table.startswith(name)
    )
    assert 0 < metrics["read"] < state_count / 20
