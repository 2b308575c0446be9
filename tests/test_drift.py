"""Tests for drift detection between a stored table and a full rebuild, and for their shuffle volume."""

from clickloom.operators.sessionize import restore_session_ids, shorten_session_ids
from clickloom.plans.incremental import drift
from clickloom.storage import Layout
from tests.comparing import assert_same_rows
from tests.running import measured_work

NUM_ROWS = 40_000


def test_drift_shuffles_only_rows_near_differences(spark, warehouse):
    before = spark.range(NUM_ROWS).selectExpr(
        "id", "'a' AS one", "string(NULL) AS other"
    )
    after = spark.range(3, NUM_ROWS + 2).selectExpr(
        "id", "IF(id = 9, NULL, 'a') AS one", "IF(id = 9, 'a', NULL) AS other"
    )
    stored = warehouse.store("stored", before, Layout(distribute_by="id"))
    rebuilt = warehouse.store("rebuilt", after, Layout(distribute_by="id"))
    with measured_work(spark) as metrics:
        actual = drift(stored, rebuilt, "id").first().asDict()
    assert actual == {
        "current_rows": NUM_ROWS - 4,
        "outdated_rows": 1,
        "missing_rows": 2,
        "superfluous_rows": 3,
    }
    assert metrics["shuffled"] < NUM_ROWS / 8


def test_drift_counts_all_rows_of_disjoint_tables(spark):
    df = spark.range(100).selectExpr("id", "id AS value")
    assert_same_rows(
        drift(df, df.selectExpr("id", "-1 - id AS value"), "id"), [(0, 100, 0, 0)]
    )
    assert_same_rows(drift(df.limit(0), df, "id"), [(0, 0, 100, 0)])
    assert_same_rows(drift(df, df.limit(0), "id"), [(0, 0, 0, 100)])


def test_shortened_session_ids_round_trip(spark):
    ids = [
        (1234, "1234_web_1"),
        (-5, "-5_2"),
        (7, "+8"),
        (7, "7"),
        (7, ""),
        (7, None),
        (None, "=x"),
    ]
    shortened_df = shorten_session_ids(
        spark.createDataFrame(ids, "user_id long, session_id string")
    )
    assert shortened_df.first()["session_id"] == "+_web_1"
    assert_same_rows(restore_session_ids(shortened_df), ids)
