"""Tests for the joins that dominate the runtime when refreshing many users with long histories."""

import pytest

from clickloom.operators.checks import DataQualityError, validate_primary_key
from clickloom.operators.relational import join_lookup, filter_by_users
from clickloom.runtime import session_settings
from tests.comparing import assert_same_rows
from tests.running import measured_work

ADDED, KEPT = 1_100_000, 100_000


def test_primary_key_validation_shuffles_each_new_key_once(spark, warehouse):
    new_df = warehouse.store("added", spark.range(ADDED))
    existing_df = spark.range(ADDED, ADDED + KEPT)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured_work(spark) as metrics:
        assert validate_primary_key(new_df, existing_df, "id", "id", "things") == (
            ADDED + KEPT,
            str(ADDED + KEPT - 1),
        )
    assert metrics["shuffled"] < 1.01 * (ADDED + KEPT)


@pytest.mark.parametrize("breaking", [ADDED, 0, None])
def test_primary_key_validation_detects_single_duplicate_or_null_key(spark, breaking):
    new_df = spark.range(ADDED).union(spark.createDataFrame([(breaking,)], "id long"))
    with pytest.raises(DataQualityError):
        validate_primary_key(
            new_df, spark.range(ADDED, ADDED + KEPT), "id", "id", "things"
        )


def test_user_lookup_uses_single_join_key_and_distinguishes_null_from_zero(
    spark, capsys
):
    df = spark.createDataFrame([(None,), (0,), (1,)], "user_id long")
    for user_id, unmatched_id in [(None, 0), (0, None)]:
        users = spark.createDataFrame([(user_id,)], "user_id long").hint("broadcast")
        assert_same_rows(filter_by_users(df, users), [(user_id,)])
        assert_same_rows(
            join_lookup(df, users, ["user_id"], "left_anti"), [(unmatched_id,), (1,)]
        )
    filter_by_users(df, users).explain()
    (exchange,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "HashedRelationBroadcastMode" in line
    )
    assert "isnull" not in exchange
