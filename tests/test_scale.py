"""Scalability checks on query plans: skew handling, predicate pushdown and column pruning."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickloom import Exports
from clickloom.jobs import all_jobs
from clickloom.operators.relational import join_lookup, filter_by_users
from clickloom.runtime import session_settings
from clickloom.sources.schemas import EVENTS, PAGEVIEWS, SESSIONS

NUM_ROWS = 90_000
NUM_PARTITIONS = 32

# A third of all rows share one user ID, have a null user ID, or are duplicates of a single row.
SKEW_SCENARIOS = {
    "account": ("id", "IF(id % 3 = 0, -1, id div 10)"),
    "nobody": ("id", "IF(id % 3 = 0, NULL, id div 10)"),
    "copies": ("IF(id % 3 = 0, 0, id)", "id div 10"),
}


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Disable automatic broadcast joins and partition coalescing so queries are planned as for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module", params=SKEW_SCENARIOS)
def skewed(request, spark, tmp_path_factory):
    row_id_expr, user_id_expr = SKEW_SCENARIOS[request.param]
    df = (
        spark.range(NUM_ROWS, numPartitions=4)
        .selectExpr(f"{row_id_expr} AS id")
        .selectExpr(
            "id AS event_id",
            f"{user_id_expr} AS user_id",
            "id AS session_id",
            "TIMESTAMP_NTZ '2024-03-01' + pmod(xxhash64(id), 400000) * INTERVAL 1 SECOND AS time",
            "'web' AS library",
            "IF(id % 2 = 0, 'view_offer', 'complete_signup') AS event_table_name",
            "TIMESTAMP_NTZ '2024-03-09' AS synced_at",
        )
    )
    exports = Exports(spark, str(tmp_path_factory.mktemp(request.param)))
    for source in (EVENTS, PAGEVIEWS, SESSIONS):
        df.to(source.schema).write.parquet(exports.path(source))
    return exports


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().executedPlan()


def collect_shuffle_stats(node):
    """Yield the bytes per partition and the row count for each shuffle in a plan."""
    if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId()), int(
            str(node.getRuntimeStatistics().rowCount().get())
        )
    children = node.children()
    child_plans = (
        [node.plan()]
        if node.nodeName().endswith("QueryStage")
        else map(children.apply, range(children.size()))
    )
    for child in child_plans:
        yield from collect_shuffle_stats(child)


def estimate_max_partition_rows(df):
    """Estimate the row count of the largest partition across all shuffles."""
    return max(
        count * max(sizes) / sum(sizes)
        for sizes, count in collect_shuffle_stats(get_final_plan(df))
        if count
    )


@pytest.mark.parametrize(
    "job",
    [
        "pageviews_sessionized",
        "sessions_native",
        "events_look_forward",
        "events_latest_session",
        "daily_traffic",
        "heaviest_users",
    ],
)
def test_shuffle_partitions_are_not_skewed(spark, skewed, job):
    assert (
        estimate_max_partition_rows(all_jobs()[job](spark, skewed.location))
        < NUM_ROWS / 8
    )


@pytest.mark.parametrize("skewed", ["account"], indirect=True)
def test_skew_check_detects_naive_per_user_window(skewed):
    previous_time = F.lag("event_time").over(
        Window.partitionBy("user_id").orderBy("event_time")
    )
    assert (
        estimate_max_partition_rows(skewed.events().select("*", previous_time))
        > NUM_ROWS / 8
    )


@pytest.mark.parametrize("skewed", ["account", "nobody"], indirect=True)
def test_lookup_join_splits_skewed_partition(spark, skewed):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_settings):
        joined_df = join_lookup(
            skewed.events(),
            skewed.pageviews().groupBy("user_id").count(),
            ["user_id"],
            "left",
        )
        assert (
            "skew=true"
            in get_final_plan(
                joined_df.groupBy("user_id").agg(F.max("event_time"), F.max("count"))
            ).toString()
        )
        filtered_df = filter_by_users(
            skewed.events(), skewed.pageviews().select("user_id").distinct()
        )
        assert "skew=true" in get_final_plan(filtered_df).toString()


def test_funnel_report_pushes_down_filters_and_prunes_columns(spark, awkward, capsys):
    all_jobs()["funnel_drop_off"](spark, awkward.location).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "In(event_table_name, [complete_signup,start_signup,submit_details,view_offer])"
        in plan
    )
    assert sorted(
        re.sub(r":\w+", "", columns)
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ) == [
        "event_id,user_id,time,event_table_name,library",
        "user_id,time,library",
    ]
