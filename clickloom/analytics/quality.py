"""Data quality checks on the exports: keys, freshness, reconciliation, arrival lag and volume anomalies."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import source_or_unknown
from clickloom.functions.time import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    calendar_date,
    interval,
    micros_between,
)
from clickloom.operators import checks
from clickloom.operators.ordered import MergeableAggregate, compute_peak_concurrency
from clickloom.operators.quantiles import compute_exact_percentiles
from clickloom.operators.relational import (
    filter_not_null,
    join_lookup,
    global_aggregate,
    stack,
    top_n,
)
from clickloom.runtime import map_concurrently
from clickloom.sources import Exports, Source
from clickloom.sources.schemas import EVENTS, PAGEVIEWS, SESSIONS, TRACKER_SOURCES
from clickloom.storage import materialize

LAG_THRESHOLDS = {"over_2_hours": 2 * HOUR, "over_1_day": DAY, "over_7_days": 7 * DAY}


def run_source_tests(exports: Exports) -> DataFrame:
    """Run every declared not-null and uniqueness test against the raw source tables."""
    return stack(
        _with_source_table(
            source,
            checks.run_column_tests(
                exports.raw(source), column, unique=column == source.unique
            ),
        )
        for source in TRACKER_SOURCES
        for column in source.not_null
    )


def find_duplicate_keys(exports: Exports) -> DataFrame:
    """Return the keys that fail a uniqueness test. A ``version_count`` of 1 indicates an exact redelivery.

    Duplicates are detected on the key column first, so only their rows need a full-row comparison.
    """

    def find_source_duplicates(source: Source) -> DataFrame:
        df = filter_not_null(exports.raw(source), source.unique).withColumnRenamed(
            source.unique, "key_value"
        )
        duplicate_keys = materialize(
            df.groupBy("key_value").count().where("count > 1").drop("count"),
            "repeated-keys",
        )
        versions = (
            join_lookup(df, duplicate_keys, ["key_value"], "left_semi")
            .groupBy(*df.columns)
            .count()
        )
        aggregates = F.sum("count").alias("row_count"), F.count("*").alias(
            "version_count"
        )
        return _with_source_table(
            source, versions.groupBy("key_value").agg(*aggregates)
        )

    return stack(
        map_concurrently(
            exports.spark,
            find_source_duplicates,
            [source for source in TRACKER_SOURCES if source.unique],
        )
    )


def profile_sources(exports: Exports) -> DataFrame:
    """Run :func:`profile_columns` on every raw source."""
    return stack(
        _with_source_table(source, profile_columns(exports.raw(source)))
        for source in TRACKER_SOURCES
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and top value frequency over the deduplicated rows.

    String columns also report ``top_value``, ``max_bytes`` and the count of empty or "null" placeholders.
    All columns are profiled in a single scan, and values are pre-aggregated before they are shuffled.
    """
    unpivoted = df.distinct().select(
        F.posexplode(F.array(*(F.col(name).cast("string") for name in df.columns)))
    )
    value_counts = (
        unpivoted.toDF("place", "value")
        .groupBy("place", "value")
        .agg(F.count("*").alias("rows"))
    )
    # Add a zero-count row per column so that the columns of an empty table still appear in the profile.
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS place", "0L AS rows"
    )
    metrics = {
        "row_count": "sum(rows)",
        "null_count": "sum(IF(value IS NULL, rows, 0))",
        "distinct_count": "count(value)",
        "top_count": "max(IF(value IS NULL, 0, rows))",
    }
    string_metrics = {
        "top_value": "min_by(value, struct(value IS NULL, -rows, value))",
        "max_bytes": "bigint(max(octet_length(value)))",
        "placeholder_count": "sum(IF(lower(trim(value)) IN ('', 'null'), rows, 0))",
    }
    aggregates = (
        F.expr(expr).alias(name) for name, expr in (metrics | string_metrics).items()
    )
    is_string = F.lit([dtype == "string" for _, dtype in df.dtypes])[F.col("place")]
    return (
        stack([value_counts, zero_counts])
        .groupBy("place")
        .agg(*aggregates)
        .select(
            F.lit(df.columns)[F.col("place")].alias("column_name"),
            *metrics,
            *(F.when(is_string, F.col(name)).alias(name) for name in string_metrics),
        )
    )


def source_freshness(
    exports: Exports, checked_at: datetime, max_age: timedelta = DAY
) -> DataFrame:
    """Return the age of each source's latest row, with a warning status if it exceeds ``max_age``."""
    return stack(
        _with_source_table(
            source,
            checks.check_freshness(
                exports.raw(source), source.freshness_column, checked_at, max_age
            ),
        )
        for source in TRACKER_SOURCES
    )


def count_orphans(exports: Exports) -> DataFrame:
    """For each foreign key, count the rows and distinct keys that have no match in the parent source."""

    def check_foreign_key(source: Source, column: str, parent: Source) -> DataFrame:
        child_df = (
            exports.raw(source)
            .select(*dict.fromkeys([*source.row_key, *source.refers_to]))
            .distinct()
        )
        key_counts = child_df.groupBy(F.col(column).alias("value")).agg(
            F.count("*").alias("uses")
        )
        parent_keys = (
            exports.raw(parent)
            .selectExpr(f"{parent.unique} AS value", "true AS known")
            .distinct()
        )
        is_orphan = "value IS NOT NULL AND known IS NULL"
        return key_counts.join(parent_keys, "value", "left").selectExpr(
            f"'{column}' AS column_name",
            "coalesce(sum(uses), 0) AS row_count",
            "coalesce(sum(uses) FILTER (WHERE value IS NULL), 0) AS null_rows",
            f"coalesce(sum(uses) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
            f"count_if({is_orphan}) AS orphan_keys",
        )

    return stack(
        _with_source_table(source, check_foreign_key(source, column, parent))
        for source in TRACKER_SOURCES
        for column, parent in source.refers_to.items()
    )


def find_discrepancies(events: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile ``events`` against the per-event tables and return the mismatched event ids.

    The ``problem`` column is ``differing``, ``only_in_table`` or ``only_in_all_events``.
    """
    compare_cols = ["event_id", "user_id", "session_id", "event_time", "event_source"]
    tagged_dfs = [
        events.where(F.col("event_name").isin(*tables)).selectExpr(
            "event_name", *compare_cols, "false AS in_table"
        )
    ]
    tagged_dfs += [
        df.select(
            F.lit(name).alias("event_name"),
            *compare_cols,
            F.lit(True).alias("in_table"),
        )
        for name, df in tables.items()
    ]
    versions = stack(tagged_dfs).groupBy("event_name", *compare_cols)
    match_flags = versions.agg(
        F.max("in_table").alias("in_table"),
        F.expr("max(in_table) = min(in_table) AS alone"),
    )
    problem = F.when(F.count("*") > 1, "differing").when(
        F.max("in_table"), "only_in_table"
    )
    unmatched_by_id = match_flags.where("alone").groupBy(
        F.col("event_name").alias("source_table"), "event_id"
    )
    return unmatched_by_id.agg(problem.otherwise("only_in_all_events").alias("problem"))


def summarize_reconciliation(
    discrepancies: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each table's matching event ids and its :func:`find_discrepancies` results by problem type."""
    id_counts = [
        df.agg(F.count_distinct("event_id").alias("ids")).withColumn(
            "source_table", F.lit(name)
        )
        for name, df in tables.items()
    ]
    problem = F.col("problem")
    return (
        stack([discrepancies, *id_counts])
        .groupBy("source_table")
        .agg(
            (F.sum("ids") - F.count_if(problem != "only_in_all_events")).alias(
                "matching"
            ),
            *(
                F.count_if(problem == kind).alias(kind)
                for kind in ("differing", "only_in_table", "only_in_all_events")
            ),
        )
    )


def profile_arrival_lag(exports: Exports) -> DataFrame:
    """Compute arrival lag statistics per table and library. The 99th percentile is exact."""

    def compute_lags(source: Source) -> DataFrame:
        (key,) = source.row_key
        return filter_not_null(exports.raw(source), "time").select(
            F.col(key).alias("row_id"),
            source_or_unknown("library").alias("library"),
            micros_between("time", "synced_at").alias("lag"),
        )

    def count_if(condition: Column) -> MergeableAggregate:
        return MergeableAggregate(F.sum, condition.cast("int"))

    lag = F.col("lag")
    aggregates = {
        "row_count": count_if(F.lit(True)),
        "early_rows": count_if(lag < 0),
        **{
            name: count_if(lag > threshold // MICROSECOND)
            for name, threshold in LAG_THRESHOLDS.items()
        },
        "max_lag_micros": MergeableAggregate(F.max, lag),
    }
    lags = stack(
        _with_source_table(source, compute_lags(source))
        for source in (EVENTS, PAGEVIEWS, SESSIONS)
    )
    return compute_exact_percentiles(
        lags, ["source_table", "library"], "lag", {"p99_lag_micros": 99}, aggregates
    )


def heaviest_users(events: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top users by event count, with metrics that help identify shared accounts and bots."""
    valid_events = filter_not_null(events, "user_id", "event_time").select(
        "event_id", "user_id", "session_id", "event_time"
    )
    counts = materialize(
        valid_events.groupBy("user_id").agg(
            F.count_distinct("event_id").alias("event_count")
        ),
        "user-sizes",
    )
    top_users = top_n(
        counts, [F.desc("event_count"), F.asc("user_id")], limit, "user_rank"
    )

    # The broadcast side has at most `limit` rows.
    top_user_events = valid_events.join(
        F.broadcast(top_users.select("user_id")), "user_id"
    ).distinct()
    event_time = F.col("event_time")
    peaks = compute_peak_concurrency(
        top_user_events,
        ["user_id"],
        event_time,
        event_time + interval(MINUTE),
        "peak_per_minute",
    )
    activity_stats = top_user_events.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("native_sessions"),
        F.count_distinct(calendar_date(event_time)).alias("active_days"),
    )
    event_share = F.col("event_count") / global_aggregate(counts, F.sum("event_count"))
    ranked = top_users.select(
        "user_id", "user_rank", "event_count", event_share.alias("event_share")
    )
    return ranked.join(activity_stats, "user_id").join(peaks, "user_id")


def detect_volume_anomalies(
    events: DataFrame,
    history_days: int = 15,
    mad_threshold: int = 5,
    max_difference: int = 10,
) -> DataFrame:
    """Return the days on which an event's count is an outlier relative to its trailing median.

    An outlier differs by more than ``mad_threshold`` median absolute deviations and by more than ``max_difference``.
    ``history_days`` should be odd, so that the median is one of the counts.

    A day can only be anomalous if it or its trailing window has events. Each count is therefore exploded to the
    days whose window includes it, which avoids a cross join of all event names and dates.
    """
    counts = (
        filter_not_null(events, "event_name", "event_time")
        .groupBy("event_name", calendar_date("event_time").alias("day"))
        .agg(F.count_distinct("event_id").alias("events"))
    )
    counts = materialize(counts, "daily-counts")
    start_date = global_aggregate(counts, F.min("day") + history_days)
    end_date = global_aggregate(counts, F.max("day"))

    def median(values: Column) -> Column:
        return F.get(F.sort_array(values), history_days // 2)

    difference = F.abs(F.col("event_count") - F.col("baseline"))
    return (
        counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(history_days))))
        .groupBy("event_name", F.date_add("day", "age").alias("event_date"))
        .agg(
            F.expr("sum(IF(age = 0, events, 0)) AS event_count"),
            F.expr("collect_list(events) FILTER (WHERE age > 0) AS history"),
        )
        .where(F.col("event_date").between(start_date, end_date))
        .withColumn(
            "history",
            F.concat(
                "history", F.array_repeat(F.lit(0), history_days - F.size("history"))
            ),
        )
        .withColumn("baseline", median(F.col("history")))
        .withColumn(
            "spread",
            median(F.transform("history", lambda x: F.abs(x - F.col("baseline")))),
        )
        .where(
            (difference > F.col("spread") * mad_threshold)
            & (difference > max_difference)
        )
        .withColumn("direction", F.expr("IF(event_count > baseline, 'up', 'down')"))
        .drop("history")
    )


def _with_source_table(source: Source, df: DataFrame) -> DataFrame:
    return df.select(F.lit(source.name).alias("source_table"), "*")
