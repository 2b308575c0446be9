"""Sessionize pageviews by inactivity timeout.

Time is bucketed into *cells* as wide as the source's session timeout. No gap within a cell can exceed the timeout,
so a user's pageviews in one cell always share a session and are pre-aggregated to one *span* before any sorting.
Only the spans go through a window partitioned by user and source. Each partition has at most one row per cell (288
a day with a five-minute timeout), however many pageviews a shared account or a bot sends. The same bound applies to
sessions, so other jobs can safely use plain windows over a user's sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.config import DEFAULT_RULES, SessionRules
from clickloom.functions.columns import ColumnLike
from clickloom.functions.labels import session_timeout, source_or_unknown
from clickloom.functions.time import epoch_seconds, micros_between, time_bucket
from clickloom.operators.relational import filter_not_null, join_lookup

# A timeline is one user's activity on one source. Sessions never cross timelines.
TIMELINE_KEY = ["user_id", "session_source"]
CELL_KEY = [*TIMELINE_KEY, "cell"]


def generate_sessions(
    pageviews_df: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return one row per session, with the ``attributes`` of its first pageview.

    Columns: ``session_id``, ``user_id``, ``session_source``, ``session_index``, ``session_start_time``,
    ``session_end_time``, ``session_look_forward``, ``pageview_count``, ``first_pageview_id`` and the attributes.
    """
    return build_sessions_from_spans(
        build_pageview_spans(pageviews_df, rules, attributes), rules, attributes
    )


def sessionize(
    pageviews_df: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per sessionized pageview, with its inactivity gap, session start flag and session-level columns.

    Args:
        extra_cols: Additional pageview columns to keep.
    """
    deduplicated_df = (
        filter_sessionizable_pageviews(pageviews_df)
        .withColumnRenamed("session_id", "native_session_id")
        .select(
            "pageview_id",
            *TIMELINE_KEY,
            "native_session_id",
            "pageview_source",
            "pageview_time",
            *extra_cols,
        )
        .distinct()
        .withColumn("cell", get_time_cell("pageview_time", rules))
    )
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("pageview_time", "pageview_id")
    previous_time = F.coalesce(
        F.lag("pageview_time").over(cell_window), "time_before_cell"
    )
    is_same_session = F.col("pageview_time") <= F.col(
        "previous_time"
    ) + session_timeout("session_source", rules)
    return (
        deduplicated_df.join(_cells_with_session_end(pageviews_df, rules), CELL_KEY)
        .withColumn("previous_time", previous_time)
        .select(
            "pageview_id",
            *TIMELINE_KEY,
            "native_session_id",
            _build_session_id(rules).alias("session_id"),
            "session_index",
            "pageview_source",
            "pageview_time",
            micros_between("previous_time", "pageview_time").alias("gap_micros"),
            F.when(is_same_session, 0).otherwise(1).alias("session_start_flag"),
            "session_end_time",
            epoch_seconds("session_end_time").alias("session_end_epoch"),
            look_forward(rules).alias("session_look_forward"),
            "last_pageview_id",
            *extra_cols,
        )
    )


def get_time_cell(
    time_col: ColumnLike, rules: SessionRules, source_col: ColumnLike = "session_source"
) -> Column:
    """Return the cell that contains ``time_col``, using the source's session timeout as the bucket width."""
    return time_bucket(time_col, session_timeout(source_col, rules))


def look_forward(rules: SessionRules) -> Column:
    """Return the latest timestamp at which a pageview would still extend the session."""
    return F.col("session_end_time") + session_timeout("session_source", rules)


def filter_sessionizable_pageviews(pageviews_df: DataFrame) -> DataFrame:
    """Keep pageviews with a non-null user and timestamp, and add their ``session_source``."""
    valid_df = filter_not_null(pageviews_df, "user_id", "pageview_time")
    return valid_df.withColumn("session_source", source_or_unknown("pageview_source"))


def build_pageview_spans(
    pageviews_df: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    attributes: Sequence[str] = (),
    by: Sequence[str] = (),
    has_copies: bool = True,
) -> DataFrame:
    """Aggregate pageviews to one span per timeline, cell and value of ``by``. Duplicate pageviews are counted once.

    A span has ``session_start_time``, ``session_end_time``, ``pageview_count`` and ``first_pageview``, a struct of
    the earliest pageview's time, id and ``attributes``. Spark prunes any of these that are unused downstream.

    Args:
        has_copies: Whether the input may contain duplicates. Pass ``False`` for deduplicated input to save a shuffle.
    """
    count_fn = F.count_distinct if has_copies else F.count
    return (
        filter_sessionizable_pageviews(pageviews_df)
        .groupBy(
            *TIMELINE_KEY, get_time_cell("pageview_time", rules).alias("cell"), *by
        )
        .agg(
            F.min("pageview_time").alias("session_start_time"),
            F.max("pageview_time").alias("session_end_time"),
            count_fn("pageview_id").alias("pageview_count"),
            F.min(F.struct("pageview_time", "pageview_id", *attributes)).alias(
                "first_pageview"
            ),
        )
    )


def merge_spans(spans_df: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Merge spans that are within the session timeout of each other into one span per ``session_index``.

    Spans may overlap, so stored sessions can be merged with the spans of newly arrived pageviews.
    """
    aggregates = F.sum("pageview_count").alias("pageview_count"), F.min(
        "first_pageview"
    ).alias("first_pageview")
    return (
        _with_session_index(spans_df, rules)
        .groupBy(*TIMELINE_KEY, "session_index")
        .agg(*span_bounds_aggregates(), *aggregates)
    )


def build_sessions_from_spans(
    spans_df: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Build the output of :func:`generate_sessions` from pageviews that are already aggregated to spans."""
    return _apply_session_numbering(merge_spans(spans_df, rules), rules).select(
        _build_session_id(rules).alias("session_id"),
        *TIMELINE_KEY,
        "session_index",
        "session_start_time",
        "session_end_time",
        look_forward(rules).alias("session_look_forward"),
        "pageview_count",
        F.col("first_pageview.pageview_id").alias("first_pageview_id"),
        *(f"first_pageview.{name}" for name in attributes),
    )


def with_session_id(
    df: DataFrame, spans_df: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Add the generated ``session_id`` by inner joining ``df`` to the spans on timeline and ``cell``.

    Both inputs may have any number of rows per cell.
    """
    cells_df = _apply_session_numbering(
        _with_session_index(
            spans_df.groupBy(*CELL_KEY).agg(*span_bounds_aggregates()), rules
        ),
        rules,
    )
    return join_lookup(
        df,
        cells_df.select(*CELL_KEY, _build_session_id(rules).alias("session_id")),
        CELL_KEY,
    )


def shorten_session_ids(df: DataFrame) -> DataFrame:
    """Encode ``session_id`` without its ``user_id`` prefix, if it has one, to reduce shuffle size."""
    user_id = F.col("user_id").cast("string")
    session_id = F.col("session_id")
    short_id = F.concat(F.lit("+"), F.substr(session_id, F.length(user_id) + 1))
    full_id = F.concat(F.lit("="), session_id)
    return df.withColumn(
        "session_id",
        F.when(session_id.startswith(user_id), short_id).otherwise(full_id),
    )


def restore_session_ids(df: DataFrame) -> DataFrame:
    """Undo :func:`shorten_session_ids`."""
    prefix = F.when(
        F.col("session_id").startswith("+"), F.col("user_id").cast("string")
    ).otherwise("")
    return df.withColumn(
        "session_id", F.concat(prefix, F.substr("session_id", F.lit(2)))
    )


def span_bounds_aggregates() -> list[Column]:
    """Return aggregate expressions for the start and end time of a group of spans."""
    return [
        F.min("session_start_time").alias("session_start_time"),
        F.max("session_end_time").alias("session_end_time"),
    ]


def number_islands(
    spans_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end: Column,
    output_col: str,
) -> DataFrame:
    """Number each key's groups of overlapping spans from 1 (gaps and islands). Both span bounds are inclusive."""
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start_flag = F.when(F.col(start_col) <= max_previous_end, 0).otherwise(1)
    return spans_df.withColumn(output_col, island_start_flag).withColumn(
        output_col, F.sum(output_col).over(key_window)
    )


def _with_session_index(spans_df: DataFrame, rules: SessionRules) -> DataFrame:
    return number_islands(
        spans_df,
        TIMELINE_KEY,
        "session_start_time",
        look_forward(rules),
        "session_index",
    )


def _cells_with_session_end(pageviews_df: DataFrame, rules: SessionRules) -> DataFrame:
    timeline_window = Window.partitionBy(*TIMELINE_KEY).orderBy("session_start_time")
    session_window = Window.partitionBy(*TIMELINE_KEY, "session_index")
    cells_df = (
        filter_sessionizable_pageviews(pageviews_df)
        .groupBy(*TIMELINE_KEY, get_time_cell("pageview_time", rules).alias("cell"))
        .agg(
            F.min("pageview_time").alias("session_start_time"),
            F.max("pageview_time").alias("session_end_time"),
            F.max(F.struct("pageview_time", "pageview_id")).alias("last_pageview"),
        )
        .withColumn("time_before_cell", F.lag("session_end_time").over(timeline_window))
    )
    return _apply_session_numbering(_with_session_index(cells_df, rules), rules).select(
        *CELL_KEY,
        "time_before_cell",
        "session_index",
        F.max("session_end_time").over(session_window).alias("session_end_time"),
        F.max("last_pageview")
        .over(session_window)["pageview_id"]
        .alias("last_pageview_id"),
    )


def _apply_session_numbering(df: DataFrame, rules: SessionRules) -> DataFrame:
    if rules.first_pageview_starts_session:
        return df
    return df.where("session_index > 1").withColumn(
        "session_index", F.col("session_index") - 1
    )


def _build_session_id(rules: SessionRules) -> Column:
    parts = (
        [*TIMELINE_KEY, "session_index"]
        if rules.id_includes_source
        else ["user_id", "session_index"]
    )
    return F.concat_ws("_", *parts)
