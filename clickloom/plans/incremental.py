"""Determine which users an incremental refresh has to rebuild.

A new pageview can extend, merge or renumber a user's earlier sessions, so a refresh rebuilds each affected user's
full history rather than individual rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.time import HOUR, MICROSECOND, interval, timestamp
from clickloom.operators.relational import (
    filter_not_null,
    filter_by_users,
    global_aggregate,
    stack,
)
from clickloom.sources import Exports, Source
from clickloom.sources.schemas import EVENTS
from clickloom.storage import materialize

_ROWS_PER_BUCKET = 32
_MAX_BUCKETS = 1 << 22


class RefreshStrategy(StrEnum):
    """How a refresh selects the users to rebuild.

    Attributes:
        EVENT_TIME: Users with an event after the watermark. Late-arriving rows are deferred until their user is next
            active.
        ARRIVAL: Users with any row loaded since the previous run. Keeps the tables identical to a full rebuild.
    """

    EVENT_TIME = "event_time"
    ARRIVAL = "arrival"


def high_water_mark(df: DataFrame, time_col: str) -> datetime | None:
    """Return the latest timestamp in ``time_col``, or ``None`` if there is none."""
    return df.agg(F.max(time_col)).first()[0]


def active_users(events_df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the distinct users with an event strictly after the watermark, or no rows if it is ``None``."""
    return (
        filter_not_null(events_df, "user_id")
        .where(F.col("event_time") > timestamp(watermark))
        .select("user_id")
        .distinct()
    )


def count_active_user_events(
    events_df: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Count each active user's ``new_events`` after the watermark and total ``history_events`` to rebuild."""
    history_df = (
        filter_by_users(events_df, active_users(events_df, watermark))
        .select("event_id", "user_id", "event_time")
        .distinct()
    )
    new_event_count = F.count_if(F.col("event_time") > timestamp(watermark))
    return history_df.groupBy("user_id").agg(
        new_event_count.alias("new_events"), F.count("*").alias("history_events")
    )


class LoadOffset(NamedTuple):
    """A source's read position: all loads before ``time``, plus the number of ``rows`` read from the load at ``time``."""

    time: datetime
    rows: int

    @property
    def end(self) -> datetime:
        """The exclusive upper bound of the load times read so far."""
        return self.time + MICROSECOND if self.rows else self.time


class ArrivalScan:
    """Find each source's latest offset and the newly active users in a single pass.

    Tables are exported one at a time, so a run may start in the middle of a load. Each source therefore has its own
    offset, and a load that has grown since its offset was recorded is reprocessed.

    Args:
        exports: The exports to scan. If read as of a given time, all earlier loads are assumed to be complete.
        since: The offsets from the previous run, by source name.
        lateness: The lookback before a source's offset within which loads still count as new.

    Attributes:
        marks: The offsets for the next run.
        has_news: Whether new data may have been loaded since the previous run.
    """

    def __init__(
        self,
        exports: Exports,
        sources: Sequence[Source],
        since: Mapping[str, LoadOffset],
        watermark: datetime | None = None,
        lateness: timedelta = timedelta(0),
    ) -> None:
        candidate_dfs = (
            _read_candidate_rows(
                exports, source, since.get(source.name), watermark, lateness
            )
            for source in sources
        )
        self._rows = stack(candidate_dfs).withColumn("count", F.lit(1))
        self._unchanged = []
        if exports.synced_before:
            self.marks = {
                source.name: LoadOffset(exports.synced_before, 0) for source in sources
            }
            self.has_news = True
            return

        if since:
            self._rows = materialize(
                self._rows.groupBy(*self._rows.columns[:-1]).count(), "arrivals"
            )
        loads_df = self._rows.groupBy("source", "synced_at", "is_marked").agg(
            F.sum("count").alias("rows")
        )
        source_stats_df = loads_df.groupBy("source").agg(
            F.max(F.struct("synced_at", "rows")), F.expr("sum(IF(is_marked, rows, 0))")
        )
        self.marks = dict(since)
        sources_to_reprocess = set()
        for source, latest_load, rows_at_offset in source_stats_df.collect():
            self.marks[source] = max(
                LoadOffset(*latest_load), since.get(source, LoadOffset(*latest_load))
            )
            if source in since and rows_at_offset > since[source].rows:
                sources_to_reprocess.add(source)
        self.has_news = bool(sources_to_reprocess) or self.marks != since
        self._unchanged = (
            [] if lateness else sorted(since.keys() - sources_to_reprocess)
        )

    def users_with_new_rows(self) -> DataFrame:
        """Return the distinct user ids, including null, with a row in a load that is new or has grown."""
        is_processed = F.col("is_marked") & F.col("source").isin(self._unchanged)
        return self._rows.where(~is_processed).select("user_id").distinct()

    def users_past_watermark(self) -> DataFrame:
        """Return the distinct users with an event after the watermark, as in :func:`active_users`."""
        return (
            filter_not_null(self._rows, "user_id")
            .where("is_active")
            .select("user_id")
            .distinct()
        )


def _read_candidate_rows(
    exports: Exports,
    source: Source,
    offset: LoadOffset | None,
    watermark: datetime | None,
    lateness: timedelta,
) -> DataFrame:
    """Read the rows loaded at or after the offset minus ``lateness``, plus all events after the watermark."""
    min_load_time = offset.time - lateness if offset else datetime.min
    is_active = F.lit(False)
    if source is EVENTS and watermark:
        is_active = F.col("event_time") > timestamp(watermark)
        df = exports.events().where(
            is_active | (F.col("synced_at") >= timestamp(min_load_time))
        )
    else:
        df = exports.since(min_load_time).read(source)
    flags = {
        "is_marked": F.col("synced_at").eqNullSafe(timestamp(offset and offset.time)),
        "is_active": is_active,
    }
    return df.withColumns(flags).select(
        F.lit(source.name).alias("source"), "synced_at", "user_id", *flags
    )


def estimate_refresh_sizes(
    events_df: DataFrame, load_cutoff: datetime, lateness_hours: Sequence[int]
) -> DataFrame:
    """Estimate the size of the refresh after ``load_cutoff``, with the watermark lowered by each of ``lateness_hours``.

    ``history_events`` is the number of events the refresh would process. ``missed_users`` counts users who have rows
    loaded since the cutoff but would not be rebuilt, because none of their events are after the watermark.
    """
    is_new = F.col("synced_at") >= timestamp(load_cutoff)
    base_watermark = global_aggregate(events_df.where(~is_new), F.max("event_time"))
    user_stats_df = (
        filter_not_null(events_df, "user_id")
        .groupBy("user_id")
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.max("event_time").alias("last_time"),
            F.max(is_new).alias("has_new_rows"),
        )
        .withColumn("ahead_of_mark", F.col("last_time") - base_watermark)
    )

    def estimate_size(hours: int) -> Column:
        is_active = F.coalesce(
            F.col("ahead_of_mark") > interval(-hours * HOUR), F.lit(False)
        )
        return F.struct(
            F.lit(hours).alias("lateness_hours"),
            F.count_if(is_active).alias("active_users"),
            F.coalesce(F.sum(F.when(is_active, F.col("events"))), F.lit(0)).alias(
                "history_events"
            ),
            F.count_if(F.col("has_new_rows") & ~is_active).alias("missed_users"),
        )

    estimates_df = user_stats_df.agg(
        F.array(*map(estimate_size, lateness_hours)).alias("sizes")
    ).select(F.inline("sizes"))
    watermark = (base_watermark - interval(HOUR) * F.col("lateness_hours")).alias(
        "watermark"
    )
    return estimates_df.select(
        "lateness_hours", watermark, "active_users", "history_events", "missed_users"
    )


def drift(stored_df: DataFrame, rebuilt_df: DataFrame, key: str) -> DataFrame:
    """Reconcile an incrementally refreshed table against a full rebuild, and return a single summary row.

    Rows are counted as ``current``, ``outdated`` (differing in any column), ``missing`` (only in the rebuild) or
    ``superfluous`` (only in the stored table). ``key`` must be unique and non-null in both tables.

    Most rows are current, so both tables are first reduced to a 64-bit checksum per small bucket of keys. Only the
    rows in buckets with mismatched checksums are shuffled and compared column by column.
    """
    row_count = stored_df.count()
    num_partitions = int(
        stored_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Use a multiple of the partition count so that each bucket maps to one file of a table distributed by its key.
    num_buckets = num_partitions * (
        min(row_count // _ROWS_PER_BUCKET, _MAX_BUCKETS) // num_partitions + 1
    )
    bucket = F.pmod(F.hash(key), F.lit(num_buckets))
    # Include null flags: Spark's hash functions skip nulls, and would miss a value that moved to an adjacent column.
    checksum = F.xxhash64(*stored_df.columns, *map(F.isnull, stored_df.columns))
    checksums_df = stack(
        df.select(bucket.alias("_bucket"), checksum.alias("checksum"))
        for df in (stored_df, rebuilt_df)
    )
    bucket_diffs_df = checksums_df.groupBy("_bucket").agg(
        F.bit_xor("checksum").alias("difference")
    )
    changed_buckets_df = F.broadcast(
        materialize(
            bucket_diffs_df.where("difference != 0").select("_bucket"),
            "changed-buckets",
        )
    )

    def select_candidates(df: DataFrame, alias: str) -> DataFrame:
        candidates_df = df.join(
            changed_buckets_df, bucket == F.col("_bucket"), "left_semi"
        )
        return candidates_df.select(key, F.struct(*stored_df.columns).alias(alias))

    joined_df = select_candidates(stored_df, "stored").join(
        select_candidates(rebuilt_df, "rebuilt"), key, "full"
    )
    return joined_df.agg(
        F.count_if(F.col("stored") != F.col("rebuilt")).alias("outdated_rows"),
        F.count_if(F.isnull("stored")).alias("missing_rows"),
        F.count_if(F.isnull("rebuilt")).alias("superfluous_rows"),
    ).select(
        (row_count - F.col("outdated_rows") - F.col("superfluous_rows")).alias(
            "current_rows"
        ),
        "*",
    )
