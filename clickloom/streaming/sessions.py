"""Consumers that sessionize the pageview stream and attribute events to pageviews."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import funnel_position, session_timeout, is_funnel_event
from clickloom.functions.time import (
    DAY,
    calendar_date,
    dates_between,
    format_time,
    interval,
    latest_of,
    parse_time,
    timestamp,
)
from clickloom.operators.attribution import attach_preceding_pageview
from clickloom.operators.relational import (
    filter_not_null,
    join_lookup,
    filter_by_users,
    stack,
)
from clickloom.operators.sessionize import (
    TIMELINE_KEY,
    get_time_cell,
    look_forward,
    merge_spans,
    filter_sessionizable_pageviews,
    build_pageview_spans,
    build_sessions_from_spans,
)
from clickloom.plans import models
from clickloom.sources.schemas import EVENTS, PAGEVIEWS
from clickloom.storage import Notes
from clickloom.streaming.consumer import (
    Consumer,
    append_new_rows,
    get_dates_in_range,
    read_partitions_since,
)

_PUBLISHED_SESSION_COLUMNS = (
    "user_id",
    "session_source AS library",
    "session_start_time",
    "session_end_time",
)

logger = logging.getLogger(__name__)


def merge_pageviews_into_sessions(
    consumer: Consumer,
    table_name: str,
    pageviews: DataFrame,
    batch_id: int,
    attributes: Sequence[str] = (),
) -> None:
    """Merge new, deduplicated pageviews into a sessions table, reading and replacing only nearby sessions.

    A session has one row for each ``day`` on which a pageview could be merged into it, so it can be found from that
    day's partition regardless of its duration.
    """
    rules = consumer.rules
    table = consumer.by_date(
        table_name, "day", replace_by=[*TIMELINE_KEY, "session_start_time", "day"]
    )
    lookback_time = F.col("session_start_time") - session_timeout(
        "session_source", rules
    )

    def explode_by_day(sessions: DataFrame) -> DataFrame:
        return sessions.withColumn(
            "day", F.explode(dates_between(lookback_time, look_forward(rules)))
        )

    spans = build_pageview_spans(pageviews, rules, attributes, has_copies=False)
    superseded = None
    if table.exists:
        dated_pageviews = filter_sessionizable_pageviews(pageviews).withColumn(
            "day", calendar_date("pageview_time")
        )
        bounds = F.min("pageview_time").alias("earliest"), F.max("pageview_time").alias(
            "latest"
        )
        daily_bounds = dated_pageviews.groupBy(*TIMELINE_KEY, "day").agg(*bounds)
        overlaps_batch = (F.col("latest") >= lookback_time) & (
            F.col("earliest") <= look_forward(rules)
        )
        affected_sessions = (
            join_lookup(
                table.read_around(dated_pageviews),
                daily_bounds,
                [*TIMELINE_KEY, "day"],
                "left_semi",
                overlaps_batch,
            )
            .drop("day")
            .distinct()
        )
        spans = stack([spans, affected_sessions])
        superseded = explode_by_day(affected_sessions)
    table.replace(
        explode_by_day(merge_spans(spans, rules).drop("session_index")),
        superseded,
        batch_id,
    )


@dataclass(frozen=True)
class CurrentSessions(Consumer):
    """Maintains all sessions, including open ones. A late pageview extends or merges adjacent sessions."""

    name = "current_sessions"
    sources = (PAGEVIEWS,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_pageviews = filter_not_null(stream, "user_id", "pageview_time")
        return valid_pageviews.select(
            "pageview_id",
            "user_id",
            "pageview_source",
            "pageview_time",
            "landing_page",
            "synced_at",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_pageviews = append_new_rows(
            self.by_date(f"{self.name}_pageviews"), batch_df, ["pageview_id"], batch_id
        )
        merge_pageviews_into_sessions(
            self, self.name, new_pageviews, batch_id, ["landing_page"]
        )

    def result(self) -> DataFrame:
        sessions = (
            super().result().where(F.col("day") == calendar_date("session_start_time"))
        )
        first_pageview_columns = (
            "first_pageview.pageview_id AS first_pageview_id",
            "first_pageview.landing_page",
        )
        return sessions.selectExpr(
            *_PUBLISHED_SESSION_COLUMNS, *first_pageview_columns, "pageview_count"
        )


@dataclass(frozen=True)
class ClosedSessions(Consumer):
    """Appends each session once, when it can no longer change. Loads should arrive in ``synced_at`` order.

    If an out-of-order load contains pageviews from a period whose sessions are already published, they go to
    ``overtaken_pageviews`` with a warning; a published session is never split or updated.

    Attributes:
        late_after: Allowed lateness. Pageviews that exceed it go to ``late_pageviews`` and are excluded from sessions.
        close_after: A session closes when the latest pageview is this far past its look-forward time. The load time
            must also be ``late_after`` past it, so that clock skew can't close a session early.
    """

    name = "closed_sessions"
    sources = (PAGEVIEWS,)

    late_after: timedelta = DAY
    close_after: timedelta = 2 * DAY

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Odd commit IDs are reserved for finish(), which may run between any two batches.
        if self.table(self.name).holds(2 * batch_id):
            return
        is_late = F.col("synced_at") > F.col("pageview_time") + interval(
            self.late_after
        )
        is_eligible = F.isnotnull("user_id") & ~is_late
        append_new_rows(
            self.by_date("late_pageviews"),
            batch_df.where(is_late),
            ["pageview_id"],
            batch_id,
        )
        on_time_pageviews = batch_df.where(is_eligible).select(
            "pageview_id", "user_id", "pageview_source", "pageview_time", "synced_at"
        )
        new_pageviews = append_new_rows(
            self.by_date(f"{self.name}_pageviews"),
            on_time_pageviews,
            ["pageview_id"],
            batch_id,
        )
        merge_pageviews_into_sessions(
            self,
            f"{self.name}_days",
            self._without_overtaken(new_pageviews, batch_id),
            batch_id,
        )

        batch_max_times = batch_df.agg(
            F.max(F.when(is_eligible, F.col("pageview_time"))), F.max("synced_at")
        ).first()
        latest_time, latest_load = map(
            latest_of, batch_max_times, map(self._mark, ("latest_time", "latest_load"))
        )
        cutoff = None
        if latest_time:
            complete_before = min(latest_load, self.awaited_from or latest_load)
            cutoff = min(
                latest_time - self.close_after, complete_before - self.late_after
            )
        watermarks = {
            "latest_time": format_time(latest_time),
            "latest_load": format_time(latest_load),
        }
        self._close(cutoff, 2 * batch_id, watermarks)

    def finish(self) -> None:
        """Close the sessions that were only waiting for further loads."""
        if latest_time := self._mark("latest_time"):
            self._close(
                latest_time - self.close_after, self.table(self.name).batch | 1, {}
            )

    def open_sessions(self) -> DataFrame:
        """Return the sessions that haven't been published yet."""
        closed_before = self._mark("closed_before")
        session_days = read_partitions_since(
            self.warehouse.table(f"{self.name}_days"), closed_before
        )
        look_forward_time = look_forward(self.rules)
        return session_days.where(
            (F.col("day") == calendar_date(look_forward_time))
            & (look_forward_time >= timestamp(closed_before or datetime.min))
        )

    def _mark(self, name: str) -> datetime | None:
        return parse_time(self.table(self.name).notes.get(name))

    def _without_overtaken(self, pageviews: DataFrame, batch_id: int) -> DataFrame:
        closed_before = self._mark("closed_before")
        is_out_of_order = F.col("pageview_time") < timestamp(
            closed_before or datetime.min
        )
        if closed_before and (count := pageviews.where(is_out_of_order).count()):
            logger.warning(
                "%d pageviews came out of load order, after their sessions were published",
                count,
            )
            self.by_date("overtaken_pageviews").append(
                pageviews.where(is_out_of_order), batch_id
            )
        return pageviews.where(~is_out_of_order)

    def _close(self, cutoff: datetime | None, commit_id: int, metadata: Notes) -> None:
        """Publish the open sessions whose look-forward time is before ``cutoff``."""
        cutoff = latest_of(cutoff, self._mark("closed_before"))
        sessions_to_close = self.open_sessions().where(
            look_forward(self.rules) < timestamp(cutoff)
        )
        sessions_to_close = sessions_to_close.where(
            F.col("day") <= calendar_date(timestamp(cutoff))
        )
        published = sessions_to_close.selectExpr(
            *_PUBLISHED_SESSION_COLUMNS, "pageview_count"
        )
        self.table(self.name).append(
            published, commit_id, {**metadata, "closed_before": format_time(cutoff)}
        )


@dataclass(frozen=True)
class SessionsFactRefresh(Consumer):
    """Recomputes sessions and their funnel counts for the users in each batch, so the result matches a full build.

    History is stored in two tables partitioned by user: one for events and one for pageviews aggregated into spans.
    """

    name = "streamed_sessions_fact"
    sources = (PAGEVIEWS, EVENTS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_rows = filter_not_null(stream, "user_id").where(
            "pageview_time IS NOT NULL OR event_time IS NOT NULL"
        )
        return valid_rows.select(
            "pageview_id",
            "pageview_source",
            "pageview_time",
            *models.SESSIONLESS_EVENT_COLUMNS,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        users = (
            self.table(f"{self.name}_users")
            .overwrite(batch_df.select("user_id").distinct(), batch_id)
            .read()
        )

        def append_and_read_history(suffix: str, new_rows: DataFrame) -> DataFrame:
            return filter_by_users(
                self.by_user(f"{self.name}_{suffix}")
                .append(new_rows, batch_id)
                .read_around(users),
                users,
            )

        # Redelivered pageviews don't change span boundaries, and the fact table doesn't count pageviews.
        spans = append_and_read_history(
            "spans", build_pageview_spans(batch_df, self.rules, has_copies=False)
        )
        events = append_and_read_history(
            "events",
            filter_not_null(batch_df, "event_id")
            .select(*models.SESSIONLESS_EVENT_COLUMNS)
            .distinct(),
        )
        sessions = build_sessions_from_spans(spans, self.rules).drop(
            "pageview_count", "first_pageview_id"
        )
        sessions = (
            self.table(f"{self.name}_rebuilt").overwrite(sessions, batch_id).read()
        )
        events = models.build_events_fact(events, sessions, self.funnel, self.rules)
        sessions_fact = models.sessions_fact(
            sessions, events, self.funnel, attributes=()
        )
        self.table(self.name, replace_by=["user_id"]).replace(
            sessions_fact, users, batch_id
        )


@dataclass(frozen=True)
class EventPageviews(Consumer):
    """Matches each funnel event to its preceding pageview, and updates the match when a closer pageview arrives."""

    name = "event_pageviews"
    sources = (PAGEVIEWS, EVENTS)

    attributes: tuple[str, ...] = ("landing_page", "view_controller")

    def prepare(self, stream: DataFrame) -> DataFrame:
        activity = stream.where(
            F.isnotnull("pageview_id") | is_funnel_event("event_name", self.funnel)
        ).select(
            "user_id",
            F.coalesce("pageview_source", "event_source").alias("source"),
            F.coalesce("pageview_time", "event_time").alias("time"),
            "event_id",
            funnel_position("event_name", self.funnel).alias("funnel_position"),
            "pageview_id",
            *self.attributes,
        )
        return filter_not_null(activity, "user_id", "source", "time")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        history_table = self.by_date(f"{self.name}_history", "time").append(
            batch_df, batch_id
        )
        new_rows = history_table.last_written()
        # New rows can affect events up to one session timeout away, whose pageviews can be another timeout earlier.
        margin = 2 * max(self.rules.web_gap, self.rules.other_gap)
        history = history_table.read_around(
            get_dates_in_range(new_rows, "time", back=margin, on=margin)
        )

        time_bucket = get_time_cell("time", self.rules, "source")
        affected_buckets = new_rows.select(
            "user_id",
            "source",
            F.explode(F.array(time_bucket, time_bucket + 1)).alias("cell"),
        ).distinct()
        events = join_lookup(
            filter_not_null(history, "event_id").withColumn("cell", time_bucket),
            affected_buckets,
            affected_buckets.columns,
            "left_semi",
        )
        events = events.selectExpr(
            "event_id",
            "funnel_position",
            "user_id",
            "source AS event_source",
            "time AS event_time",
        )
        pageviews = filter_not_null(history, "pageview_id").selectExpr(
            "*", "source AS pageview_source", "time AS pageview_time"
        )
        matches = attach_preceding_pageview(
            events.distinct(), pageviews, self.rules, self.attributes
        )
        matches = matches.select(
            "event_id",
            "funnel_position",
            "pageview_id",
            *self.attributes,
            "delay_micros",
        )
        self.table(self.name, replace_by=["event_id"]).upsert(matches, batch_id)
