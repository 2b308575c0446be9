"""Consumers of the event stream."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import (
    funnel_position,
    is_conversion,
    is_funnel_event,
    source_or_unknown,
)
from clickloom.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    format_time,
    interval,
    latest_of,
    parse_time,
    timestamp,
)
from clickloom.operators.nearby import aggregate_in_time_range
from clickloom.operators.ordered import MergeableAggregate
from clickloom.operators.relational import (
    filter_not_null,
    join_lookup,
    filter_by_users,
    stack,
)
from clickloom.plans.incremental import high_water_mark
from clickloom.plans.loading import get_rejected_rows
from clickloom.plans.models import EVENT_COLUMNS, label_events
from clickloom.sources.schemas import EVENTS
from clickloom.streaming.consumer import (
    Consumer,
    append_new_rows,
    get_dates_in_range,
    upsert_aggregates,
    read_partitions_since,
)


@dataclass(frozen=True)
class EventIngest(Consumer):
    """Appends deduplicated, labelled events to ``ingested_events``.

    Events with a null user ID or event time go to ``rejected_events``.
    """

    name = "ingested_events"
    sources = (EVENTS,)

    late_after: timedelta = DAY

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_events = label_events(
            filter_not_null(batch_df, "user_id", "event_time").select(
                *EVENT_COLUMNS, "synced_at"
            ),
            self.funnel,
        )
        valid_events = valid_events.withColumn(
            "is_late",
            F.col("synced_at") > F.col("event_time") + interval(self.late_after),
        )
        append_new_rows(self.by_date(self.name), valid_events, ["event_id"], batch_id)
        append_new_rows(
            self.by_date("rejected_events"),
            get_rejected_rows(batch_df, EVENTS),
            ["event_id"],
            batch_id,
        )

    def result(self) -> DataFrame:
        return super().result().drop("synced_at")


@dataclass(frozen=True)
class FunnelHourly(Consumer):
    """Counts events and conversions per hour for every position of every funnel in the ``funnel_steps`` table."""

    name = "funnel_hourly"
    sources = (EVENTS,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_not_null(stream, "event_time").select(
            "event_id", "event_name", "event_time", "synced_at"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        steps = self.exports.funnel_steps()
        funnel_events = join_lookup(batch_df, steps, ["event_name"], "left_semi")
        new_events = append_new_rows(
            self.by_date(f"{self.name}_events"), funnel_events, ["event_id"], batch_id
        )
        counts = join_lookup(new_events, steps, ["event_name"]).select(
            floor_time("event_time", HOUR).alias("hour_start"),
            "funnel_name",
            "funnel_position",
            F.lit(1).alias("event_count"),
            F.col("is_conversion").cast("int").alias("conversion_count"),
        )
        table = self.by_date(
            self.name,
            "hour_start",
            replace_by=["hour_start", "funnel_name", "funnel_position"],
        )
        upsert_aggregates(
            table, counts, {"event_count": F.sum, "conversion_count": F.sum}, batch_id
        )


@dataclass(frozen=True)
class FunnelProgress(Consumer):
    """Tracks each user's furthest step, their earliest time at each step, and whether those times are in order."""

    name = "funnel_progress"
    sources = (EVENTS,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        funnel_events = filter_not_null(stream, "user_id", "event_time").where(
            is_funnel_event("event_name", self.funnel)
        )
        position = funnel_position("event_name", self.funnel).alias("funnel_position")
        return funnel_events.select(
            "event_id", "user_id", "event_time", position, "synced_at"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = append_new_rows(
            self.by_date(f"{self.name}_events"), batch_df, ["event_id"], batch_id
        )
        time_columns = {
            position: f"{self.funnel.column(position)}_time"
            for position in self.funnel.positions
        }
        progress = new_events.selectExpr(
            "user_id",
            "funnel_position AS furthest_step",
            "1 AS funnel_events",
            *(
                f"IF(funnel_position = {position}, event_time, NULL) AS `{name}`"
                for position, name in time_columns.items()
            ),
        )
        aggregations = {"furthest_step": F.max, "funnel_events": F.sum} | dict.fromkeys(
            time_columns.values(), F.min
        )
        table = self.by_user(self.name, replace_by=["user_id"])
        upsert_aggregates(
            table,
            progress,
            aggregations,
            batch_id,
            derive={"in_order": _are_steps_in_order(time_columns)},
        )


def _are_steps_in_order(time_columns: dict[int, str]) -> Column:
    """Return whether the timestamps of all steps up to the furthest are non-null and non-decreasing."""
    num_steps = F.array_position(
        F.lit(list(time_columns)), F.col("furthest_step")
    ).cast("int")
    step_times = F.slice(F.array(*time_columns.values()), 1, num_steps)
    return step_times == F.sort_array(F.array_compact(step_times))


@dataclass(frozen=True)
class ActiveUsers(Consumer):
    """Computes exact distinct user and event counts per source over sliding windows, with no cutoff for late events."""

    name = "active_users_by_period"
    sources = (EVENTS,)

    slide: timedelta = 10 * MINUTE
    slides_per_period: int = 3

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_not_null(stream, "user_id", "event_time").select(
            "event_id",
            "user_id",
            source_or_unknown("event_source").alias("library"),
            floor_time("event_time", self.slide).alias("slide_start"),
            "synced_at",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        period_key = ["period_start", "library"]
        new_events = append_new_rows(
            self.by_date(f"{self.name}_events"), batch_df, ["event_id"], batch_id
        )
        period_starts = [
            F.col("slide_start") - interval(offset * self.slide)
            for offset in range(self.slides_per_period)
        ]
        activity = (
            new_events.groupBy("slide_start", "library", "user_id")
            .agg(F.count("*").alias("event_count"))
            .withColumn("period_start", F.explode(F.array(*period_starts)))
        )
        membership_key = [*period_key, "user_id"]
        membership_table = self.by_date(f"{self.name}_members", "period_start")
        new_users = append_new_rows(
            membership_table, activity.select(*membership_key), membership_key, batch_id
        )
        counts = stack(
            [
                new_users.selectExpr(*period_key, "1 AS active_users"),
                activity.select(*period_key, "event_count"),
            ]
        )
        table = self.by_date(self.name, "period_start", replace_by=period_key)
        upsert_aggregates(
            table, counts, {"active_users": F.sum, "event_count": F.sum}, batch_id
        )


@dataclass(frozen=True)
class AbandonmentAlerts(Consumer):
    """Emits an alert for each funnel start with no conversion by its deadline, and retracts it if one arrives late.

    A deadline expires once any event has a later event time. Processing time is not used, so replays are deterministic.
    """

    name = "abandonment_alerts"
    sources = (EVENTS,)

    time_allowed: timedelta = DAY

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_events = filter_not_null(stream, "user_id", "event_time")
        return valid_events.select(
            "event_id", "user_id", "event_name", "event_time", "synced_at"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_start_event = (
            funnel_position("event_name", self.funnel) == self.funnel.start_position
        )
        is_conversion_event = is_conversion("event_name", self.funnel)
        events_table = self.by_date(f"{self.name}_events", "event_time")
        new_events = append_new_rows(
            events_table,
            batch_df.where(is_start_event | is_conversion_event),
            ["event_id"],
            batch_id,
        )
        alerts_table = self.table(self.name, replace_by=["event_id"])
        previous_watermark = parse_time(alerts_table.notes.get("latest_time"))
        watermark = latest_of(
            previous_watermark, high_water_mark(batch_df, "event_time")
        )

        # Evaluate a start event when its deadline expires, and again whenever a nearby event arrives for the same user.
        event_time = F.col("event_time")
        timeout = interval(self.time_allowed)
        is_expired = is_start_event & (event_time < timestamp(watermark) - timeout)
        if previous_watermark is None:
            candidates = events_table.read().where(is_expired)
        else:
            was_expired = event_time < timestamp(previous_watermark) - timeout
            recent_events = read_partitions_since(
                events_table, previous_watermark - self.time_allowed
            )
            lookback_events = events_table.read_around(
                get_dates_in_range(new_events, "event_time", back=self.time_allowed)
            )
            starts_to_recheck = filter_by_users(
                lookback_events.where(is_expired & was_expired),
                new_events.select("user_id").distinct(),
            )
            candidates = stack(
                [recent_events.where(is_expired & ~was_expired), starts_to_recheck]
            )
        candidates = (
            self.table(f"{self.name}_due")
            .overwrite(candidates.select("event_id", "user_id", event_time), batch_id)
            .read()
        )

        conversions = events_table.read_around(
            get_dates_in_range(candidates, "event_time", on=self.time_allowed)
        ).where(is_conversion_event)
        aggregations = {"converted_at": MergeableAggregate(F.min, "event_time")}
        evaluated = aggregate_in_time_range(
            candidates,
            conversions,
            ["user_id"],
            "event_time",
            self.time_allowed,
            aggregations,
            look_ahead=True,
        )
        abandoned = evaluated.where("converted_at IS NULL").select(
            "event_id",
            "user_id",
            event_time.alias("started_at"),
            (event_time + timeout).alias("deadline"),
        )
        alerts_table.replace(
            abandoned,
            keys=candidates,
            batch=batch_id,
            notes={"latest_time": format_time(watermark)},
        )
