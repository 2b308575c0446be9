"""Numbered staging runs that can be interrupted at any point and resumed.

A run writes its active users and its plan, then its tables, and finally its run log entry. Steps that are already
committed are skipped, so a restart completes the interrupted run with its original inputs, even if the events fact has
since advanced the watermark or new loads have arrived.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.config import (
    DEFAULT_RULES,
    SIGNUP_FUNNEL,
    Funnel,
    SessionMode,
    SessionRules,
)
from clickloom.functions.time import DAY, EPOCH, format_time, parse_time, timestamp
from clickloom.operators.relational import global_aggregate
from clickloom.plans.incremental import ArrivalScan, LoadOffset, RefreshStrategy
from clickloom.plans.staging import (
    ALL_TABLES,
    EVENTS_FACT,
    SESSIONS_FACT,
    USERS_DIM,
    StagingSettings,
    StagingTables,
)
from clickloom.sources import Exports
from clickloom.storage import Journal, Warehouse

RUN_LOG = "run_log"
ACTIVE_USERS = "active_users"

_COUNT_COLUMNS = {
    EVENTS_FACT: "events_stored",
    SESSIONS_FACT: "sessions_stored",
    USERS_DIM: "users_stored",
}
_PLAN_TIME_FIELDS = ("synced_before", "watermark")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunPlan:
    """The parameters of a run, persisted before it modifies any staging table.

    Attributes:
        selected: The tables to write.
        synced_before: The exclusive upper bound on the load time of the rows to read.
        marks: The load offset of each source at the start of the run.
        refresh_by: The strategy for selecting active users; ``None`` if all rows are rewritten.
        watermark: Users with an event after this event time count as active.
        relabels: Whether the run applies a new funnel to the stored rows instead of reading the exports.
    """

    number: int
    settings: str
    selected: Sequence[str]
    synced_before: datetime
    marks: Mapping[str, LoadOffset]
    refresh_by: RefreshStrategy | None = None
    watermark: datetime | None = None
    relabels: bool = False

    @property
    def is_full(self) -> bool:
        return self.refresh_by is None

    def to_record(self) -> dict[str, Any]:
        marks = {
            source: (format_time(time), row_count)
            for source, (time, row_count) in self.marks.items()
        }
        return (
            asdict(self)
            | {name: format_time(getattr(self, name)) for name in _PLAN_TIME_FIELDS}
            | {"marks": marks}
        )

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> RunPlan:
        marks = {
            source: LoadOffset(parse_time(ts), row_count)
            for source, (ts, row_count) in record["marks"].items()
        }
        return cls(
            **{
                **record,
                **{name: parse_time(record[name]) for name in _PLAN_TIME_FIELDS},
                "marks": marks,
            }
        )


class StagingRunner:
    """Keeps a warehouse's staging tables up to date with an export directory.

    Args:
        lateness: The allowed lateness, subtracted from the watermark or load offsets to include late-arriving rows.
        selected: The tables to run, by default all. Other tables are left unchanged and read from storage as needed.
            A skipped table misses that run's active users, so its next run is a full refresh.
    """

    def __init__(
        self,
        exports: Exports,
        tables: StagingTables,
        refresh_by: RefreshStrategy = RefreshStrategy.EVENT_TIME,
        lateness: timedelta = timedelta(0),
        selected: Iterable[str] | None = None,
    ) -> None:
        self.exports = exports
        self.tables = tables
        self.refresh_by = refresh_by
        self.lateness = lateness
        self.selected = tables.runnable(selected)
        self._plans = Journal(exports.spark, tables.warehouse.path("_runs"))
        self._log = tables.warehouse.table(RUN_LOG)

    @property
    def count(self) -> int:
        """The number of runs started."""
        return self._plans.length

    @property
    def has_these_settings(self) -> bool:
        """Whether the latest run, completed or not, used the same settings as ``tables``."""
        last_plan = self._last_plan()
        return last_plan is not None and last_plan.settings == repr(
            self.tables.settings
        )

    def rebuild(self, synced_before: datetime | None = None) -> StagingRunner:
        """Run a full refresh, abandoning any interrupted run. Required after a settings change."""
        self._carry_out(self._plan_build(synced_before))
        return self

    def catch_up(self, load_times: Iterable[datetime | None]) -> StagingRunner:
        """Resume any interrupted run, then run once per load time, oldest first, skipping those with no new data.

        Each run reads the rows loaded before its load time, all of which must have arrived. ``None`` reads all
        available rows; a load that is still in progress is reprocessed by the next run.
        """
        self._resume()
        for load_time in load_times:
            last_plan = self._last_plan()
            if last_plan is None or not all(
                self.tables.table(name).holds(last_plan.number)
                for name in self.selected
            ):
                self.rebuild(load_time)
            elif load_time is None or load_time > last_plan.synced_before:
                if plan := self._plan_refresh(last_plan, load_time):
                    self._carry_out(plan)
        return self

    def relabel(self, previous: Funnel) -> StagingRunner:
        """Migrate stored tables from the ``previous`` funnel to the configured one, without reading the exports."""
        if not self.has_these_settings:
            last_plan = self._last_plan()
            expected = replace(self.tables.settings, funnel=previous)
            if (
                last_plan is None
                or last_plan.settings != repr(expected)
                or expected.source_for_funnel_events_only
            ):
                raise ValueError(
                    "only tables that differ in the funnel alone, and have all sources, can be relabelled"
                )
            if not all(
                self.tables.table(name).holds(last_plan.number) for name in ALL_TABLES
            ):
                raise ValueError(
                    "bring all three tables up to date before changing the funnel"
                )
            self._record(
                last_plan.marks,
                last_plan.synced_before,
                selected=ALL_TABLES,
                relabels=True,
            )
        self._resume()
        return self

    def log(self) -> DataFrame:
        """Return one row per completed run with its load cutoff, watermark, active user count and table row counts."""
        return self._log.read()

    def _last_plan(self) -> RunPlan | None:
        return RunPlan.from_record(self._plans.latest) if self._plans.latest else None

    def _resume(self) -> None:
        if last_plan := self._last_plan():
            if not self.has_these_settings:
                raise ValueError(
                    "the stored tables were built with other settings; run a full refresh"
                )
            if not self._log.holds(last_plan.number):
                self._carry_out(last_plan)

    def _plan_build(self, synced_before: datetime | None) -> RunPlan:
        arrivals = ArrivalScan(
            self.exports.as_of(synced_before), self.tables.settings.sources, since={}
        )
        return self._record(arrivals.marks, synced_before, selected=self.selected)

    def _plan_refresh(
        self, last_plan: RunPlan, synced_before: datetime | None
    ) -> RunPlan | None:
        by_arrival = self.refresh_by == RefreshStrategy.ARRIVAL
        watermark = None if by_arrival else self._watermark(last_plan)
        exports = self.exports.as_of(synced_before)
        sources = self.tables.settings.sources
        arrivals = ArrivalScan(
            exports, sources, last_plan.marks, watermark, self.lateness * by_arrival
        )
        if not arrivals.has_news:
            return None
        active_users = (
            arrivals.users_with_new_rows()
            if by_arrival
            else arrivals.users_past_watermark()
        )
        self.tables.warehouse.table(ACTIVE_USERS).overwrite(active_users)
        plan_fields = {
            "selected": self.selected,
            "refresh_by": self.refresh_by,
            "watermark": watermark,
        }
        return self._record(arrivals.marks, synced_before, **plan_fields)

    def _record(
        self,
        marks: Mapping[str, LoadOffset],
        synced_before: datetime | None,
        **plan_fields: Any,
    ) -> RunPlan:
        plan = RunPlan(
            number=self._plans.length + 1,
            settings=repr(self.tables.settings),
            synced_before=synced_before
            or max((offset.end for offset in marks.values()), default=EPOCH),
            marks=marks,
            **plan_fields,
        )
        self._plans.append(plan.to_record())
        return plan

    def _watermark(self, last_plan: RunPlan) -> datetime | None:
        mark = self.tables.high_water_mark(self.selected)
        if mark is None:
            logger.warning(
                "the stored tables hold no time, so nobody is active; run a full refresh to fill them"
            )
            return None
        if mark - last_plan.synced_before > DAY:
            logger.warning(
                "a wrong clock has moved the watermark to %s, hiding active users; refresh by arrival",
                mark,
            )
        return mark - self.lateness

    def _carry_out(self, plan: RunPlan) -> None:
        active_users = (
            None if plan.is_full else self.tables.warehouse.table(ACTIVE_USERS).read()
        )
        if plan.relabels:
            self.tables.relabel(plan.number)
        else:
            self.tables.build(
                self.exports.as_of(plan.synced_before),
                active_users,
                plan.number,
                plan.selected,
            )
        self._log.append_line(self._log_line(plan, active_users), batch=plan.number)
        logger.info(
            "finished run %d, which covers the loads before %s",
            plan.number,
            plan.synced_before,
        )

    def _log_line(
        self, plan: RunPlan, active_users: DataFrame | None
    ) -> dict[str, Column]:
        counts = {
            "active_users": (
                F.lit(None)
                if active_users is None
                else global_aggregate(active_users, F.count("*"))
            )
        }
        counts |= {
            column: F.lit(self.tables.table(name).row_count)
            for name, column in _COUNT_COLUMNS.items()
        }
        return {
            "run": F.lit(plan.number),
            "is_full": F.lit(plan.is_full),
            "synced_before": timestamp(plan.synced_before),
            "watermark": timestamp(plan.watermark),
        } | {name: count.cast("bigint") for name, count in counts.items()}


def run_staging(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    environment: str = "dev",
    session_mode: SessionMode | str = SessionMode.GENERATED,
    funnel: Funnel | Iterable[Mapping[str, Any]] = SIGNUP_FUNNEL,
    full_refresh: bool = False,
    rules: SessionRules = DEFAULT_RULES,
    tables: Iterable[str] = ALL_TABLES,
    select: Iterable[str] | None = None,
    source_for_funnel_events_only: bool = False,
    refresh_by: RefreshStrategy | str = RefreshStrategy.EVENT_TIME,
    lateness: timedelta = timedelta(0),
    load_times: Iterable[datetime | None] = (None,),
) -> StagingTables:
    """Update the events fact, sessions fact and users dimension. This is the entry point for scheduled jobs.

    The first call builds the tables and later calls refresh them incrementally, resuming any interrupted run.

    Args:
        input_dir: The directory containing the tracker's exports.
        output_dir: The warehouse directory.
        environment: ``prod`` or ``production`` writes to the ``staging`` namespace, any other value to ``default``.
        session_mode: Whether to generate sessions from pageviews or use the tracker's native sessions.
        funnel: A funnel, or its steps as records. Missing or duplicate names and missing positions are rejected.
        full_refresh: Rebuild everything in the first run instead of refreshing incrementally.
        tables: The tables materialized in this warehouse.
        select: The subset of ``tables`` to run. The rest are left unchanged; downstream tables read them from storage.
        source_for_funnel_events_only: Whether non-funnel events are written with a null ``event_source``.
        refresh_by: Whether active users are selected by event time or by arrival time.
        lateness: The allowed lateness, subtracted from the watermark to include late-arriving rows.
        load_times: One cutoff per run; each run reads the rows loaded before it. ``None`` reads all available rows.
    """
    funnel = funnel if isinstance(funnel, Funnel) else Funnel.from_records(funnel)
    table_names = tuple(sorted(set(tables)))
    settings = StagingSettings(
        SessionMode(session_mode),
        funnel,
        rules,
        table_names,
        source_for_funnel_events_only,
    )
    staging = StagingTables(Warehouse.open(spark, output_dir, environment), settings)
    exports = Exports(spark, input_dir).validate(settings.sources)
    runner = StagingRunner(
        exports, staging, RefreshStrategy(refresh_by), lateness, select
    )
    load_times = iter(load_times)
    if full_refresh:
        runner.rebuild(next(load_times, None))
    runner.catch_up(load_times)
    return staging
