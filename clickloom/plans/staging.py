"""Write the staging tables in dependency order, either in full or for a subset of users."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.config import (
    DEFAULT_RULES,
    SIGNUP_FUNNEL,
    Funnel,
    SessionMode,
    SessionRules,
)
from clickloom.functions.time import parse_time
from clickloom.operators.checks import run_column_tests
from clickloom.operators.native import NATIVE_SESSION_KEY
from clickloom.operators.relational import filter_new_or_changed, filter_by_users, stack
from clickloom.operators.sessionize import generate_sessions
from clickloom.plans import incremental, models
from clickloom.sources import Exports, Source
from clickloom.sources.schemas import EVENTS, PAGEVIEWS, SESSIONS, USERS
from clickloom.storage import Layout, Table, Warehouse, materialize

EVENTS_FACT = "events_fact"
SESSIONS_FACT = "sessions_fact"
USERS_DIM = "users_dim"
ALL_TABLES = (EVENTS_FACT, SESSIONS_FACT, USERS_DIM)

_KEY_AND_TIME_COLUMNS = {
    EVENTS_FACT: ("event_id", "event_time"),
    SESSIONS_FACT: ("session_id", "session_start_time"),
    USERS_DIM: ("user_id", "last_updated"),
}
_CONVERSION_AGGREGATES = {
    EVENTS_FACT: "count_if(is_conversion_event) AS conversions",
    SESSIONS_FACT: "count_if(conversion = 1) AS conversions",
    USERS_DIM: "coalesce(sum(registration_cnt), 0) AS conversions",
}


@dataclass(frozen=True)
class StagingSettings:
    """Settings that determine the contents of the staging tables.

    Attributes:
        tables: The tables to materialize. An omitted table is computed on the fly if a downstream table needs it.
        source_for_funnel_events_only: Whether non-funnel events are written with a null ``event_source``.
    """

    mode: SessionMode = SessionMode.GENERATED
    funnel: Funnel = SIGNUP_FUNNEL
    rules: SessionRules = DEFAULT_RULES
    tables: tuple[str, ...] = ALL_TABLES
    source_for_funnel_events_only: bool = False

    def __post_init__(self) -> None:
        if unknown := set(self.tables) - set(ALL_TABLES):
            raise ValueError(f"unknown staging tables: {sorted(unknown)}")
        if EVENTS_FACT not in self.tables and SESSIONS_FACT not in self.tables:
            raise ValueError(
                "one of the fact tables must be stored, as refreshes take their watermark from it"
            )
        if self.needs_sessions and not (
            self.is_native or self.rules.id_includes_source
        ):
            raise ValueError(
                "session ids without the source collide, so they can't be the key of the sessions fact"
            )

    @property
    def is_native(self) -> bool:
        return self.mode == SessionMode.NATIVE

    @property
    def needs_sessions(self) -> bool:
        return SESSIONS_FACT in self.tables or USERS_DIM in self.tables

    @property
    def sources(self) -> list[Source]:
        """The sources required to build the configured tables."""
        requirements = (
            (EVENTS, True),
            (PAGEVIEWS, self.needs_sessions or not self.is_native),
            (SESSIONS, self.needs_sessions and self.is_native),
            (USERS, USERS_DIM in self.tables),
        )
        return [source for source, is_required in requirements if is_required]


@dataclass(frozen=True)
class StagingTables:
    """A warehouse's staging tables. Each write is validated for a unique, non-null key before it is committed."""

    warehouse: Warehouse
    settings: StagingSettings = StagingSettings()

    def table(self, name: str) -> Table:
        key, time_column = _KEY_AND_TIME_COLUMNS[name]
        # Events in native sessions don't depend on other rows, so they are upserted. Other rows are replaced per user,
        # because a rebuilt user may have fewer sessions than before and an upsert would leave stale rows behind.
        replace_by = (
            key if name == EVENTS_FACT and self.settings.is_native else "user_id"
        )
        layout = Layout(
            distribute_by=key,
            sort_by=time_column,
            replace_by=[replace_by],
            unique_key=key,
        )
        return self.warehouse.table(name, layout)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def runnable(self, selected: Iterable[str] | None) -> tuple[str, ...]:
        """Validate a selection and return it in dependency order. Raises ``ValueError`` on a missing upstream table."""
        configured = self.settings.tables
        requested = set(configured if selected is None else selected)
        if not requested or not requested <= set(configured):
            raise ValueError(f"select some of these tables: {', '.join(configured)}")
        for upstream, downstream in pairwise(
            name for name in ALL_TABLES if name in configured
        ):
            if (
                downstream in requested
                and upstream not in requested
                and not self.table(upstream).exists
            ):
                raise ValueError(
                    f"{downstream} is made from {upstream}, which hasn't been built"
                )
        return tuple(name for name in ALL_TABLES if name in requested)

    def high_water_mark(self, selected: Sequence[str] = ALL_TABLES) -> datetime | None:
        """Return the latest event time or session start of the first selected fact table, as recorded at write time."""
        fact_tables = [
            name
            for name in (EVENTS_FACT, SESSIONS_FACT)
            if name in self.settings.tables
        ]
        return parse_time(
            self.table(min(fact_tables, key=lambda name: name not in selected)).greatest
        )

    def build(
        self,
        exports: Exports,
        users: DataFrame | None = None,
        run: int | None = None,
        selected: Sequence[str] = ALL_TABLES,
    ) -> StagingTables:
        """Build the tables from ``exports``, aggregating each one's counts from the newly written upstream rows.

        Args:
            users: If given, only these distinct users are rebuilt, from their full history; other rows are unchanged.
            run: The run number. Tables that have already committed this run are skipped.
            selected: The tables to write. Other materialized tables are read from storage.
        """
        return self.build_from(exports.read, users, run, selected)

    def build_from(
        self,
        source_reader: Callable[[Source], DataFrame],
        users: DataFrame | None = None,
        run: int | None = None,
        selected: Sequence[str] = ALL_TABLES,
    ) -> StagingTables:
        """Like :meth:`build`, but read sources with ``source_reader``, which must use business column names."""
        settings = self.settings
        funnel, rules = settings.funnel, settings.rules
        unselected = set(settings.tables) - set(selected)

        def apply_user_filter(df: DataFrame) -> DataFrame:
            return df if users is None else filter_by_users(df, users)

        def read(source: Source) -> DataFrame:
            return apply_user_filter(source_reader(source))

        def store(name: str, df: DataFrame) -> DataFrame:
            return (
                apply_user_filter(self.read(name))
                if name in unselected
                else self._store(name, df, users, run)
            )

        if settings.is_native:
            events = models.build_native_events_fact(read(EVENTS), funnel)
        else:
            generated = generate_sessions(
                read(PAGEVIEWS), rules, models.SESSION_ATTRIBUTES
            )
            if settings.needs_sessions and unselected.isdisjoint(
                [EVENTS_FACT, SESSIONS_FACT]
            ):
                generated = materialize(
                    generated.drop("pageview_count"), "sessions", compression="zstd"
                )
            events = models.build_events_fact(read(EVENTS), generated, funnel, rules)
        if settings.source_for_funnel_events_only:
            events = models.with_funnel_sources_only(events, funnel)
        events = store(EVENTS_FACT, events)
        if not settings.needs_sessions:
            return self

        if settings.is_native:
            sessions = models.build_native_sessions_fact(
                read(SESSIONS), read(PAGEVIEWS), events, funnel, rules
            )
        else:
            sessions = models.sessions_fact(generated, events, funnel)
        if USERS_DIM in settings.tables and USERS_DIM in selected:
            store(
                USERS_DIM,
                models.build_users_dim(
                    read(USERS), store(SESSIONS_FACT, sessions), funnel
                ),
            )
        elif SESSIONS_FACT in selected:
            store(SESSIONS_FACT, sessions)
        return self

    def relabel(self, run: int | None = None) -> StagingTables:
        """Rewrite all three tables for the configured funnel using only stored rows, without re-sessionizing."""
        funnel = self.settings.funnel
        key = NATIVE_SESSION_KEY if self.settings.is_native else ["session_id"]
        events = self._store(
            EVENTS_FACT, models.label_events(self.read(EVENTS_FACT), funnel), None, run
        )
        sessions = self.read(SESSIONS_FACT).select(
            *models.SESSION_COLUMNS, *models.SESSION_ATTRIBUTES
        )
        sessions = self._store(
            SESSIONS_FACT,
            models.sessions_fact(sessions, events, funnel, key=key),
            None,
            run,
        )
        self._store(
            USERS_DIM,
            models.build_users_dim(self.read(USERS_DIM), sessions, funnel),
            None,
            run,
        )
        return self

    def summary(self) -> DataFrame:
        """Return one row per stored table with its last run and its row, distinct user and conversion counts."""

        def summarize_table(name: str, _: str) -> DataFrame:
            table = self.table(name)
            count_exprs = (
                "count(*) AS row_count",
                "count(DISTINCT user_id) AS user_count",
            )
            metrics = table.read().selectExpr(
                *count_exprs, _CONVERSION_AGGREGATES[name]
            )
            return metrics.select(F.lit(table.batch).cast("int").alias("last_run"), "*")

        return self._per_table(summarize_table)

    def step_counts(self) -> DataFrame:
        """Union the stored sessions and users into a funnel-independent schema, with step counts as an array."""
        counts_array = F.array(*self.settings.funnel.columns).cast("array<bigint>")
        sessions = self.read(SESSIONS_FACT).withColumn(
            "has_events", F.isnotnull("conversion_cnt")
        )
        user_event_flags = sessions.groupBy("user_id").agg(
            F.max("has_events").alias("has_events")
        )
        users = (
            self.read(USERS_DIM)
            .join(user_event_flags, "user_id", "left")
            .withColumn("session_id", F.lit(None))
        )
        inputs = [
            (SESSIONS_FACT, sessions, "conversion"),
            (USERS_DIM, users, "registration_cnt"),
        ]
        return stack(
            df.select(
                F.lit(name).alias("table_name"),
                "user_id",
                "session_id",
                F.when(F.col("has_events"), counts_array).alias("step_counts"),
                F.col(conversion_column).cast("bigint").alias("converting_sessions"),
            )
            for name, df, conversion_column in inputs
        )

    def key_tests(self) -> DataFrame:
        """Run not-null and uniqueness tests on each table's key, as read back from storage."""
        return self._per_table(
            lambda name, key: run_column_tests(self.read(name), key, unique=True)
        )

    def drift(self, exports: Exports) -> DataFrame:
        """Compare the stored tables with a full rebuild in a temporary warehouse, returning one row per table."""
        rebuilt = StagingTables(Warehouse.open(exports.spark), self.settings).build(
            exports
        )
        return self._per_table(
            lambda name, key: incremental.drift(
                self.read(name), rebuilt.read(name), key
            )
        )

    def _per_table(self, build_report: Callable[[str, str], DataFrame]) -> DataFrame:
        return stack(
            build_report(name, _KEY_AND_TIME_COLUMNS[name][0]).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name in self.settings.tables
        )

    def _store(
        self, name: str, df: DataFrame, users: DataFrame | None, run: int | None
    ) -> DataFrame:
        """Write ``df`` if the table is materialized, and return the cheapest DataFrame for reading those rows."""
        if name not in self.settings.tables:
            return df
        table = self.table(name)
        if users is None:
            return table.overwrite(df, batch=run).read()
        if "user_id" in table.layout.replace_by:
            return table.replace(df, users, batch=run).last_written()
        changes = filter_new_or_changed(
            df, filter_by_users(table.read(), users), table.layout.unique_key
        )
        return filter_by_users(table.upsert(changes, batch=run).read(), users)
