"""Jobs that load the sources, and build, refresh and compact the staging tables."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.analytics.configured import get_catalog_funnel
from clickloom.analytics.identity import resolve_canonical_ids
from clickloom.config import SessionMode
from clickloom.functions.time import DAY, calendar_date
from clickloom.jobs.options import DEFAULTS, Options
from clickloom.plans import history, incremental, loading, models, stitching
from clickloom.plans.incremental import RefreshStrategy
from clickloom.plans.runs import RUN_LOG, StagingRunner, run_staging
from clickloom.plans.staging import (
    ALL_TABLES,
    EVENTS_FACT,
    SESSIONS_FACT,
    USERS_DIM,
    StagingSettings,
    StagingTables,
)
from clickloom.sources import Exports

LATENESS_HOURS = (0, 1, 24, 72, 168)

_FACTS = (EVENTS_FACT, SESSIONS_FACT)
_SESSION_TIMES = ("session_start_time", "session_end_time")


def staging_run(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build all three tables from the initial load, refresh them with the remaining rows, and return a summary."""
    return (
        _build_and_refresh_all(spark, input_dir, options, RefreshStrategy.EVENT_TIME)
        .summary()
        .drop("last_run")
    )


def staging_run_by_arrival(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build all three tables, then refresh every user with a newly loaded row, to capture all late-arriving data."""
    return (
        _build_and_refresh_all(spark, input_dir, options, RefreshStrategy.ARRIVAL)
        .summary()
        .drop("last_run")
    )


def staging_run_selected(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build all three tables from the initial load, fully refresh only events and users, and summarize all three."""
    options = replace(options, output_dir=options.warehouse(spark).folder)
    if not options.warehouse(spark).table(RUN_LOG).exists:
        _run_pipeline(spark, input_dir, options, load_times=[options.first_load])
    needs_rebuild = (
        StagingRunner(
            Exports(spark, input_dir), _get_staging_tables(spark, options)
        ).count
        < 2
    )
    return _run_pipeline(
        spark,
        input_dir,
        options,
        select=[USERS_DIM, EVENTS_FACT],
        full_refresh=needs_rebuild,
    ).summary()


def refresh_drift(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count rows that differ between an incremental refresh and a full build, to detect when a rebuild is needed."""
    return _build_and_refresh_all(
        spark, input_dir, options, RefreshStrategy.EVENT_TIME
    ).drift(Exports(spark, input_dir))


def events_fact_build(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write every event with its generated session, funnel position and conversion flag."""
    return _build(spark, input_dir, options, SessionMode.GENERATED, EVENTS_FACT)


def events_fact_funnel_sources(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the events fact for a catalog funnel, populating the source only for that funnel's events."""
    funnel = get_catalog_funnel(
        Exports(spark, input_dir).funnel_steps(), options.sources_funnel
    )
    overrides = {"tables": [EVENTS_FACT], "source_for_funnel_events_only": True}
    return _run_pipeline(
        spark,
        input_dir,
        replace(options, funnel=funnel),
        full_refresh=True,
        **overrides,
    ).read(EVENTS_FACT)


def sessions_fact_build(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the generated sessions with their funnel counts and the attributes of their first pageview."""
    return _build(spark, input_dir, options, SessionMode.GENERATED, *_FACTS)


def users_dim_build(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the identified users with funnel totals from their generated sessions."""
    return _build(spark, input_dir, options, SessionMode.GENERATED, *ALL_TABLES)


def events_fact_native_build(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write every event with its native session, funnel position and conversion flag."""
    return _build(spark, input_dir, options, SessionMode.NATIVE, EVENTS_FACT)


def sessions_fact_native_build(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the native sessions with their end time, look-forward time, sequence number and funnel counts."""
    return _build(spark, input_dir, options, SessionMode.NATIVE, *_FACTS)


def users_dim_native_build(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the identified users with funnel totals from their native sessions."""
    return _build(spark, input_dir, options, SessionMode.NATIVE, *ALL_TABLES)


def events_fact_refresh(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build the events fact from the initial load, then reprocess users active after its event time watermark."""
    return _build_and_refresh_tables(
        spark, input_dir, options, SessionMode.GENERATED, EVENTS_FACT
    )


def sessions_fact_refresh(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build the sessions fact from the initial load, then reprocess users active after its start time watermark."""
    sessions = _build_and_refresh_tables(
        spark, input_dir, options, SessionMode.GENERATED, SESSIONS_FACT
    )
    return sessions.select(
        "session_id", "user_id", *_SESSION_TIMES, *options.funnel.columns, "conversion"
    )


def users_dim_refresh(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build the users dimension from the initial load, then recompute counts for active users only."""
    users = _build_and_refresh_tables(
        spark, input_dir, options, SessionMode.GENERATED, EVENTS_FACT, USERS_DIM
    )
    return users.select(
        "user_id", "identity", *options.funnel.columns, "registration_cnt"
    )


def events_fact_native_refresh(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build the events fact with native sessions from the initial load, then upsert all events of active users."""
    return _build_and_refresh_tables(
        spark, input_dir, options, SessionMode.NATIVE, EVENTS_FACT
    )


def sessions_fact_native_refresh(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write native sessions from the initial load, then reprocess users active after the start time watermark."""
    sessions = _build_and_refresh_tables(
        spark, input_dir, options, SessionMode.NATIVE, SESSIONS_FACT
    )
    return sessions.select(
        "session_id",
        "user_id",
        "session_index",
        *_SESSION_TIMES,
        "conversion_cnt",
        "conversion",
    )


def users_dim_native_refresh(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build the users dimension from the initial load's native sessions, then recompute counts for active users."""
    users = _build_and_refresh_tables(
        spark, input_dir, options, SessionMode.NATIVE, EVENTS_FACT, USERS_DIM
    )
    return users.select(
        "user_id", "identity", *options.funnel.columns, "registration_cnt"
    )


def daily_refresh_history(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS, nights: int = 8
) -> DataFrame:
    """Build both fact tables, run nightly incremental refreshes, and return the run log entry for each refresh."""
    runner = StagingRunner(
        Exports(spark, input_dir),
        _get_staging_tables(spark, options, SessionMode.GENERATED, _FACTS),
    )
    log = runner.catch_up(
        options.first_load + day_offset * DAY for day_offset in range(nights + 1)
    ).log()
    run_date = calendar_date("synced_before").alias("run_date")
    return log.where("NOT is_full").select(
        run_date, "watermark", "active_users", "events_stored", "sessions_stored"
    )


def users_dim_history(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS, nights: int = 8
) -> DataFrame:
    """Record users' nightly funnel counts as SCD Type 2 history, keeping every version with its validity dates."""
    exports = Exports(spark, input_dir)
    warehouse = options.warehouse(spark)
    for day_offset in range(nights + 1):
        snapshot_date = options.first_load.date() + day_offset * DAY
        history.record_user_versions(
            exports, warehouse, snapshot_date, options.funnel, options.rules
        )
    return warehouse.table(history.USERS_DIM_HISTORY).read()


def funnel_change_backfill(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build the tables for one catalog funnel, then relabel them for another without regenerating sessions."""
    exports = Exports(spark, input_dir)
    warehouse = options.warehouse(spark)
    funnels = [
        get_catalog_funnel(exports.funnel_steps(), name)
        for name in options.funnel_change
    ]
    old_tables, new_tables = (
        StagingTables(warehouse, StagingSettings(funnel=funnel, rules=options.rules))
        for funnel in funnels
    )
    if not StagingRunner(exports, new_tables).has_these_settings:
        StagingRunner(exports, old_tables, RefreshStrategy.ARRIVAL).catch_up([None])
    return (
        StagingRunner(exports, new_tables)
        .relabel(previous=old_tables.settings.funnel)
        .tables.step_counts()
    )


def migration_backfill(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build the fact tables with the initial identify calls, backfill later ones, and return the reassigned events."""
    exports = Exports(spark, input_dir)
    tables = _get_staging_tables(spark, options, names=_FACTS)
    for run_number, loaded_before in enumerate(
        [options.first_migrations, None], start=1
    ):
        stitching.apply_final_ids(
            exports,
            tables,
            resolve_canonical_ids(exports.as_of(loaded_before).migrations()),
            run_number,
        )
    return tables.warehouse.table(stitching.MOVED_EVENTS).read()


def active_users(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List the users that a refresh after the initial load would reprocess, with their event counts."""
    exports = Exports(spark, input_dir)
    watermark = incremental.high_water_mark(
        exports.as_of(options.first_load).events(), "event_time"
    )
    return incremental.count_active_user_events(exports.events(), watermark)


def active_users_with_lateness(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate the first refresh's size for several allowed lateness values, to trade off cost against missed rows."""
    return incremental.estimate_refresh_sizes(
        Exports(spark, input_dir).events(), options.first_load, LATENESS_HOURS
    )


def source_load(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Load the five sources with business column names, removing duplicates and quarantining invalid rows."""
    return loading.load_sources(Exports(spark, input_dir), options.warehouse(spark))


def pageviews_native(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return deduplicated pageviews with business column names and their native session."""
    return models.build_native_pageviews(Exports(spark, input_dir).pageviews())


def identified_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tracker users who have an account, with business column names."""
    return models.filter_identified_users(Exports(spark, input_dir).users()).select(
        *models.USER_COLUMNS
    )


def events_compaction(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the events as daily loads, compact them into a few sorted files, and aggregate the result by date."""
    warehouse = options.warehouse(spark)
    loading.store_daily_loads(Exports(spark, input_dir).events(), warehouse, "events")
    events = loading.compact_table(warehouse, "events").read()
    return events.groupBy(calendar_date("event_time").alias("event_date")).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def _run_pipeline(
    spark: SparkSession, input_dir: str, options: Options, **choices: Any
) -> StagingTables:
    settings = {
        "environment": options.environment,
        "funnel": options.funnel,
        "rules": options.rules,
    }
    return run_staging(
        spark, input_dir, options.warehouse(spark).folder, **settings, **choices
    )


def _build_and_refresh_all(
    spark: SparkSession, input_dir: str, options: Options, refresh_by: RefreshStrategy
) -> StagingTables:
    return _run_pipeline(
        spark,
        input_dir,
        options,
        refresh_by=refresh_by,
        load_times=[options.first_load, None],
    )


def _get_staging_tables(
    spark: SparkSession,
    options: Options,
    mode: SessionMode = SessionMode.GENERATED,
    names: tuple[str, ...] = ALL_TABLES,
) -> StagingTables:
    return StagingTables(
        options.warehouse(spark),
        StagingSettings(mode, options.funnel, options.rules, names),
    )


def _build(
    spark: SparkSession,
    input_dir: str,
    options: Options,
    mode: SessionMode,
    *names: str,
) -> DataFrame:
    """Run a full build of the named tables, and return the last table in ``names``."""
    tables = _get_staging_tables(spark, options, mode, names)
    return tables.build(
        Exports(spark, input_dir).validate(tables.settings.sources)
    ).read(names[-1])


def _build_and_refresh_tables(
    spark: SparkSession,
    input_dir: str,
    options: Options,
    mode: SessionMode,
    *names: str,
) -> DataFrame:
    """Build the named tables from the initial load, refresh with all rows, and return the last table in ``names``."""
    tables = _get_staging_tables(spark, options, mode, names)
    StagingRunner(Exports(spark, input_dir), tables).catch_up(
        [options.first_load, None]
    )
    return tables.read(names[-1])
