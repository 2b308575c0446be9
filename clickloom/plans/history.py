"""Nightly SCD Type 2 history of per-user funnel counts, used to reproduce past reports."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.config import DEFAULT_RULES, SIGNUP_FUNNEL, Funnel, SessionRules
from clickloom.operators.relational import filter_by_users, stack
from clickloom.operators.sessionize import generate_sessions
from clickloom.plans import models
from clickloom.sources import Exports
from clickloom.sources.schemas import EVENTS, PAGEVIEWS, USERS
from clickloom.storage import Layout, Table, Warehouse, materialize

USERS_DIM_HISTORY = "users_dim_history"

_SOURCES = (EVENTS, PAGEVIEWS, USERS)


def record_user_versions(
    exports: Exports,
    warehouse: Warehouse,
    snapshot_date: date,
    funnel: Funnel = SIGNUP_FUNNEL,
    rules: SessionRules = DEFAULT_RULES,
) -> Table:
    """Record each user's counts as of the start of ``snapshot_date``, closing any superseded versions.

    Only users with rows loaded since the last snapshot are recomputed. Closed versions are never updated. This is a
    no-op if ``snapshot_date`` is on or before the last recorded date.
    """
    history = warehouse.table(
        USERS_DIM_HISTORY,
        Layout("user_id", "valid_from", replace_by=["user_id", "valid_from"]),
    )
    if history.holds(snapshot_date.toordinal()):
        return history
    snapshot = exports.as_of(datetime.combine(snapshot_date, time.min))
    source_dfs = [snapshot.read(source) for source in _SOURCES]
    if not history.exists:
        return history.overwrite(
            _versions(*source_dfs, snapshot_date, funnel, rules),
            snapshot_date.toordinal(),
        )

    new_exports = snapshot.since(datetime.fromordinal(history.batch))
    active_users_df = materialize(
        stack(
            new_exports.read(source).select("user_id") for source in _SOURCES
        ).distinct(),
        "active-users",
    )
    versions_df = _versions(
        *(filter_by_users(df, active_users_df) for df in source_dfs),
        snapshot_date,
        funnel,
        rules,
    )
    current_df = filter_by_users(
        history.read().where("valid_to IS NULL"), active_users_df
    )
    return history.upsert(
        _compute_scd2_changes(
            current_df, versions_df, [*funnel.columns, "registration_cnt"]
        ),
        snapshot_date.toordinal(),
    )


def _versions(
    events_df: DataFrame,
    pageviews_df: DataFrame,
    users_df: DataFrame,
    snapshot_date: date,
    funnel: Funnel,
    rules: SessionRules,
) -> DataFrame:
    sessions_df = generate_sessions(pageviews_df, rules)
    sessions_fact_df = models.sessions_fact(
        sessions_df,
        models.build_events_fact(events_df, sessions_df, funnel, rules),
        funnel,
        attributes=(),
    )
    validity_cols = F.lit(snapshot_date).alias("valid_from"), F.lit(None).cast(
        "date"
    ).alias("valid_to")
    return models.build_users_dim(users_df, sessions_fact_df, funnel).select(
        "user_id", *validity_cols, *funnel.columns, "registration_cnt"
    )


def _compute_scd2_changes(
    current_df: DataFrame, versions_df: DataFrame, tracked_cols: list[str]
) -> DataFrame:
    """Return the rows to upsert: versions for new or changed users, plus the superseded ones with ``valid_to`` set."""
    old_df, new_df = (
        df.select("user_id", F.struct("*").alias(side))
        for side, df in [("old", current_df), ("new", versions_df)]
    )
    old_values, new_values = (
        F.struct(*(F.col(side)[name].alias(name) for name in tracked_cols))
        for side in ("old", "new")
    )
    changed_df = new_df.join(old_df, "user_id", "left").where(
        F.isnull("old") | (old_values != new_values)
    )
    closed_version = F.col("old").withField("valid_to", F.col("new.valid_from"))
    return changed_df.select(F.inline(F.array_compact(F.array(closed_version, "new"))))
