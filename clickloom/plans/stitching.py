"""Incremental identity stitching: keep the fact tables on canonical user IDs as identify calls arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.relational import join_lookup, filter_by_users, stack
from clickloom.plans.staging import EVENTS_FACT, USERS_DIM, StagingTables
from clickloom.sources import Exports, Source

APPLIED_IDS = "applied_ids"
MOVED_EVENTS = "moved_events"


def apply_final_ids(
    exports: Exports, tables: StagingTables, canonical_ids: DataFrame, run: int
) -> None:
    """Write the fact tables with each ``user_id`` replaced by its canonical ID, ``final_user_id``.

    The first run is a full build. Later runs rebuild only the users who gain or lose activity relative to the
    previously applied ID mapping, and write events whose user or session changed to ``moved_events``. Run numbers must
    increase. Runs are idempotent: repeating one resumes it if it was interrupted, and is otherwise a no-op.
    """
    if EVENTS_FACT not in tables.settings.tables or USERS_DIM in tables.settings.tables:
        raise ValueError(
            "final ids apply to the events fact, with or without the sessions fact"
        )
    warehouse = tables.warehouse
    applied = warehouse.table(APPLIED_IDS)
    if applied.holds(run):
        return
    new_ids = (
        warehouse.table("pending_ids")
        .overwrite(canonical_ids.select("user_id", "final_user_id"), run)
        .read()
    )

    def read_with_canonical_ids(source: Source) -> DataFrame:
        df = join_lookup(exports.read(source), new_ids, ["user_id"], "left")
        return df.withColumn("user_id", F.coalesce("final_user_id", "user_id")).drop(
            "final_user_id"
        )

    if applied.exists:
        activity = stack(
            exports.read(source).select("user_id") for source in tables.settings.sources
        )
        users = warehouse.table("moved_users").overwrite(
            _find_affected_users(applied.read(), new_ids, activity), run
        )

        def read_assignments(prefix: str) -> DataFrame:
            events = filter_by_users(tables.read(EVENTS_FACT), users.read())
            return events.selectExpr(
                "event_id",
                f"user_id AS {prefix}_user_id",
                f"session_id AS {prefix}_session_id",
            )

        old_assignments = (
            warehouse.table("events_before_move")
            .overwrite(read_assignments("old"), run)
            .read()
        )
        tables.build_from(read_with_canonical_ids, users.read(), run)
        moved_events = (
            old_assignments.join(read_assignments("new"), "event_id")
            .where(
                "NOT (old_user_id <=> new_user_id AND old_session_id <=> new_session_id)"
            )
            .select(
                "event_id",
                "old_user_id",
                "new_user_id",
                "old_session_id",
                "new_session_id",
            )
        )
        warehouse.table(MOVED_EVENTS).overwrite(moved_events, run)
    else:
        tables.build_from(read_with_canonical_ids, run=run)
    applied.overwrite(new_ids, run)


def _find_affected_users(
    old_ids: DataFrame, new_ids: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the old and new canonical IDs of every remapped raw ID that has activity."""
    changed_ids = (
        old_ids.withColumnRenamed("final_user_id", "old")
        .join(new_ids.withColumnRenamed("final_user_id", "new"), "user_id", "full")
        .selectExpr(
            "user_id", "coalesce(old, user_id) AS old", "coalesce(new, user_id) AS new"
        )
        .where("old != new")
    )
    active_changed_ids = filter_by_users(
        changed_ids, filter_by_users(activity, changed_ids).distinct()
    )
    return active_changed_ids.selectExpr(
        "explode(array(old, new)) AS user_id"
    ).distinct()
