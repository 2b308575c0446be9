"""Identity resolution: link the tracker's cookie ids and user ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.config import DEFAULT_RULES, SIGNUP_FUNNEL, Funnel, SessionRules
from clickloom.functions.columns import total_or_zero
from clickloom.functions.time import time_desc_key
from clickloom.operators.graphs import connected_components, follow_pointers
from clickloom.operators.relational import filter_not_null, join_lookup, stack
from clickloom.operators.sessionize import (
    span_bounds_aggregates,
    build_pageview_spans,
    with_session_id,
)
from clickloom.plans.models import filter_identified_users
from clickloom.storage import materialize


def filter_valid_migrations(migrations: DataFrame) -> DataFrame:
    """Keep the identify calls that migrate one id to a different id."""
    return migrations.where("from_user_id != to_user_id").select(
        "from_user_id", "to_user_id", "identified_at"
    )


def get_latest_migration_targets(migrations: DataFrame) -> DataFrame:
    """Return the latest ``to_user_id`` for each ``from_user_id``, breaking ties by smallest id.

    ``target_count`` is the number of distinct ids that the source id has ever been migrated to.
    """
    latest = F.min_by(
        F.struct("to_user_id", "identified_at"),
        F.struct(time_desc_key("identified_at"), "to_user_id"),
    )
    return (
        filter_valid_migrations(migrations)
        .groupBy("from_user_id")
        .agg(
            latest.alias("latest"), F.count_distinct("to_user_id").alias("target_count")
        )
        .select("from_user_id", "latest.*", "target_count")
    )


def stitch_events(events: DataFrame, migrations: DataFrame) -> DataFrame:
    """Deduplicate events and add ``stitched_user_id`` from the user's latest migration. Resolves one hop only."""
    id_map = get_latest_migration_targets(migrations).selectExpr(
        "from_user_id AS user_id", "to_user_id", "identified_at"
    )
    return join_lookup(events.distinct(), id_map, ["user_id"], "left").selectExpr(
        *events.columns,
        "coalesce(to_user_id, user_id) AS stitched_user_id",
        "to_user_id IS NOT NULL AS was_stitched",
        "identified_at",
    )


def resolve_canonical_ids(migrations: DataFrame) -> DataFrame:
    """Resolve each migrated id to the end of its migration chain, or to the smallest id of the cycle it reaches."""
    edges = get_latest_migration_targets(migrations).selectExpr(
        "from_user_id AS node", "to_user_id AS target"
    )
    return follow_pointers(edges).selectExpr(
        "node AS user_id",
        "final AS final_user_id",
        "int(hops) AS hops",
        "reaches_cycle",
    )


def build_identity_clusters(users: DataFrame, migrations: DataFrame) -> DataFrame:
    """Cluster ids connected by migrations or a shared identity. A cluster's smallest id is its ``person_id``."""
    accounts = users.where(~F.lower(F.trim("identity")).isin("", "null")).select(
        "identity", "user_id"
    )
    # Linking each id to the smallest id of its identity connects them all with only one edge per id.
    min_ids = accounts.groupBy("identity").agg(F.min("user_id").alias("anchor"))
    identity_edges = join_lookup(accounts, min_ids, ["identity"]).select(
        "user_id", "anchor"
    )
    components = connected_components(
        migrations.select("from_user_id", "to_user_id").union(identity_edges)
    )
    members = components.toDF("user_id", "person_id")
    member_counts = members.groupBy("person_id").agg(F.count("*").alias("other_ids"))

    migration_user_ids = migrations.selectExpr(
        "explode(array(from_user_id, to_user_id)) AS user_id"
    )
    all_ids = filter_not_null(
        stack([users.select("user_id"), migration_user_ids]), "user_id"
    ).distinct()
    person_map = all_ids.join(members, "user_id", "left").withColumn(
        "person_id", F.coalesce("person_id", "user_id")
    )
    return join_lookup(person_map, member_counts, ["person_id"], "left").selectExpr(
        "user_id", "person_id", "1 + coalesce(other_ids, 0) AS cluster_size"
    )


def stitch_sessions(
    pageviews: DataFrame, id_map: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize pageviews by the ids from :func:`resolve_canonical_ids`, counting the original ids in each session.

    Time cell boundaries are the same for all users, so ids are remapped per span rather than per pageview.
    """
    original_spans = build_pageview_spans(pageviews, rules).drop("first_pageview")
    spans = join_lookup(
        original_spans, id_map.select("user_id", "final_user_id"), ["user_id"], "left"
    ).withColumns(
        {
            "original_id": F.col("user_id"),
            "user_id": F.coalesce("final_user_id", "user_id"),
        }
    )
    spans = materialize(spans, "spans")
    counts = F.sum("pageview_count").alias("pageview_count"), F.count_distinct(
        "original_id"
    ).alias("original_ids")
    return (
        with_session_id(spans, spans, rules)
        .groupBy("session_id", "user_id")
        .agg(*span_bounds_aggregates(), *counts)
    )


def aggregate_funnel_by_identity(
    users: DataFrame, sessions_with_counts: DataFrame, funnel: Funnel = SIGNUP_FUNNEL
) -> DataFrame:
    """Aggregate session and funnel counts per account across its tracker ids, with its most recently updated email."""
    totals = {"session_count": F.count("*")} | {
        step: F.sum(step) for step in funnel.columns
    }
    totals["registration_cnt"] = F.sum("conversion")
    totals_by_user = sessions_with_counts.groupBy("user_id").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    email_sort_key = F.when(
        F.isnotnull("email"), F.struct(time_desc_key("last_updated"), "user_id")
    )
    return (
        filter_identified_users(users)
        .join(totals_by_user, "user_id", "left")
        .groupBy("identity")
        .agg(
            F.count("*").alias("user_count"),
            F.min("first_session_time").alias("first_seen"),
            F.min_by("email", email_sort_key).alias("email"),
            *map(total_or_zero, totals),
        )
    )
