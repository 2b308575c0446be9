"""Identity resolution jobs that map tracker IDs to people and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import identity
from clickloom.jobs.inputs import build_sessions_with_counts
from clickloom.jobs.options import DEFAULTS, Options
from clickloom.sources import Exports


def events_stitched(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Stitch each event to the identified user its cookie ID was migrated to, and write the result."""
    exports = Exports(spark, input_dir)
    stitched_events = identity.stitch_events(exports.events(), exports.migrations())
    stored_events = options.warehouse(spark).store("events_stitched", stitched_events)
    return stored_events.select(
        "event_id", "user_id", "stitched_user_id", "was_stitched", "identified_at"
    )


def identity_final_ids(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Resolve each migration chain to its canonical ID, handling cycles, and write the mapping."""
    id_map = identity.resolve_canonical_ids(Exports(spark, input_dir).migrations())
    return options.warehouse(spark).store("identity_final_ids", id_map)


def identity_clusters(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the clusters of IDs linked to the same person by migrations or a shared identity."""
    exports = Exports(spark, input_dir)
    clusters = identity.build_identity_clusters(exports.users(), exports.migrations())
    return options.warehouse(spark).store("identity_clusters", clusters)


def sessions_stitched(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Generate sessions after resolving migrations, so that a visit isn't split when the user signs up."""
    exports = Exports(spark, input_dir)
    return identity.stitch_sessions(
        exports.pageviews(),
        identity.resolve_canonical_ids(exports.migrations()),
        options.rules,
    )


def identity_funnel_rollup(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Aggregate funnel counts by site account, since one person may have several tracker user IDs."""
    sessions = build_sessions_with_counts(spark, input_dir, options)
    return identity.aggregate_funnel_by_identity(
        Exports(spark, input_dir).users(), sessions, options.funnel
    )
