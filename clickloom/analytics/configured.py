"""Configuration-driven analyses over per-event tables and the funnel catalog.

``catalog`` has the columns ``funnel_name``, ``event_name``, ``funnel_position`` and ``is_conversion``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.config import (
    SIGNUP_FUNNEL,
    CatalogFunnel,
    CatalogStep,
    Funnel,
    FunnelStep,
)
from clickloom.functions.columns import or_zero
from clickloom.functions.labels import position_counts
from clickloom.operators.native import NATIVE_SESSION_KEY
from clickloom.operators.relational import (
    filter_not_null,
    join_lookup,
    global_aggregate,
    stack,
)
from clickloom.plans.models import label_events
from clickloom.sources import Exports
from clickloom.storage import materialize

_SHARED_COLUMNS = (
    "event_name",
    "event_id",
    "user_id",
    "session_id",
    "event_time",
    "event_source",
    "funnel_position",
    "is_conversion_event",
)


def get_catalog_funnel(catalog: DataFrame, funnel_name: str) -> Funnel:
    """Load the named funnel from the catalog without validating it."""
    funnel_steps = catalog.where(F.col("funnel_name") == funnel_name).select(
        "event_name", "funnel_position", "is_conversion"
    )
    distinct_steps = {CatalogStep(*row) for row in funnel_steps.collect()}
    return CatalogFunnel(
        tuple(sorted(distinct_steps, key=lambda step: (step.position, step.event_name)))
    )


def get_validated_funnel(catalog: DataFrame, funnel_name: str) -> Funnel:
    """Load the named funnel from the catalog, with the same validation as a funnel defined in settings."""
    funnel_steps = get_catalog_funnel(catalog, funnel_name).steps
    if not funnel_steps:
        raise ValueError(f"no funnel is configured under the name {funnel_name!r}")
    return Funnel(tuple(FunnelStep(*step) for step in funnel_steps))


def union_event_tables(exports: Exports, funnel: Funnel = SIGNUP_FUNNEL) -> DataFrame:
    """Union and label the funnel's per-event tables. Property columns missing from a table are filled with null."""
    tables = (
        exports.event_table(name).withColumn("event_name", F.lit(name))
        for name in funnel.event_names
    )
    unioned_events = label_events(stack(tables), funnel).drop("synced_at")
    return unioned_events.select(
        *_SHARED_COLUMNS, *get_property_columns(unioned_events)
    )


def get_property_columns(unioned_events: DataFrame) -> list[str]:
    """Return the event-specific property columns of the unioned event tables."""
    return [name for name in unioned_events.columns if name not in _SHARED_COLUMNS]


def get_event_sources(events: DataFrame) -> DataFrame:
    """Return the distinct sources for each event name."""
    return events.select("event_name", "event_source").distinct()


def join_sources_by_name(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Join events to sources on event name, reproducing the legacy events fact's fan-out to one row per source."""
    distinct_events = events.selectExpr(
        "event_id", "event_name", "event_source AS own_source"
    ).distinct()
    sources_with_counts = sources.withColumn(
        "copies", F.count("*").over(Window.partitionBy("event_name"))
    )
    return join_lookup(
        distinct_events,
        materialize(sources_with_counts, "event-sources"),
        ["event_name"],
        "left",
    ).selectExpr(
        "event_id",
        "event_source",
        "event_name",
        "own_source",
        "coalesce(copies, 1) AS copies",
    )


def get_funnel_positions(
    events: DataFrame, catalog: DataFrame, prefix: str = "step_"
) -> DataFrame:
    """Rank each funnel's observed positions by descending event count. Non-funnel events count as position 0."""
    event_counts = materialize(
        events.groupBy("event_name").agg(
            F.count_distinct("event_id").alias("event_count")
        ),
        "names",
    )
    step_counts = (
        catalog.join(event_counts, "event_name", "left")
        .groupBy("funnel_name", "funnel_position")
        .agg(F.expr("coalesce(sum(event_count), 0) AS event_count"))
    )
    remaining_count = global_aggregate(event_counts, F.sum("event_count")) - F.col(
        "listed"
    )
    non_funnel_counts = (
        step_counts.groupBy("funnel_name")
        .agg(F.sum("event_count").alias("listed"))
        .select(
            "funnel_name",
            F.lit(0).alias("funnel_position"),
            remaining_count.alias("event_count"),
        )
    )
    frequency_window = Window.partitionBy("funnel_name").orderBy(
        F.desc("event_count"), "funnel_position"
    )
    return (
        step_counts.unionByName(non_funnel_counts)
        .groupBy("funnel_name", "funnel_position")
        .agg(F.sum("event_count").alias("event_count"))
        .where("event_count > 0")
        .select(
            "funnel_name",
            "funnel_position",
            F.concat(F.lit(prefix), "funnel_position").alias("column_name"),
            "event_count",
            F.row_number().over(frequency_window).alias("frequency_rank"),
        )
    )


def pivot_observed_positions(
    events: DataFrame, catalog: DataFrame, funnel_name: str, prefix: str = "step_"
) -> DataFrame:
    """Pivot event counts per native session into one column per observed funnel position.

    The output schema depends on the data, so a first pass collects the positions. Their number is bounded by the
    funnel's positions, plus position 0 for non-funnel events.
    """
    funnel_steps = catalog.where(F.col("funnel_name") == funnel_name).select(
        "event_name", "funnel_position", "is_conversion"
    )

    def deduplicate_and_label(df: DataFrame) -> DataFrame:
        return join_lookup(df.distinct(), funnel_steps, ["event_name"], "left").fillna(
            {"funnel_position": 0}
        )

    session_events = filter_not_null(events, *NATIVE_SESSION_KEY).select(
        "event_id", *NATIVE_SESSION_KEY, "event_name"
    )
    observed_positions = (
        deduplicate_and_label(session_events.select("event_name"))
        .agg(F.collect_set("funnel_position"))
        .first()[0]
    )
    counts = [
        *position_counts(sorted(observed_positions), prefix),
        F.count_if("is_conversion").alias("conversion_cnt"),
    ]
    return (
        deduplicate_and_label(session_events).groupBy(*NATIVE_SESSION_KEY).agg(*counts)
    )


def build_catalog_report(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count events and users at every position of every funnel, in one pass over the events.

    ``users_through`` counts users with events at this position and all lower ones, in any order. ``users_converted``
    counts the subset who also have one of the funnel's conversion events.
    """
    position_keys = ["funnel_name", "funnel_position"]
    rank = F.row_number().over(
        Window.partitionBy("funnel_name").orderBy("funnel_position")
    )
    positions = (
        catalog.select(*position_keys).distinct().withColumn("listed_so_far", rank)
    )
    user_steps = (
        join_lookup(
            filter_not_null(events, "user_id").select(
                "event_id", "user_id", "event_name"
            ),
            catalog,
            ["event_name"],
        )
        .groupBy(*position_keys, "user_id")
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.max("is_conversion").alias("converted"),
        )
    )
    user_window = Window.partitionBy("funnel_name", "user_id")
    progress = join_lookup(user_steps, positions, position_keys).withColumns(
        {
            "through": F.row_number().over(user_window.orderBy("funnel_position"))
            == F.col("listed_so_far"),
            "converted": F.max("converted").over(user_window),
        }
    )
    counts = {
        "event_count": F.sum("events"),
        "user_count": F.count("*"),
        "users_through": F.count_if("through"),
        "users_converted": F.expr("count_if(through AND converted)"),
    }
    totals = progress.groupBy(*position_keys).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return positions.join(totals, position_keys, "left").select(
        *position_keys, *map(or_zero, counts)
    )
