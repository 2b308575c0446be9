"""Cluster users by their action distribution.

Spark's k-means produces initial assignments from sparse vectors over all action names. These are compared with a
rule-based baseline, and the better clustering is refined if needed. Both steps use profiles in long format, with one
row per user and action.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions.columns import or_zero
from clickloom.functions.labels import is_action
from clickloom.operators.relational import filter_not_null, join_lookup, top_n
from clickloom.storage import materialize

# Distances within this tolerance are treated as equal, so that ties don't make assignments oscillate.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Segmentation:
    """Cluster assignments and centroids.

    Attributes:
        members: ``user_id``, ``action_count``, ``segment`` and the ``squared_distance`` to the segment's centroid.
        means: ``segment``, ``event_name`` and ``mean_share``, for the actions that occur in each segment.
    """

    members: DataFrame
    means: DataFrame


def build_action_profiles(events: DataFrame, min_actions: int = 10) -> DataFrame:
    """Compute ``action_count`` and the ``share`` of each ``event_name`` for users with at least ``min_actions``."""
    actions = filter_not_null(events, "user_id").where(is_action("event_name"))
    counts = actions.groupBy("user_id", "event_name").agg(
        F.count_distinct("event_id").alias("uses")
    )
    totals = counts.groupBy("user_id").agg(F.sum("uses").alias("action_count"))
    return join_lookup(
        counts, totals.where(F.col("action_count") >= min_actions), ["user_id"]
    ).selectExpr(
        "user_id", "action_count", "event_name", "uses / action_count AS share"
    )


def segment_users(
    profiles: DataFrame, segments: int = 4, tolerance: float = 0.02
) -> Segmentation:
    """Cluster users until at most a ``tolerance`` fraction are closer to another centroid than to their own.

    The within-cluster sum of squares never exceeds that of grouping users by their most frequent action, because that
    baseline is one of the initializations and every iteration lowers the sum. This also guarantees termination.
    """
    profiles = materialize(profiles, "profiles")
    candidates = [
        _segment_by_top_action(profiles, segments),
        _by_k_means(profiles, segments),
    ]
    clustering = max(
        (_ClusterAssignment(profiles, candidate, segments) for candidate in candidates),
        key=_ClusterAssignment.tightness,
    )
    assigned_distance = F.col("distances")[F.col("segment")]
    is_misassigned = F.array_min("distances") < assigned_distance - _TIE_TOLERANCE
    nearest = (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
    while True:
        distances = materialize(clustering.with_distances(), "distances")
        if distances.where(is_misassigned).count() <= tolerance * sum(clustering.sizes):
            distance = F.greatest(assigned_distance, F.lit(0.0)).alias(
                "squared_distance"
            )
            return Segmentation(
                distances.select("user_id", "action_count", "segment", distance),
                clustering.means(),
            )
        reassigned = distances.select(
            "user_id",
            F.when(is_misassigned, nearest)
            .otherwise(F.col("segment"))
            .alias("segment"),
        )
        clustering = _ClusterAssignment(profiles, reassigned, segments)


def _segment_by_top_action(profiles: DataFrame, segments: int) -> DataFrame:
    """Segment users by top action: the most common top actions each get a segment, and the rest share segment 0."""
    top_actions = profiles.groupBy("user_id").agg(
        F.expr("min_by(event_name, struct(-share, event_name)) AS favourite")
    )
    top_actions = materialize(top_actions, "favourites")
    user_counts = top_actions.groupBy("favourite").count()
    segment_lookup = top_n(
        user_counts, [F.desc("count"), F.asc("favourite")], segments - 1, "segment"
    )
    return join_lookup(top_actions, segment_lookup, ["favourite"], "left").select(
        "user_id", or_zero("segment")
    )


def _by_k_means(profiles: DataFrame, segments: int) -> DataFrame:
    indexer = StringIndexer(
        inputCol="event_name", outputCol="slot", stringOrderType="alphabetAsc"
    ).fit(profiles)
    if not (size := len(indexer.labels)):
        return profiles.select("user_id", F.lit(0).alias("segment"))
    entries = F.sort_array(
        F.collect_list(F.expr("struct(int(slot) AS slot, share)"))
    ).alias("entries")
    # Spark SQL has no sparse vector constructor, so build the VectorUDT struct and round-trip it through JSON.
    udt_struct = F.expr(
        f"struct(0 AS type, {size} AS size, entries.slot AS indices, entries.share AS values) AS v"
    )
    features = F.from_json(
        F.to_json(F.struct(udt_struct)), StructType().add("v", VectorUDT())
    )["v"].alias("features")
    vectors = (
        indexer.transform(profiles)
        .groupBy("user_id")
        .agg(entries)
        .select("user_id", features)
    )
    vectors = materialize(vectors, "vectors")
    # The block solver fails if there are fewer distinct profiles than segments.
    k_means = KMeans(
        k=segments, seed=0, maxIter=100, tol=1e-3, solver="row", predictionCol="segment"
    )
    return k_means.fit(vectors).transform(vectors).select("user_id", "segment")


class _ClusterAssignment:
    """An assignment of users to segments, with the summed profile of each segment."""

    def __init__(
        self, profiles: DataFrame, assignments: DataFrame, segments: int
    ) -> None:
        self._grouped = join_lookup(profiles, assignments, ["user_id"])
        sums = [
            F.expr(f"sum(IF(segment = {segment}, share, 0))")
            for segment in range(segments)
        ]
        self._sums = materialize(
            self._grouped.groupBy("event_name").agg(F.array(*sums).alias("sums")),
            "sums",
        )

        # Each user's shares sum to 1, so a segment's total share equals its user count.
        entries = [F.col("sums")[segment] for segment in range(segments)]
        totals = self._sums.agg(
            *map(F.sum, entries), *(F.sum(entry * entry) for entry in entries)
        ).first()
        self.sizes = [round(total or 0) for total in totals[:segments]]
        self._squared_lengths = totals[segments:]

    def tightness(self) -> float:
        """Return the sum of squared profile norms minus the within-cluster sum of squares. Higher is better."""
        return sum(
            sq_norm / size
            for sq_norm, size in zip(self._squared_lengths, self.sizes, strict=True)
            if size
        )

    def with_distances(self) -> DataFrame:
        """Return each user's ``action_count``, ``segment`` and an array of squared ``distances`` to all centroids."""

        def squared_distance(segment: int, size: int) -> Column:
            if not size:
                return F.lit(math.inf)
            # The centroid's squared norm accounts for actions missing from the user's profile.
            share = F.col("share")
            centroid = F.col("sums")[segment] / size
            return (
                F.sum(share * (share - 2 * centroid))
                + self._squared_lengths[segment] / size**2
            )

        distances = F.array(
            *(
                squared_distance(segment, size)
                for segment, size in enumerate(self.sizes)
            )
        )
        by_user = join_lookup(self._grouped, self._sums, ["event_name"]).groupBy(
            "user_id", "action_count", "segment"
        )
        return by_user.agg(distances.alias("distances"))

    def means(self) -> DataFrame:
        entries = self._sums.select(
            "event_name", F.posexplode("sums").alias("segment", "total")
        ).where("total > 0")
        mean_share = F.col("total") / F.lit(self.sizes)[F.col("segment")]
        return entries.select("segment", "event_name", mean_share.alias("mean_share"))
