"""Resolve pointer chains and connected components with a number of joins logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.relational import join_lookup, stack
from clickloom.storage import materialize


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` until the chain ends or a cycle is detected.

    Returns ``node``, ``final``, ``hops`` and ``reaches_cycle``. For a chain that runs into a cycle, ``final`` is the
    smallest id on the cycle and ``hops`` is null.

    Uses pointer jumping: each iteration doubles every unfinished walk by appending the walk of its last node. When
    two consecutive segments have the same minimum id, the walk has traversed a cycle and that id is its minimum.
    """
    first_hops = pointers.selectExpr(
        "node", "target AS reached", "1L AS hops", "target AS lowest", "'open' AS state"
    )
    unfinished = materialize(first_hops, "walks")
    finished = []
    while not finished or not unfinished.isEmpty():
        walks = materialize(
            _extend_walks(unfinished, stack([unfinished, *finished])), "walks"
        )
        finished.append(walks.where("state != 'open'"))
        unfinished = walks.where("state = 'open'")
    return stack(finished).selectExpr(
        "node",
        "reached AS final",
        "IF(state = 'ended', hops, NULL) AS hops",
        "state = 'cycle' AS reaches_cycle",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest id in its ``component``, omitting that smallest node itself.

    ``links`` is an undirected edge list with two id columns. Implements the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A min aggregate and a join
    replace each adjacency list, so the neighbours of a node with millions of edges are never collected.
    """
    src, dst = links.columns
    edges = links.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst), F.least(src, dst)
    )
    edges = materialize(edges.toDF("high", "low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "component")


def _extend_walks(walks: DataFrame, all_walks: DataFrame) -> DataFrame:
    """Extend each walk with ``rest``, the walk that starts at its last node."""
    continuations = all_walks.selectExpr(
        "node AS reached", "struct(reached, hops, lowest, state) AS rest"
    )
    return join_lookup(walks, continuations, ["reached"], "left").selectExpr(
        "node",
        "IF(rest.state = 'open' AND rest.lowest = lowest, lowest, coalesce(rest.reached, reached)) AS reached",
        "hops + coalesce(rest.hops, 0) AS hops",
        "least(lowest, rest.lowest) AS lowest",
        "CASE WHEN rest IS NULL THEN 'ended' WHEN rest.lowest = lowest THEN 'cycle' ELSE rest.state END AS state",
    )


def _find_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = join_lookup(
        edges, _find_min_neighbour(edges, "low"), ["low"], "left"
    )
    return with_min_neighbour.selectExpr(
        "high", "coalesce(smallest, low) AS low"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min_neighbour = join_lookup(
        edges, _find_min_neighbour(edges, "high"), ["high"]
    )
    return with_min_neighbour.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_smaller)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("has_smaller").alias("has_smaller")
    )
    return degrees.where("has_smaller AND links > 1").isEmpty()
