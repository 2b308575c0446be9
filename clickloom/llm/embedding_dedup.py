"""Find near-duplicate embeddings with a per-shard HNSW index and verify them by exact cosine similarity.

Identical vectors are indexed once. Distinct vectors are hash-partitioned into shards of bounded size, which also
spreads out each cluster of near duplicates, and every vector is queried against every shard's index. One task searches
both directions of a shard pair, so each link is counted once whichever search found it. Tasks return only link counts
and a spanning forest, never the full edge list.

If a query's beam is saturated (every result is above the threshold), it may have more matches than the beam can hold.
That query falls back to a brute-force scan of the shard, so the number of matches is not capped.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.hnsw import MAX_DEGREE, HnswGraph
from clickloom.llm.workers import prepare_workers
from clickloom.operators.graphs import connected_components
from clickloom.operators.relational import join_lookup, top_n_per_key
from clickloom.storage import materialize

_INITIAL_BEAM_WIDTH = 32
_RECALL_SAMPLE_SIZE = 256
_MIN_SHARDS = 4
_ROUNDING_MARGIN = 1e-4
_MAX_PRODUCTS_PER_BATCH = 1 << 20


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    min_recall: float = 0.95,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Link vectors with a double-precision cosine similarity of at least ``min_cosine`` and find connected components.

    ``embeddings`` must have ``vec_id`` and ``embedding``. Returns one row per vector with ``vec_id``, ``n_links``,
    ``component_id`` (the smallest id in its component), ``kept`` (whether that id is its own), and ``audit_recall``
    (the lowest recall measured for its searches). There are no false positives, and a link is missed only if the
    searches from both endpoints miss it.

    Null vectors, zero vectors and vectors with null or non-finite elements get no links, and vectors of different
    dimensions are never linked. Rows are deduplicated by id using a hash as the tiebreaker, and rows with a null id
    are dropped. Other columns are ignored. Empty input produces empty output.

    Args:
        min_recall: Target recall for one search direction, measured against brute force. The beam width is doubled
            until it is met.
        shard_bytes: Target size of a shard's vectors. Cost scales with vector count times shard count, so set this as
            high as task memory allows; a task needs about eight times this size.
    """
    prepare_workers(embeddings.sparkSession)
    vectors = materialize(_prepare_vectors(embeddings), "vectors")
    graphs = materialize(
        _index_shards(vectors.where("length IS NOT NULL"), shard_bytes), "graphs"
    )
    replicated = graphs.drop("digest").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    shard_pairs = replicated.withColumns(
        {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
    )
    shard_links = shard_pairs.groupBy("length", "low", "high").applyInArrow(
        lambda table: _link_shards(table, min_cosine, min_recall),
        "node long, root long, links long, recall double",
    )
    shard_links = materialize(shard_links, "shard-links")

    totals = shard_links.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("recall").alias("audit_recall")
    )
    components = connected_components(shard_links.select("node", "root"))
    node_results = (
        graphs.select("digest", "node", "copies")
        .join(totals, "node")
        .join(components, "node", "left")
    )
    component_id = F.coalesce("component", "node", "vec_id")
    return join_lookup(
        vectors.select("vec_id", "digest"), node_results, ["digest"], "left"
    ).select(
        "vec_id",
        F.zeroifnull(F.col("links") + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
        "audit_recall",
    )


class RecallAudit(NamedTuple):
    """A beam width and its measured recall."""

    beam: int
    recall: float


def tune_beam_width(
    graph: HnswGraph, queries: np.ndarray, min_cosine: float, min_recall: float
) -> RecallAudit:
    """Double the beam width until two query sets reach ``min_recall`` or the beam covers the whole shard.

    The first set is a sample of the real queries. Since few of those may have a match, the second uses synthetic probes
    just within the similarity threshold of an indexed vector, where links are hardest to find.
    """
    samples = [
        queries[-_RECALL_SAMPLE_SIZE:],
        _generate_probe_vectors(graph.vectors[-_RECALL_SAMPLE_SIZE:], min_cosine),
    ]
    expected_counts = [
        np.array([(graph.vectors @ query >= min_cosine).sum() for query in sample])
        for sample in samples
    ]
    beam = _INITIAL_BEAM_WIDTH
    while beam < len(graph.vectors):
        recalls = []
        for sample, expected in zip(samples, expected_counts, strict=True):
            retrieved = np.bincount(
                graph.search(sample, beam, min_cosine)[0], minlength=len(sample)
            )
            query_recalls = retrieved[expected > 0] / np.minimum(
                expected[expected > 0], beam
            )
            recalls.append(
                min(query_recalls.mean(), 1.0) if len(query_recalls) else 1.0
            )
        if min(recalls) >= min_recall:
            return RecallAudit(beam, min(recalls))
        beam *= 2
    return RecallAudit(beam, 1.0)


def _generate_probe_vectors(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    noise = np.random.default_rng(0).standard_normal(vectors.shape)
    noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-6)
    cosine = min(min_cosine + 10 * _ROUNDING_MARGIN, 1.0)
    return (cosine * vectors + np.sqrt(1 - cosine**2) * noise).astype(np.float32)


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per id with its ``embedding`` (null if invalid), ``length`` and 128-bit ``digest``.

    Single-precision vectors are stored and shuffled as floats, since upcasting them within a task is lossless.
    """
    storage_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    df = embeddings.selectExpr(
        "CAST(vec_id AS long)", f"CAST(embedding AS {storage_type})"
    ).where("vec_id IS NOT NULL")
    is_valid = F.expr(
        "forall(embedding, x -> abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    )
    df = df.withColumn("embedding", F.when(is_valid, F.col("embedding")))
    salt = F.when(F.col("embedding").isNull(), F.col("vec_id"))
    df = df.withColumn(
        "digest",
        F.array(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding", salt)),
    )
    df = top_n_per_key(df, ["vec_id"], [F.asc("digest")], 1, "version").drop("version")
    return df.withColumn("length", F.array_size("embedding"))


def _index_shards(vectors: DataFrame, shard_bytes: int) -> DataFrame:
    """Shard the distinct vectors and build an HNSW index per shard.

    Returns one ``node`` per distinct vector with its ``copies`` count, ``shard``, position in the shard (``place``)
    and ``neighbours``.
    """
    nodes = vectors.groupBy("length", "digest", "embedding")
    nodes = nodes.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    required_shards = F.ceil(
        F.count_distinct("digest") * F.col("length") * 8 / shard_bytes
    )
    shard_counts = vectors.groupBy("length").agg(
        F.greatest(required_shards, F.lit(_MIN_SHARDS)).alias("shards")
    )
    sharded = join_lookup(nodes, shard_counts, ["length"]).withColumn(
        "shard", F.pmod(F.xxhash64("node"), "shards")
    )

    def build_index(table: pa.Table) -> pa.Table:
        table = table.take(
            np.argsort(arrays.mix64(table["node"].to_numpy().view(np.uint64)))
        )
        layers = HnswGraph.build(_to_unit_vectors(table).astype(np.float32)).layers[
            ::-1
        ]
        node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
        links = np.vstack(layers)[np.argsort(node_indices, kind="stable")]
        neighbours = arrays.to_binary(
            links, arrays.lengths_to_offsets(np.bincount(node_indices) * MAX_DEGREE)
        )
        return table.append_column(
            "place", pa.array(np.arange(len(table)))
        ).append_column("neighbours", neighbours)

    schema = f"{sharded.schema.toNullable().toDDL()}, place long, neighbours binary"
    return sharded.groupBy("length", "shard").applyInArrow(build_index, schema)


def _read_graph(neighbours: pa.ChunkedArray, vectors: np.ndarray) -> HnswGraph:
    links, offsets = arrays.from_binary(neighbours, np.int32)
    links, starts, n_layers = (
        links.reshape(-1, MAX_DEGREE),
        offsets[:-1] // MAX_DEGREE,
        np.diff(offsets) // MAX_DEGREE,
    )
    return HnswGraph(
        vectors,
        [
            links[starts[n_layers > level] + level]
            for level in reversed(range(n_layers.max()))
        ],
    )


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        arrays.from_lists(table["embedding"])[0]
        .reshape(len(table), -1)
        .astype(np.float64, copy=False)
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _link_shards(table: pa.Table, min_cosine: float, min_recall: float) -> pa.Table:
    """Link nodes across two shards, or within a single one. Return each node's ``links`` count and union-find ``root``."""
    table = table.sort_by([("shard", "ascending"), ("place", "ascending")])
    vectors_f64 = _to_unit_vectors(table)
    vectors_f32 = vectors_f64.astype(np.float32)
    shard_slices = [
        slice(*bounds)
        for bounds in pairwise(arrays.run_offsets(table["shard"].to_numpy()))
    ]
    directions = list(zip(shard_slices, reversed(shard_slices), strict=True))

    needs_scan = np.ones(len(table), bool)
    recalls = np.ones(len(table))
    candidates = []
    for source, target in directions:
        graph = _read_graph(table["neighbours"][target], vectors_f32[target])
        beam, recalls[source] = tune_beam_width(
            graph, vectors_f32[source], min_cosine, min_recall
        )
        if beam < len(graph.vectors):
            queries, matches = graph.search(
                vectors_f32[source], beam, min_cosine - _ROUNDING_MARGIN
            )
            needs_scan[source] = (
                np.bincount(queries, minlength=source.stop - source.start) == beam
            )
            low, high = np.sort(
                [queries + source.start, matches + target.start], axis=0
            )
            candidates.append(low << 32 | high)

    copies = table["copies"].to_numpy()
    link_counts = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))

    def record_links(left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        arrays.union_sets(roots, left, right)

    pairs = np.unique(np.concatenate([np.empty(0, np.int64), *candidates]))
    for batch in np.array_split(
        pairs, len(pairs) * vectors_f64.shape[1] // _MAX_PRODUCTS_PER_BATCH + 1
    ):
        low, high = np.divmod(batch, 1 << 32)
        is_index_only = (low < high) & ~needs_scan[low] & ~needs_scan[high]
        is_verified = is_index_only & (
            np.vecdot(vectors_f64[low], vectors_f64[high]) >= min_cosine
        )
        record_links(low[is_verified], high[is_verified])
    for source, target in directions:
        scan_rows = source.start + np.flatnonzero(needs_scan[source])
        for batch in np.array_split(
            scan_rows,
            len(scan_rows) * (target.stop - target.start) // _MAX_PRODUCTS_PER_BATCH
            + 1,
        ):
            queries, matches = (
                vectors_f64[batch] @ vectors_f64[target].T >= min_cosine
            ).nonzero()
            queries = batch[queries]
            matches = matches + target.start
            dedup_mask = ~needs_scan[matches] | (queries < matches)
            record_links(queries[dedup_mask], matches[dedup_mask])
    return pa.table(
        {
            "node": table["node"],
            "root": table["node"].take(roots),
            "links": link_counts,
            "recall": recalls,
        }
    )
