"""Near-duplicate detection by exact Jaccard similarity of word shingles, using a grouped prefix-filter join.

This follows Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). With shingles sorted by ascending
frequency, two similar sets must share a shingle in their short *prefixes*. Documents with the same size and prefix pass
or fail every filter together, so they are filtered as one *group*, and only then expanded and verified.

Candidate pairs are never materialized as rows. Each prefix shingle selects a *pivot* among groups of similar size.
Groups with the same pivot form a *cell*, so every candidate pair shares a cell. A task returns a cell's spanning forest.
Large cells are split into chunks, each joined with the pivot. Chunks are compared with each other only if members
remain disconnected, so a large cluster of near duplicates takes linear work without losing any connection.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickloom.llm import arrays
from clickloom.llm.blocks import BLOCK_BYTES, NO_ID, Block, DocumentBlocks, Totals
from clickloom.llm.words import compute_shingle_sets
from clickloom.llm.workers import sanitize_text
from clickloom.operators.graphs import connected_components
from clickloom.operators.relational import (
    deduplicate_by_key,
    join_lookup,
    stack,
    top_n_per_key,
)
from clickloom.storage import materialize

_PROFILE_SCHEMA = "doc_id long, size long, digest binary, private long, prefix array<long>, shingles binary"
_MEMBER_COLUMNS = ("node", "size", "private", "prefix", "shingles")


@dataclass(frozen=True)
class Similarity:
    """Match criteria: the shingle length in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )

    def links(
        self,
        overlap: np.ndarray | Column,
        size: np.ndarray | Column,
        other_size: np.ndarray | Column,
    ):
        """Return whether two sets with the given sizes and overlap meet the similarity threshold."""
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the prefix length that guarantees an overlap with every matching set."""
        return sizes * (100 - self.percent) // 100 + 1


def near_duplicates(
    documents: DataFrame,
    similarity: Similarity | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. A text with too
    few words is a single shingle; a text that is null or has no words matches nothing. Rows with the same id and text
    count once. Different texts with the same id each get a row, and share a component id if that id is the smallest in
    both components. A row with a null id matches nothing and has no component. Other columns are ignored.

    Args:
        similarity: Defaults to five-word shingles and an 80 percent threshold.
        block_bytes: Bytes of text or shingles that a task holds at once. A task needs about 50 times as much memory.
    """
    similarity = similarity or Similarity()
    blocks = DocumentBlocks.of(
        documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text")),
        block_bytes,
    )
    profiles = blocks.map_with_totals(
        lambda block: compute_shingle_sets(block.texts, similarity.words)[0],
        lambda block, totals_of: _profile_shingle_sets(block, totals_of, similarity),
        _PROFILE_SCHEMA,
    )
    profiles = materialize(profiles, "shingle-profiles")

    # Deduplicate identical sets into one node, identified by the smallest doc_id.
    candidates = profiles.where("prefix IS NOT NULL").withColumnRenamed(
        "doc_id", "node"
    )
    distinct_sets = top_n_per_key(
        candidates, ["digest"], [F.asc("node")], 1, "copy"
    ).select(*_MEMBER_COLUMNS)
    components = _join_cells(
        _assign_cells(distinct_sets, candidates, similarity, block_bytes), similarity
    )

    matchable = profiles.where("digest IS NOT NULL").select("doc_id", "size", "digest")
    nodes = join_lookup(
        matchable,
        matchable.groupBy("digest").agg(F.min("doc_id").alias("node")),
        ["digest"],
    )
    clustered = join_lookup(nodes, components, ["node"], "left").select(
        "doc_id", "size", F.coalesce("component", "node")
    )
    unmatchable = profiles.where("digest IS NULL").select("doc_id", "size", "doc_id")
    return clustered.union(unmatchable).toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Rows are deduplicated by id and text. Rows with a null id match nothing, so they are retained.
    """
    canonical_ids = (
        near_duplicates(documents, similarity)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    hashed = documents.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64(sanitize_text()).alias("hash")
    )
    retained_dfs = hashed.join(canonical_ids, "doc_id", "left_semi"), hashed.where(
        "doc_id IS NULL"
    )
    return stack(
        deduplicate_by_key(df, "doc_id", "hash").select("row") for df in retained_dfs
    ).select("row.*")


def _profile_shingle_sets(
    block: Block, totals_of: Totals, similarity: Similarity
) -> pa.Table:
    """Compute the ``size``, ``digest`` and prefix-filter columns of each row's shingle set.

    ``private`` counts the shingles that occur nowhere else. They sort first and are not stored, so near duplicates
    have the same ``prefix`` regardless of their private shingles. ``shingles`` lists all the others. Both ``prefix``
    and ``shingles`` are populated only on the first row of a set that could have a match.
    """
    hashes, offsets = compute_shingle_sets(block.texts, similarity.words)
    sizes = np.diff(offsets)
    frequencies = totals_of(hashes)
    digests = [
        xxh3_128_digest(hashes[start:end]) if end > start else None
        for start, end in pairwise(offsets)
    ]
    private_counts = arrays.row_sums(frequencies == 1, offsets)
    prefix_lengths = np.maximum(
        np.minimum(similarity.prefix_lengths(sizes), sizes) - private_counts, 0
    )

    shared_mask = np.repeat(prefix_lengths > 0, sizes) & (frequencies > 1)
    shared_offsets = arrays.lengths_to_offsets(
        (sizes - private_counts) * (prefix_lengths > 0)
    )
    shared_hashes = hashes[shared_mask][
        np.lexsort((frequencies[shared_mask], arrays.parent_indices(shared_offsets)))
    ].view(np.int64)
    prefixes = shared_hashes[arrays.concat_ranges(shared_offsets[:-1], prefix_lengths)]

    text_idx = block.text_numbers
    doc_ids = block.rows["doc_id"].fill_null(NO_ID).to_numpy()
    candidate_idx = pa.array(
        text_idx,
        mask=(prefix_lengths[text_idx] == 0)
        | (doc_ids != block.first_ids[text_idx])
        | (doc_ids == NO_ID),
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "size": sizes[text_idx],
            "digest": pa.array(digests, pa.binary()).take(
                pa.array(text_idx, mask=doc_ids == NO_ID)
            ),
            "private": private_counts[text_idx],
            "prefix": arrays.to_lists(
                prefixes, arrays.lengths_to_offsets(prefix_lengths)
            ).take(candidate_idx),
            "shingles": arrays.to_binary(shared_hashes, shared_offsets).take(
                candidate_idx
            ),
        }
    )


def _assign_cells(
    distinct_sets: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    chunk_bytes: int,
) -> DataFrame:
    """Return one row per member of each ``cell``, with its ``chunk`` and the cell's number of ``chunks``."""
    group_key = F.xxhash64("size", "private", "prefix").alias("group")
    groups = candidates.groupBy("size", "private", "prefix").agg(
        F.min("node").alias("leader"), F.count_distinct("digest").alias("members")
    )
    entries = groups.select(
        group_key,
        "members",
        "size",
        (F.col("size") - F.col("private")).alias("shared"),
        # The group with the lowest fraction of private shingles is the most likely to match all the others.
        F.struct((F.col("private") / F.col("size")).alias("oddity"), "leader").alias(
            "merit"
        ),
        F.posexplode("prefix").alias("place", "shingle"),
    )
    entries = materialize(entries, "prefix-entries")

    # Positional filter: from a pair's first shared shingle on, the smaller set needs enough left to match an equal-sized set.
    can_start_match = similarity.links(
        F.col("shared") - F.col("place"), F.col("size"), F.col("size")
    )
    # Compare pairs in the smaller set's size class, so a long text isn't shuffled to every short text that it quotes.
    min_size_class = F.floor(F.log2(F.ceil(F.col("size") * similarity.percent / 100)))
    size_class = F.floor(F.log2("size"))
    entries = entries.withColumn(
        "class", F.explode(F.sequence(min_size_class, size_class))
    )
    can_start_match &= F.col("class") == size_class
    pivots = entries.groupBy("shingle", "class").agg(
        F.min("merit")["leader"].alias("cell"),
        (F.bool_or(can_start_match) & (F.sum("members") > 1)).alias("useful"),
    )
    cell_groups = join_lookup(
        entries, pivots.where("useful"), ["shingle", "class"]
    ).select("cell", "group", "members", "shared")
    cell_groups = materialize(cell_groups.distinct(), "cell-groups")
    estimated_bytes = F.sum(F.col("members") * (F.col("shared") * 8 + 1024))
    chunk_counts = cell_groups.groupBy("cell").agg(
        F.least(F.ceil(estimated_bytes / chunk_bytes), F.sum("members")).alias("chunks")
    )
    cell_groups = join_lookup(
        cell_groups.select("cell", "group"), chunk_counts, ["cell"]
    )
    members = join_lookup(
        distinct_sets.withColumn("group", group_key), cell_groups, ["group"]
    )
    return members.select(
        "cell",
        "chunks",
        F.pmod(F.xxhash64("node"), "chunks").alias("chunk"),
        *_MEMBER_COLUMNS,
    )


def _join_cells(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller id."""
    members = materialize(members, "cell-members", compression="zstd")
    all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
    target_chunks = F.when(F.col("node") == F.col("cell"), all_chunks).otherwise(
        F.array("chunk")
    )
    intra_chunk = members.select(
        "cell",
        F.explode(target_chunks).alias("chunk"),
        F.col("node").alias("component"),
        *_MEMBER_COLUMNS,
    )
    components = connected_components(
        _link_by_tile(
            intra_chunk.withColumn("probes", F.lit(True)), ["cell", "chunk"], similarity
        )
    )

    chunked = members.where("chunks > 1")
    if chunked.isEmpty():
        return components
    chunked = join_lookup(chunked, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_sizes = chunked.groupBy("cell", "chunks", "component").count()
    non_core_fraction = 1 - F.max("count") / F.sum("count")
    core_components = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "component"))["component"].alias("core"),
        F.ceil(non_core_fraction * F.max("chunks")).alias("batches"),
    )
    # Replicate members outside a cell's largest component to all its chunks, in batches no larger than a chunk.
    unresolved = join_lookup(
        chunked,
        materialize(core_components.where("batches > 0"), "cell-cores"),
        ["cell"],
    )
    build_side = unresolved.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1))
    )
    non_core = unresolved.where("component != core").withColumn(
        "batch", F.pmod(F.xxhash64("node"), "batches")
    )
    probe_side = non_core.withColumn("chunk", F.explode(all_chunks))
    cross_chunk = build_side.withColumn("probes", F.lit(False)).unionByName(
        probe_side.withColumn("probes", F.lit(True))
    )
    return connected_components(
        _link_by_tile(cross_chunk, ["cell", "chunk", "batch"], similarity).union(
            components
        )
    )


def _link_by_tile(
    members: DataFrame, tile_keys: list[str], similarity: Similarity
) -> DataFrame:
    return members.groupBy(*tile_keys).applyInArrow(
        lambda tile: _join_tile(tile, similarity), "node long, component long"
    )


def _join_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Match rows flagged as ``probes`` against all rows, and return a spanning forest over their existing components."""
    sizes = tile["size"].to_numpy()
    private_counts = tile["private"].to_numpy()
    hashes, offsets = arrays.from_binary(tile["shingles"], np.int64)
    shingles, distinct_hashes = arrays.factorize(hashes)
    component_ids, component_idx = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(component_ids))
    index = _GroupIndex(sizes, private_counts, shingles, offsets, similarity)

    is_probed = np.zeros(len(tile), bool)
    in_probe_set = np.zeros(len(distinct_hashes), bool)
    probe_rows = np.flatnonzero(tile["probes"].to_numpy())
    for group, members in groupby(
        sorted(probe_rows, key=index.groups.__getitem__), index.groups.__getitem__
    ):
        if not roots.any():
            break
        candidates = np.flatnonzero(index.partners(group)[index.groups])
        for member in members:
            is_probed[member] = True
            to_verify = candidates[
                ~is_probed[candidates]
                & (roots[component_idx[candidates]] != roots[component_idx[member]])
            ]
            if not len(to_verify):
                continue
            probe_shingles = shingles[offsets[member] : offsets[member + 1]]
            lengths = (sizes - private_counts)[to_verify]
            in_probe_set[probe_shingles] = True
            hits = in_probe_set[
                shingles[arrays.concat_ranges(offsets[to_verify], lengths)]
            ]
            in_probe_set[probe_shingles] = False
            overlaps = arrays.row_sums(hits, arrays.lengths_to_offsets(lengths))
            matched = component_idx[
                to_verify[similarity.links(overlaps, sizes[member], sizes[to_verify])]
            ]
            arrays.union_sets(
                roots, matched, np.full(len(matched), component_idx[member])
            )
    is_merged = roots != np.arange(len(roots))
    return pa.table(
        {"node": component_ids[is_merged], "component": component_ids[roots[is_merged]]}
    )


class _GroupIndex:
    """An inverted index from prefix shingles to the groups of a tile. ``groups`` holds each row's group."""

    def __init__(
        self,
        sizes: np.ndarray,
        private: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
        similarity: Similarity,
    ) -> None:
        lengths = similarity.prefix_lengths(sizes) - private
        prefixes = [
            shingles[start : start + length]
            for start, length in zip(offsets, lengths, strict=False)
        ]
        group_ids: dict[tuple, int] = {}
        keys = zip(sizes, (prefix.tobytes() for prefix in prefixes), strict=True)
        self.groups = np.array(
            [group_ids.setdefault(key, len(group_ids)) for key in keys]
        )
        _, first_rows = np.unique(self.groups, return_index=True)

        self._similarity = similarity
        self._sizes = sizes[first_rows]
        self._offsets = arrays.lengths_to_offsets(lengths[first_rows])
        self._shingles = np.concatenate([prefixes[row] for row in first_rows])
        self._owners = arrays.parent_indices(self._offsets)
        self._remaining = self._sizes[self._owners] - arrays.concat_ranges(
            private[first_rows], lengths[first_rows]
        )
        self._by_shingle = np.argsort(self._shingles)
        self._postings = arrays.lengths_to_offsets(np.bincount(self._shingles))

    def partners(self, group: int) -> np.ndarray:
        """Return a mask of the groups that share a prefix shingle with ``group`` and pass the positional filter."""
        probe_entries = np.arange(self._offsets[group], self._offsets[group + 1])
        starts = self._postings[self._shingles[probe_entries]]
        counts = self._postings[self._shingles[probe_entries] + 1] - starts
        matched_entries = self._by_shingle[arrays.concat_ranges(starts, counts)]
        max_overlaps = np.minimum(
            np.repeat(self._remaining[probe_entries], counts),
            self._remaining[matched_entries],
        )
        candidates = self._owners[matched_entries]
        passes_filter = np.zeros(len(self._sizes), bool)
        passes_filter[
            candidates[
                self._similarity.links(
                    max_overlaps, self._sizes[group], self._sizes[candidates]
                )
            ]
        ] = True
        return passes_filter
