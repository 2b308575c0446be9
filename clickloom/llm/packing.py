"""Pack documents into training sequences using best-fit decreasing bin packing.

This follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces of equal length are
interchangeable, so packing for the whole corpus is planned from a length histogram. The plan's size depends only on
the window, and the result is as tight as packing every piece sequentially on a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.tokens import DocumentEncoder, Vocabulary
from clickloom.llm.workers import PerWorkerCache, sanitize_text
from clickloom.storage import materialize

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, window: int = 1024
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``window`` tokens.

    Only documents longer than the window are split, into full windows plus a remainder. Returns one row per piece:
    ``doc_id``, its ``start`` in the document, ``length``, the document's ``doc_tokens``, ``sequence_id`` (contiguous
    from 0), its ``offset`` in that sequence, and ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text yields only the end token. Every row is packed, even with a null or duplicate ``doc_id``.
    Pieces of equal length are placed in hash order, so the result doesn't depend on input order or partitioning.
    Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    pieces = materialize(
        _split_into_pieces(documents, vocabulary, window), "pieces", compression="zstd"
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = np.array(plan_best_fit(histogram, window), np.int64).reshape(
        -1, len(Placement._fields)
    )
    dtype = vocabulary.dtype

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = batch["turn"].to_numpy()
            placements = Placement(
                *plan[np.searchsorted(plan[:, 0], ranks, "right") - 1].T
            )
            sequence_idx, slots = np.divmod(
                ranks - placements.first_turn, placements.pieces_each
            )
            token_ids, offsets = arrays.from_binary(batch["ids"], dtype)
            yield pa.record_batch(
                {
                    name: batch[name]
                    for name in ("doc_id", "start", "length", "doc_tokens")
                }
                | {
                    "sequence_id": placements.first_sequence + sequence_idx,
                    "offset": placements.offset + slots * batch["length"].to_numpy(),
                    "ids": arrays.to_binary(token_ids.astype("<u4"), offsets),
                }
            )

    ranked_pieces = _with_packing_order(pieces, histogram, window)
    return ranked_pieces.mapInArrow(
        assign_sequences, f"{_PIECE_SCHEMA}, sequence_id long, offset long, ids binary"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class Placement(NamedTuple):
    """A plan step: from rank ``first_turn`` on, consecutive sequences each get ``pieces_each`` pieces, starting at ``offset``."""

    first_turn: int
    first_sequence: int
    pieces_each: int
    offset: int


def plan_best_fit(histogram: Mapping[int, int], window: int) -> list[Placement]:
    """Build a best-fit decreasing packing plan. ``histogram`` maps each piece length to its count.

    The best-fitting sequence remains the best fit for as long as pieces of the same length fit into it, and sequences
    with the same remaining capacity come next. A single step can therefore fill a whole range of sequences.
    """
    sequences = _OpenSequences(window)
    sequences.add(window, range(sum(histogram.values())))
    plan, rank = [], 0
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            capacity, best_fit = sequences.take_tightest(length)
            pieces_per_sequence = min(capacity // length, n_remaining)
            filled = best_fit[: n_remaining // pieces_per_sequence]
            plan.append(
                Placement(rank, filled.start, pieces_per_sequence, window - capacity)
            )
            sequences.add(capacity, best_fit[len(filled) :])
            sequences.add(capacity - pieces_per_sequence * length, filled)
            rank += pieces_per_sequence * len(filled)
            n_remaining -= pieces_per_sequence * len(filled)
    return plan


class _OpenSequences:
    """A segment tree of sequence id ranges, indexed by remaining capacity. Each node stores its subtree's maximum capacity."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, sequences: range) -> None:
        if capacity and sequences:
            self._ranges[capacity].append(sequences)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        capacity = node - self._leaves
        sequences = self._ranges[capacity].pop()
        self._update(capacity)
        return capacity, sequences

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._ranges[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, window: int
) -> DataFrame:
    encoder = PerWorkerCache(documents.sparkSession, DocumentEncoder, vocabulary)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, offsets = encoder.value.encode(batch["text"])
            doc_tokens = np.diff(offsets)
            piece_offsets = arrays.lengths_to_offsets(-(-doc_tokens // window))
            doc_idx = arrays.parent_indices(piece_offsets)
            starts = (np.arange(len(doc_idx)) - piece_offsets[doc_idx]) * window
            lengths = np.minimum(doc_tokens[doc_idx] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": arrays.to_binary(
                        token_ids, arrays.lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, f"{_PIECE_SCHEMA}, ids binary")


def _with_packing_order(
    pieces: DataFrame, histogram: Mapping[int, int], window: int
) -> DataFrame:
    """Rank pieces from 0 by decreasing length. The n pieces of each length are salted into about sqrt(n) buckets."""
    counts = np.array([histogram.get(length, 0) for length in range(window + 1)])
    n_longer = _lookup_by_length(counts.sum() - counts.cumsum())
    n_buckets = _lookup_by_length([math.isqrt(count) + 1 for count in counts])

    salted = pieces.withColumn(
        "stripe", F.pmod(F.xxhash64("doc_id", "start", "ids"), n_buckets)
    )
    cumulative_window = Window.partitionBy("length").orderBy("stripe")
    bucket_offsets = (
        salted.groupBy("length", "stripe")
        .count()
        .select(
            "length",
            "stripe",
            (n_longer + F.sum("count").over(cumulative_window) - F.col("count")).alias(
                "first_turn"
            ),
        )
    )
    bucket_window = Window.partitionBy("length", "stripe").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    ranked = salted.withColumn("place", F.row_number().over(bucket_window) - 1)
    return ranked.join(bucket_offsets, ["length", "stripe"]).withColumn(
        "turn", F.col("first_turn") + F.col("place")
    )


def _lookup_by_length(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[length]")
