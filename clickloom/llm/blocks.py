"""Partition documents into size-bounded blocks and count their 64-bit keys across the corpus.

A text has about as many keys (such as shingles) as words, and nearly all are unique. One row per key would shuffle
many times the corpus size. Instead, each block pre-aggregates its key counts and sends them as arrays to hash buckets,
which sum them and return only the repeated keys. Even a hot key reaches its bucket at most once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.llm import arrays
from clickloom.llm.workers import prepare_workers
from clickloom.operators.relational import deduplicate_by_key, join_lookup
from clickloom.storage import materialize

BLOCK_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max

_BLOCKS_PER_BUCKET = 2


class Block(NamedTuple):
    """A block's ``rows``, its distinct ``texts``, each row's text index, and each text's minimum id or ``NO_ID``.

    Row order after a shuffle is nondeterministic, so the texts are sorted to keep their indices stable.
    """

    number: int
    rows: pa.Table
    texts: pa.Array
    text_numbers: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        text_indices, texts = arrays.factorize(arrays.to_contiguous_array(rows["text"]))
        order = pc.sort_indices(texts).to_numpy()
        text_indices = np.argsort(order)[text_indices]
        texts = texts.take(order)
        ids = rows["doc_id"].fill_null(NO_ID).to_numpy()
        _, unique_indices = np.unique(
            np.stack([ids, text_indices]), axis=1, return_index=True
        )
        first_ids = arrays.group_min(text_indices, ids, len(texts))
        return cls(
            rows["block"][0].as_py(),
            rows.drop_columns("text").take(unique_indices),
            texts,
            text_indices[unique_indices],
            first_ids,
        )


Totals = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into ``count`` blocks. All steps of a query reuse the same shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        """Partition rows that have a ``doc_id``, a non-null ``text`` and an optional pass-through struct ``row``.

        Duplicate texts are colocated in one block, unless their combined size would cause skew, in which case they are
        salted by id. Rows are deduplicated on id and text.
        """
        prepare_workers(documents.sparkSession)
        skew_threshold = block_bytes // 8
        hashed = documents.withColumn("hash", F.xxhash64("text"))
        sizes = hashed.groupBy("hash").agg(
            F.sum(F.octet_length("text") + 64).alias("bytes")
        )
        # Aggregate all non-skewed texts into a single row with a null hash.
        skewed_hash = F.when(F.col("bytes") > skew_threshold, F.col("hash")).alias(
            "hash"
        )
        sizes = materialize(
            sizes.groupBy(skewed_hash).agg(F.sum("bytes").alias("bytes")),
            "text-weights",
        )
        total_bytes, skewed_count = sizes.agg(F.sum("bytes"), F.count("hash")).first()
        block_count = (total_bytes or 0) // block_bytes + 1

        partition_key = F.col("hash")
        if skewed_count:
            with_sizes = join_lookup(hashed, sizes, ["hash"], "left")
            skewed = deduplicate_by_key(
                with_sizes.where("bytes IS NOT NULL"), "doc_id", "hash"
            )
            hashed = with_sizes.where("bytes IS NULL").unionByName(skewed)
            partition_key = F.xxhash64(
                "hash",
                F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("bytes") / skew_threshold)),
            )
        return cls(
            hashed.select(
                F.pmod(partition_key, F.lit(block_count)).alias("block"),
                *documents.columns,
            ),
            block_count,
        )

    def map_with_totals(
        self,
        extract_keys: Callable[[Block], np.ndarray],
        func: Callable[[Block, Totals], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each block and a lookup function for corpus-wide counts of the keys from ``extract_keys``.

        Keys are identified by their bucket and low 32 bits, so about one in a few thousand collides with another.
        Totals are never underestimated, and every block sees the same total for a given key.
        """
        bucket_count = self.count // _BLOCKS_PER_BUCKET + 1

        def to_bucketed_keys(keys: np.ndarray) -> np.ndarray:
            return ((keys >> 32) % bucket_count << 32 | keys & 0xFFFFFFFF).view(
                np.int64
            )

        def count_block_keys(rows: pa.Table) -> pa.Table:
            block = Block.of(rows)
            keys, counts = np.unique(
                to_bucketed_keys(extract_keys(block)), return_counts=True
            )
            packed = pack_by_destination(
                "bucket",
                keys >> 32,
                {"keys": keys.astype(np.int32), "counts": counts.astype(np.int32)},
            )
            return packed.append_column("block", pa.repeat(block.number, len(packed)))

        def sum_bucket_counts(packed: pa.Table) -> pa.Table:
            keys, offsets = arrays.from_lists(packed["keys"])
            codes, _ = arrays.factorize(keys)
            totals = np.bincount(codes, arrays.from_lists(packed["counts"])[0]).astype(
                np.int64
            )[codes]
            repeat_indices = np.flatnonzero(totals > 1)
            block_ids = packed["block"].to_numpy()[
                np.searchsorted(offsets, repeat_indices, "right") - 1
            ]
            bucketed_keys = packed["bucket"][0].as_py() << 32 | keys[
                repeat_indices
            ].view(np.uint32).astype(np.int64)
            return pack_by_destination(
                "block",
                block_ids,
                {"keys": bucketed_keys, "totals": totals[repeat_indices]},
            )

        def apply_with_totals(block: Block, packed: pa.Table) -> pa.Table:
            repeated_keys, totals = (
                arrays.to_contiguous_array(packed[name]).flatten()
                for name in ("keys", "totals")
            )
            return func(
                block,
                lambda keys: totals.take(
                    pc.index_in(to_bucketed_keys(keys), repeated_keys)
                )
                .fill_null(1)
                .to_numpy(),
            )

        partial_counts = self.rows.groupBy("block").applyInArrow(
            count_block_keys,
            "bucket long, keys array<int>, counts array<int>, block long",
        )
        total_counts = partial_counts.groupBy("bucket").applyInArrow(
            sum_bucket_counts, "block long, keys array<long>, totals array<long>"
        )
        return self.map_with(total_counts, apply_with_totals, schema)

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages`` on the ``block`` column and apply ``func`` to each group."""
        cogrouped = self.rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, block_messages: func(Block.of(rows), block_messages), schema
        )


def pack_by_destination(
    key_column: str,
    destinations: np.ndarray,
    columns: Mapping[str, np.ndarray | pa.Array],
) -> pa.Table:
    """Return one row per destination, keyed by ``key_column``, with each column's values collected into a list."""
    order = np.argsort(destinations, kind="stable")
    sorted_destinations = destinations[order]
    offsets = arrays.run_offsets(sorted_destinations)
    list_columns = {
        name: arrays.to_lists(column.take(order), offsets)
        for name, column in columns.items()
    }
    return pa.table({key_column: sorted_destinations[offsets[:-1]]} | list_columns)
