"""Uniform random shuffle into exact-size shards using a hypergeometric communication matrix.

Based on Gustedt, "Efficient sampling of random permutations" (2008). The matrix holds the number of rows each source
partition sends to each shard segment, and is sampled from the distribution induced by a uniform permutation. Each
source permutes its rows and distributes them according to the matrix, then each segment permutes the rows it receives.

For n rows there are about √n / 2 sources and as many segments, which avoids processing a whole shard in one task.
The full matrix is never materialized: each source samples its own matrix row from the seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.workers import prepare_workers

_MATRIX, _PERMUTATION = 0, 1


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot`` (position in the shard). Shard sizes differ by at most one.

    The result depends on ``seed`` and the values of ``key_columns``, not on partitioning, so task retries are
    deterministic. ``df`` is evaluated three times and must return the same rows each time. Every row gets a unique slot,
    even with null or duplicate keys, but rows with the same key may swap slots. Existing ``shard`` and ``slot`` columns
    are overwritten. If there are fewer rows than shards, the trailing shards are empty.
    """
    if shards < 1 or seed < 0:
        raise ValueError(
            "there must be at least one shard, and the seed must not be negative"
        )
    prepare_workers(df.sparkSession)
    n_rows = df.count()
    n_sources = math.isqrt(n_rows) // 2 + 1
    keyed_df = df.select(
        F.struct("*").alias("row"), F.xxhash64(*key_columns).alias("hash")
    )
    keyed_df = keyed_df.withColumn("source", F.pmod("hash", F.lit(n_sources)))
    counts_by_source = dict(keyed_df.groupBy("source").count().collect())
    source_sizes = np.array(
        [counts_by_source.get(source, 0) for source in range(n_sources)]
    )

    segments_per_shard = -(-n_sources // shards)
    segment_sizes = np.array(
        [_even_split(size, segments_per_shard) for size in _even_split(n_rows, shards)]
    )
    first_slots = (segment_sizes.cumsum(axis=1) - segment_sizes).ravel()

    @F.arrow_udf("shard int, first_slot long, lot long")
    def assign_segments(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(1)
        def sample_assignments(source: int) -> np.ndarray:
            transfer_counts = sample_transfer_counts(
                source_sizes, segment_sizes.ravel(), source, seed
            )
            rng = np.random.default_rng([seed, _PERMUTATION, source])
            segments = rng.permutation(
                np.repeat(np.arange(len(transfer_counts)), transfer_counts)
            )
            return np.stack([segments, rng.integers(1 << 63, size=len(segments))])

        for sources, ranks in batches:
            sources, ranks = sources.to_numpy(), ranks.to_numpy()
            runs = pairwise(arrays.run_offsets(sources))
            segments, sort_keys = np.hstack(
                [
                    sample_assignments(sources[start])[:, ranks[start:end]]
                    for start, end in runs
                ]
            )
            columns = [
                (segments // segments_per_shard).astype(np.int32),
                first_slots[segments],
                sort_keys,
            ]
            yield pa.StructArray.from_arrays(columns, ["shard", "first_slot", "lot"])

    ranked_df = keyed_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("source").orderBy("hash")) - 1
    )
    assigned_df = ranked_df.select(
        "row", "hash", assign_segments("source", "rank").alias("to")
    ).select("row", "hash", "to.*")
    offset_in_segment = (
        F.row_number().over(
            Window.partitionBy("shard", "first_slot").orderBy("lot", "hash")
        )
        - 1
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return assigned_df.select(
        *passthrough_columns,
        "shard",
        (F.col("first_slot") + offset_in_segment).alias("slot"),
    )


def sample_transfer_counts(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that ``source`` sends to each target.

    Repeatedly bisects the source range and samples the left half's share of the target capacities. Each split is
    seeded by its bounds, so all sources in that range get the same sample.
    """
    start = 0
    stop = len(source_sizes)
    capacities = target_sizes
    while stop - start > 1:
        mid = (start + stop) // 2
        rng = np.random.default_rng([seed, _MATRIX, start, stop])
        left_counts = draw_hypergeometric(
            rng, capacities, source_sizes[start:mid].sum()
        )
        start, stop, capacities = (
            (start, mid, left_counts)
            if source < mid
            else (mid, stop, capacities - left_counts)
        )
    return capacities


def draw_hypergeometric(
    rng: np.random.Generator, group_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count drawn from each group.

    NumPy's sampler is limited to a billion items. This uses Bernoulli sampling instead, with further rounds to correct
    any surplus or shortfall. Every round treats items symmetrically, so the final sample is exactly uniform.
    """
    counts = np.zeros_like(group_sizes)
    while shortfall := sample_size - counts.sum():
        pool_sizes = group_sizes - counts if shortfall > 0 else counts
        counts += np.sign(shortfall) * rng.binomial(
            pool_sizes, abs(shortfall) / pool_sizes.sum()
        )
    return counts


def _even_split(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)
