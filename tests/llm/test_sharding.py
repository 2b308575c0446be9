from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from clickloom.llm.sharding import (
    draw_hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import create_documents_df


def assert_balanced_shard_slots(rows, shards):
    sizes = [
        len(rows) // shards + (shard < len(rows) % shards) for shard in range(shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_transfer_matrix_distribution_matches_uniform_permutations():
    source_sizes = np.array([2, 1, 3])
    target_sizes = np.array([3, 2, 1])
    trials = 3000
    observed = Counter(
        tuple(
            tuple(sample_transfer_counts(source_sizes, target_sizes, s, seed))
            for s in range(3)
        )
        for seed in range(trials)
    )
    margin_factor = math.prod(
        map(math.factorial, [*source_sizes, *target_sizes])
    ) / math.factorial(6)
    probabilities = {
        matrix: margin_factor / math.prod(map(math.factorial, np.ravel(matrix)))
        for matrix in observed
    }
    assert sum(probabilities.values()) == pytest.approx(1)
    assert sum(
        (observed[matrix] - trials * p) ** 2 / (trials * p)
        for matrix, p in probabilities.items()
    ) < 3 * len(observed)


def test_separately_sampled_rows_preserve_margins_for_a_trillion_items():
    source_sizes = np.array([5, 0, 3, 1, 1]) * 10**11
    target_sizes = np.full(8, 10**12 // 8)
    matrix = np.array(
        [
            sample_transfer_counts(source_sizes, target_sizes, source, seed=3)
            for source in range(5)
        ]
    )
    assert np.array_equal(matrix.sum(axis=1), source_sizes) and np.array_equal(
        matrix.sum(axis=0), target_sizes
    )
    assert np.array_equal(
        draw_hypergeometric(np.random.default_rng(0), target_sizes, 10**12),
        target_sizes,
    )


def test_shuffle_order_is_uncorrelated_and_depends_only_on_seed(spark):
    rows = [
        (doc_id, "copy" if doc_id < 2000 else str(doc_id)) for doc_id in range(6003)
    ]
    shuffled = shuffle_into_shards(create_documents_df(spark, rows), 16).collect()
    assert_balanced_shard_slots(shuffled, 16)
    order = [
        row.doc_id for row in sorted(shuffled, key=lambda row: (row.shard, row.slot))
    ]
    assert (
        abs(np.corrcoef(order, range(6003))[0, 1]) < 0.05
        and abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.05
    )

    assert_same_rows(
        shuffle_into_shards(create_documents_df(spark, rows[::-1], 7), 16), shuffled
    )
    assert (
        len(
            set(
                shuffle_into_shards(
                    create_documents_df(spark, rows), 16, seed=1
                ).collect()
            )
            & set(shuffled)
        )
        < 10
    )


@pytest.mark.parametrize("shards", [1, 4, 50])
def test_assigns_slots_to_edge_case_rows_and_preserves_columns(odd_documents, shards):
    shuffled_df = shuffle_into_shards(odd_documents, shards)
    assert_balanced_shard_slots(shuffled_df.collect(), shards)
    assert_same_rows(
        shuffled_df.drop("shard", "slot"), odd_documents.drop("shard", "slot")
    )


def test_empty_input_returns_no_rows(no_documents):
    assert shuffle_into_shards(no_documents, 4).collect() == []
