from __future__ import annotations

import random
from itertools import combinations

import pytest

from clickloom.llm import jobs
from clickloom.llm.jaccard import Similarity, drop_near_duplicates, near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    generate_text,
    sample_rows,
    reference_connected_components,
)


def brute_force_components(rows, similarity):
    shingles, width = {}, similarity.words
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), component)
        for doc_id, component in reference_connected_components(shingles, edges).items()
    ]


def make_near_duplicate_rows():
    """Build duplicates, near-duplicates on both sides of the threshold, a chain of edits, and texts sharing a long passage."""
    long_text = generate_text(1, 200)
    short_text = generate_text(2, 80)
    passage = generate_text(3, 100)
    texts = [long_text] * 30 + [long_text.upper(), long_text.replace(" ", "\n ")]
    texts += [
        replace_random_words(long_text, seed, seed % 6) for seed in range(120)
    ] + [replace_random_words(short_text, seed, 1) for seed in range(150)]
    texts += [f"{passage} {generate_text(100 + seed, seed)}" for seed in range(40)]
    texts.append(generate_text(4, 150))
    for seed in range(25):
        texts.append(replace_random_words(texts[-1], 1000 + seed, 2))
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_sample_components_match_brute_force(spark, samples):
    actual_df = jobs.jaccard_components(spark, str(samples / "sf0.001"))
    assert_same_rows(
        actual_df, brute_force_components(sample_rows(samples), Similarity(4, 85))
    )


@pytest.mark.parametrize(
    ("similarity", "block_bytes"),
    [(Similarity(4, 85), 40_000), (Similarity(5, 80), 4 << 20)],
)
def test_splitting_cells_preserves_near_duplicate_clusters(
    spark, similarity, block_bytes
):
    rows = make_near_duplicate_rows()
    actual_df = near_duplicates(
        create_documents_df(spark, rows), similarity, block_bytes
    )
    assert_same_rows(actual_df, brute_force_components(rows, similarity))


@pytest.mark.parametrize("percent", [60, 75, 100])
def test_similarity_threshold_is_exact_for_small_sets(spark, percent):
    rng = random.Random(percent)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(0, 7))))
        for n in range(300)
    ]
    similarity = Similarity(1, percent)
    assert_same_rows(
        near_duplicates(create_documents_df(spark, rows), similarity, 20_000),
        brute_force_components(rows, similarity),
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    expected = [
        (1, 76, 1),
        (7, 76, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (2**62, 1, 5),
        (6, 8, 6),
    ]
    expected += [
        (8, 56, 8),
        (8, 66, 8),
        (None, 56, None),
        (None, 0, None),
        (-5, 59_996, -5),
    ]
    assert_same_rows(near_duplicates(odd_documents), expected)
    deduplicated_df = odd_documents.where(
        "doc_id IS NULL OR doc_id < 9 AND doc_id != 7"
    ).distinct()
    assert_same_rows(drop_near_duplicates(odd_documents), deduplicated_df)
    assert near_duplicates(no_documents).collect() == []
