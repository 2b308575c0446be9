from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickloom.llm.jobs import load_packing_vocabulary
from clickloom.llm.packing import assemble_sequences, pack_documents, plan_best_fit
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, sample_rows


def reference_best_fit(lengths, window):
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if candidates := [used for used in sequence_lengths if used + length <= window]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def assert_valid_packing(pieces, rows, window):
    tokenizer = Tokenizer.from_str(load_packing_vocabulary().definition)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + window])
            for start in range(0, len(ids), window)
        )
    assert (
        Counter(
            (p.doc_id, p.start, p.doc_tokens, *np.frombuffer(p.ids, "<u4").tolist())
            for p in pieces
        )
        == expected
    )

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, len(piece.ids)) == (
            sequence_lengths[piece.sequence_id],
            4 * piece.length,
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(sequence_lengths.values()) == reference_best_fit(
        [piece.length for piece in pieces], window
    )


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_reference_best_fit(seed):
    rng = random.Random(seed)
    window = rng.choice([1, 7, 16, 100])
    lengths = sorted(
        (rng.randint(1, rng.randint(1, window)) for _ in range(300)), reverse=True
    )
    plan = plan_best_fit(Counter(lengths), window)
    sequence_lengths = Counter()
    for rank, length in enumerate(lengths):
        step = max(step for step in plan if step.first_turn <= rank)
        sequence_lengths[
            step.first_sequence + (rank - step.first_turn) // step.pieces_each
        ] += length
    assert sorted(sequence_lengths.values()) == reference_best_fit(lengths, window)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(
            plan_best_fit(
                {length: rng.randint(1, 2 * 10**9) for length in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )


def test_packs_each_sample_token_exactly_once(spark, samples):
    rows = sample_rows(samples)
    assert_valid_packing(
        pack_documents(
            create_documents_df(spark, rows), load_packing_vocabulary()
        ).collect(),
        rows,
        1024,
    )


def test_edge_case_packing_is_independent_of_row_order_and_partitioning(
    spark, odd_documents
):
    pieces = pack_documents(
        odd_documents, load_packing_vocabulary(), window=100
    ).collect()
    assert_valid_packing(pieces, EDGE_CASE_ROWS, 100)
    assert_same_rows(
        pack_documents(
            create_documents_df(spark, EDGE_CASE_ROWS[::-1], 1),
            load_packing_vocabulary(),
            window=100,
        ),
        pieces,
    )


def test_assembles_sequences_from_pieces(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, [(1, "a b c"), (2, None), (3, "a")]),
        load_packing_vocabulary(),
        window=5,
    )
    sequences = assemble_sequences(pieces_df).collect()
    actual = [
        (sequence_id, np.frombuffer(ids, "<u4").tolist(), *rest)
        for sequence_id, ids, *rest in sequences
    ]
    assert sorted(actual) == [
        (0, [64, 275, 269, 0, 0], [1, 2], [0, 4]),
        (1, [64, 0], [3], [0]),
    ]


def test_empty_input_returns_no_pieces(no_documents):
    assert pack_documents(no_documents, load_packing_vocabulary()).collect() == []
