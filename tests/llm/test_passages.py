from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from clickloom.llm import jobs
from clickloom.llm.passages import remove_repeated_passages
from clickloom.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    sample_rows,
)


def brute_force_remove_passages(rows, width):
    texts = {(doc_id, (text or "").encode()) for doc_id, text in rows}
    ranked = sorted(
        (np.inf if doc_id is None else doc_id, data, doc_id) for doc_id, data in texts
    )
    first_seen_rank, results = {}, []
    for rank, data, doc_id in ranked:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_seen_rank.setdefault(data[start : start + width], rank) < rank:
                removal_mask[start : start + width] = b"x" * width
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (doc_id, len(data), len(data) - len(retained_bytes), spans, retained_bytes)
        )
    return results


def collect_results(cleaned_df):
    return [
        (r.doc_id, r.n_bytes, r.n_removed, list(map(tuple, r.spans)), bytes(r.kept))
        for r in cleaned_df.collect()
    ]


def test_suffix_and_lcp_arrays_match_brute_force():
    rng, fibonacci = random.Random(0), [b"a", b"ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        bytes(rng.choices([0, 1, 255][: rng.randint(1, 3)], k=rng.randint(0, 70)))
        for _ in range(400)
    ]
    for text in [
        *texts,
        *fibonacci,
        b"abc" * 200,
        bytes(range(256)) * 2,
        generate_text(1, 400).encode(),
    ]:
        data = np.frombuffer(text, np.uint8)
        suffix_array = build_suffix_array(data)
        assert suffix_array.tolist() == sorted(
            range(len(text)), key=lambda start, text=text: text[start:]
        )
        expected_lcp = [
            len(commonprefix([text[a:], text[b:]]))
            for a, b in pairwise([len(text), *suffix_array])
        ]
        assert (
            compute_permuted_lcp(data, suffix_array)[suffix_array].tolist()
            == expected_lcp
        )


def test_suffix_array_handles_long_text_with_large_reduced_alphabet():
    text = random.Random(1).randbytes(200_000)
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert suffix_array == sorted(
        range(len(text)), key=lambda start: text[start : start + 20]
    )


def test_sample_results_match_brute_force(spark, samples):
    cleaned_rows = brute_force_remove_passages(sample_rows(samples, "sf0.01"), 50)
    expected = [
        (*counts, len(spans), sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in cleaned_rows
    ]
    assert_same_rows(jobs.repeated_passages(spark, str(samples / "sf0.01")), expected)


def test_finds_frequent_passages_and_duplicates_across_shards(spark):
    phrase = generate_text(1, 7)
    passage = generate_text(2, 60)
    duplicate = generate_text(3, 90)
    texts = [
        f"{generate_text(n, n % 9)} {phrase} {generate_text(n % 50, 30)} {passage[: n % 400]}"
        for n in range(10, 410)
    ]
    texts += (
        [duplicate] * 200
        + [replace_random_words(duplicate, seed, 2) for seed in range(50)]
        + ["ab" * 500, "ba" * 40, "x" * 49, "x" * 49]
    )
    texts += [
        f"{generate_text(5, 20)} {passage[:70]} " * 300,
        f"{passage[:70]} {generate_text(5, 12)}" * 150,
    ]
    random.Random(0).shuffle(texts)
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts)), block_bytes=10_000
    )
    assert_same_rows(
        collect_results(cleaned_df), brute_force_remove_passages(enumerate(texts), 50)
    )


@pytest.mark.parametrize("width", [1, 9, 12])
def test_repeats_in_random_text_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("abé", k=rng.randint(0, 90)))) for n in range(150)]
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, rows), width, block_bytes=4000
    )
    assert_same_rows(
        collect_results(cleaned_df), brute_force_remove_passages(rows, width)
    )


def test_whole_characters_option_drops_partial_utf8_characters(spark):
    documents_df = create_documents_df(spark, [(1, "abcdé"), (2, "<abcdè>")])
    for whole_characters, expected in [(False, b"<\xa8>"), (True, b"<>")]:
        assert (
            remove_repeated_passages(documents_df, 4, whole_characters)
            .where("doc_id = 2")
            .first()
            .kept
            == expected
        )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    cleaned_df = remove_repeated_passages(odd_documents)
    assert_same_rows(
        collect_results(cleaned_df.where("`a.b` = 'my a.b' AND row = 'my row'")),
        brute_force_remove_passages(EDGE_CASE_ROWS, 50),
    )
    assert remove_repeated_passages(no_documents).collect() == []
