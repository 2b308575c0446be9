from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from clickloom.llm.boosting import fit_boosted_trees
from clickloom.llm.examples import sample_labelled_documents
from clickloom.llm.jobs import read_table
from clickloom.llm.quality import fit_quality_model, rate_quality, text_statistics
from tests.llm.corpora import EDGE_CASE_ROWS

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def count_plainly(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def assert_counts_match_reference(rated_rows):
    for row in rated_rows:
        assert tuple(row[name] for name in COUNTS) == count_plainly(row.text or "")
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_batch_statistics_match_per_text_reference():
    rng = random.Random(0)
    for _ in range(200):
        texts = [
            "".join(
                rng.choices(
                    ["a ", "b ", "é#", "\n", "\r", "\xa0"], k=rng.randint(0, 14)
                )
            )
            for _ in range(9)
        ]
        actual = text_statistics(pa.array(texts))
        assert list(zip(*(actual[name] for name in COUNTS), strict=True)) == list(
            map(count_plainly, texts)
        )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + np.cos(7 * features[:, 1])
        + 2 * abs(features[:, 2] - 0.5)
        > 0.8
    ).astype(int)
    unconstrained, constrained = (
        fit_boosted_trees(features, labels, directions, depth=4)
        for directions in ([0, 0, 0], [1, -1, 0])
    )
    assert ((unconstrained.predict(features) > 0.5) == labels).mean() > 0.97

    for delta in ([0.1, 0, 0], [0, -0.1, 0]):
        assert (
            unconstrained.predict(features + delta)
            < unconstrained.predict(features) - 0.5
        ).any()
        assert (
            constrained.predict(features + delta)
            >= constrained.predict(features) - 1e-12
        ).all()
    assert constrained.predict(features).std() > 0.1


def test_held_out_predictions_match_labels(spark, samples):
    documents_df, labels_df = (
        read_table(spark, str(samples / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(documents_df, labels_df.where("doc_id % 2 = 0"))
    rated_rows = rate_quality(
        documents_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), model
    ).collect()
    assert_counts_match_reference(rated_rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in rated_rows
                    if row.quality == label and row.n_words >= 50
                ]
            )
            > 0.9
        )


def test_handles_edge_case_rows_and_labels(spark, odd_documents):
    label_rows = [(1, 1), (1, 0), (2, 0), (8, 1), (None, 1), (3, None), (4, 7)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    examples = (
        sample_labelled_documents(odd_documents, labels_df, "quality", 10)
        .select("doc_id", "label")
        .collect()
    )
    assert sorted(examples) == [(1, 1), (2, 0), (8, 1)]
    assert (
        sample_labelled_documents(odd_documents, labels_df, "quality", 2).count() == 2
    )

    rated_rows = rate_quality(
        odd_documents, fit_quality_model(odd_documents, labels_df)
    ).collect()
    assert len(rated_rows) == len(EDGE_CASE_ROWS) and all(
        row["size"] == "my size" for row in rated_rows
    )
    assert_counts_match_reference(rated_rows)


def test_only_base_rules_apply_without_training_data(
    spark, odd_documents, no_documents
):
    model = fit_quality_model(
        no_documents, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert all(
        row.kept != row.base_failed
        for row in rate_quality(odd_documents, model).collect()
    )
    assert rate_quality(no_documents, model).collect() == []
