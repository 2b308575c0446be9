"""Tests for toxicity scoring. The insults and their deliberately obfuscated spellings are synthetic test data."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import jobs
from clickloom.llm.deobfuscation import LatticeDecoder
from clickloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

INSULTS = ["dimwit", "buffoon", "nitwit", "halfbaked", "numbskull"]
OBFUSCATIONS = {
    "d1mw1t": "dimwit",
    "BUFF00N!": "buffoon!",
    "n!tw!t": "nitwit",
    "h4lfb@k3d,": "halfbaked,",
    "numb$ku11": "numbskull",
    "diiiimwiiit": "dimwit",
    "buffffoooooon": "buffoon",
    "nittwit": "nitwit",
    "d.i.m.w.i.t": "dimwit",
    "n*twit": "nitwit",
    "tor n i t w i t bade": "tor nitwit bade",
    "d i m w i t n i t w i t.": "dimwit nitwit.",
    "buf foon": "buffoon",
    "d 1 m w 111 t": "dimwit",
    "d\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}mw1t": "dimwit",
    "\N{GREEK CAPITAL LETTER NU}ITWI\N{CYRILLIC CAPITAL LETTER TE}": "nitwit",
    "ｄｉｍｗｉｔ": "dimwit",
    "𝐍𝐢𝐭𝐰𝐢𝐭": "nitwit",
    "ⓓ ⓘ ⓜ ⓦ ⓘ ⓣ": "dimwit",
    "buf\N{ZERO WIDTH SPACE}fo\N{SOFT HYPHEN}on": "buffoon",
    "\N{COMBINING LONG STROKE OVERLAY}".join("nitwit"): "nitwit",
}


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model on unobfuscated text only."""
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)]
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text(n, rng.randint(20, 300)),
                    *rng.sample(INSULTS, 3 * toxic),
                ]
            ),
        )
        for n, toxic in labels
    ]
    return fit_toxicity_model(
        create_documents_df(spark, rows),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def test_restores_obfuscated_words(model):
    restored = LatticeDecoder(model.characters).restore(pa.array(list(OBFUSCATIONS)))
    assert dict(zip(OBFUSCATIONS, restored.to_pylist(), strict=True)) == OBFUSCATIONS


def test_unobfuscated_text_is_unchanged(model):
    texts = [
        generate_text(10_000, 2000),
        "tor, 2024 (lin) 13.50 $ mes!",
        "buffoon numbskull",
        "",
        "語 🙂",
    ]
    texts += ["сорока", "κατα", "\N{ZERO WIDTH SPACE}"]
    assert (
        LatticeDecoder(model.characters).restore(pa.array(texts)).to_pylist() == texts
    )


def test_obfuscation_at_end_of_long_text_does_not_lower_score(spark, model):
    text = generate_text(9999, 1500)
    suffixes = ["", " dimwit nitwit buffoon", " d1mw1t n i t w i t, buffffooon"]
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(text + suffix for suffix in suffixes)),
        model,
    )
    clean_score, toxic_score, obfuscated_score = (
        row.toxicity for row in scored_df.orderBy("doc_id").collect()
    )
    assert (
        clean_score < 0.1
        and toxic_score > 0.9
        and obfuscated_score == pytest.approx(toxic_score)
    )


def test_held_out_precision_and_recall_are_high(spark, samples):
    folder = str(samples / "sf0.1")
    scored_rows = (
        jobs.toxicity_scores(spark, folder)
        .join(jobs.read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    predicted, toxic = np.array(
        [(row.predicted, row.toxic) for row in scored_rows if row.held_out], bool
    ).T
    assert toxic[predicted].mean() > 0.9 and predicted[toxic].mean() > 0.9


def test_held_out_labels_do_not_affect_scores(spark, samples, tmp_path):
    folder = samples / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    flip_labels_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df = jobs.read_table(spark, str(folder), "labels")
    labels_df.selectExpr("doc_id", flip_labels_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        jobs.toxicity_scores(spark, str(tmp_path)),
        jobs.toxicity_scores(spark, str(folder)),
    )


def test_handles_edge_case_rows_and_labels(spark, odd_documents):
    labels_df = spark.createDataFrame(
        [(1, 1), (2, 1), (8, 0), (8, None), (None, 1), (3, 0)], "doc_id long, toxic int"
    )
    scored_rows = score_toxicity(
        odd_documents, fit_toxicity_model(odd_documents, labels_df)
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.toxicity <= 1 for row in scored_rows
    )


def test_scores_are_low_without_training_data(spark, odd_documents, no_documents):
    model = fit_toxicity_model(
        no_documents, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert all(
        row.toxicity < 0.1 for row in score_toxicity(odd_documents, model).collect()
    )
    assert score_toxicity(no_documents, model).collect() == []
