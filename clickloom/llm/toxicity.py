"""Toxicity scoring for deobfuscated text.

A few words can make a document of any length toxic, so the classifier uses word-level features. *Cues* are words and
prefixes that occur significantly more often in toxic examples. Each word takes the maximum weight of its cues, and a
logistic regression maps a text's total weight and word count to a probability. There is no built-in word list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.boosting import sigmoid
from clickloom.llm.deobfuscation import (
    NON_LETTERS,
    CharacterModel,
    LatticeDecoder,
    fit_character_model,
    extract_letter_runs,
    restore_texts,
)
from clickloom.llm.examples import sample_labelled_documents
from clickloom.llm.words import Words, compute_shingle_sets, split_words
from clickloom.llm.workers import PerWorkerCache, sanitize_text, with_computed_columns
from clickloom.operators.relational import top_n_per_key
from clickloom.storage import materialize

# Cues are prefixes of a word plus a trailing space, which distinguishes whole words from partial ones.
_CUE_LENGTHS = (4, 5, 6, 7, 8, 64)
_MIN_CUE_WEIGHT = 0.05
# The prior assumes that about 5% of documents are toxic.
_PRIOR_COEFFICIENTS = (-3.0, 0.0, 0.0)
_PRIOR_PRECISION = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, a lookup table from ``cue`` to ``weight``, and the regression coefficients."""

    characters: CharacterModel
    cues: pa.Table
    coefficients: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_cues: int = 50_000,
) -> ToxicityModel:
    """Fit the character model on all documents, and the classifier on at most ``max_examples`` of ``labels.toxic``.

    Without toxic examples, every score is low.
    """
    character_model = fit_character_model(documents)
    examples = _deduplicate_examples(
        sample_labelled_documents(documents, labels, "toxic", max_examples)
    )
    examples = materialize(
        restore_texts(examples, character_model).select("doc_id", "label", "restored"),
        "examples",
    )
    cues = _find_cues(examples, max_cues)

    def featurize(texts: pa.Array) -> dict[str, np.ndarray]:
        return _extract_features(split_words(texts), cues)

    featurized = with_computed_columns(
        examples, F.col("restored"), featurize, "weight double, words double"
    )
    table = featurized.drop("restored").toArrow().sort_by("doc_id")
    features = _build_design_matrix(
        table["weight"].to_numpy(), table["words"].to_numpy()
    )
    return ToxicityModel(
        character_model, cues, _fit_regression(features, table["label"].to_numpy())
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that each document is toxic, computed from its full ``text`` only.

    Null or empty text is scored as text with no cues. Each input row produces exactly one output row, regardless of
    its other columns. An existing ``toxicity`` column is replaced.
    """
    scorer = PerWorkerCache(documents.sparkSession, _Scorer, model)
    return with_computed_columns(
        documents,
        sanitize_text(),
        lambda texts: {"toxicity": scorer.value.score(texts)},
        "toxicity double",
    )


class _Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._restorer = LatticeDecoder(model.characters)

    def score(self, texts: pa.Array) -> np.ndarray:
        features = _extract_features(
            self._restorer.restore_parts(texts), self._model.cues
        )
        return sigmoid(
            (_build_design_matrix(**features) * self._model.coefficients).sum(axis=1)
        )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash. Near-duplicates would turn every rare word they share into a cue."""

    def compute_minhash(texts: pa.Array) -> dict[str, np.ndarray]:
        hashes, offsets = compute_shingle_sets(texts, 5)
        return {
            "shingle": np.append(hashes.view(np.int64), 0)[offsets[:-1]]
            * (np.diff(offsets) > 0)
        }

    hashed = with_computed_columns(
        examples, F.col("text"), compute_minhash, "shingle long"
    )
    return top_n_per_key(hashed, ["shingle", "label"], [F.asc("doc_id")], 1, "copy")


def _find_cues(examples: DataFrame, max_cues: int) -> pa.Table:
    """Select the top ``max_cues`` cues, weighted by precision on the toxic class and statistical significance."""
    total, toxic_total = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (toxic_total + 1) / (total + 2)

    words = F.array_remove(F.array_distinct(F.split("restored", NON_LETTERS)), "")
    padded = examples.select(
        "label",
        F.transform(words, lambda word: F.concat(word, F.lit(" "))).alias("words"),
    )
    prefixes_sql = ", ".join(
        f"transform(words, word -> substring(word, 1, {length}))"
        for length in _CUE_LENGTHS
    )
    candidates = padded.selectExpr(
        "label", f"explode_outer(array_distinct(concat({prefixes_sql}))) AS cue"
    )
    counts = candidates.groupBy("cue").agg(
        F.sum("label").alias("toxic"), F.count("cue").alias("examples")
    )
    counts = materialize(counts.where("cue IS NOT NULL AND toxic > 1"), "cue-counts")

    toxic_rate = F.col("toxic") / F.col("examples")
    kl_divergence = toxic_rate * F.log(toxic_rate / base_rate) + F.zeroifnull(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    # Correct for multiple comparisons: among N candidates, one reaches a likelihood ratio of N by chance.
    significance = 1 / (1 + counts.count() * F.exp(-F.col("examples") * kl_divergence))
    weight = (significance * ((toxic_rate - base_rate) / (1 - base_rate)) ** 2).alias(
        "weight"
    )
    cues = (
        counts.where(toxic_rate > base_rate)
        .select("cue", weight)
        .where(F.col("weight") > _MIN_CUE_WEIGHT)
    )
    return cues.orderBy(F.desc("weight"), "cue").limit(max_cues).toArrow()


def _extract_features(parts: Words, cues: pa.Table) -> dict[str, np.ndarray]:
    """Return the total cue weight (``weight``) and word count (``words``) of each text."""
    words, part_indices = extract_letter_runs(parts.distinct)
    padded = pc.binary_join_element_wise(words, "", " ")
    weights = np.zeros(len(words))
    for length in _CUE_LENGTHS:
        matches = pc.index_in(
            pc.utf8_slice_codeunits(padded, 0, length),
            arrays.to_contiguous_array(cues["cue"]),
        )
        weights = np.maximum(
            weights,
            arrays.to_contiguous_array(cues["weight"])
            .take(matches)
            .fill_null(0)
            .to_numpy(),
        )

    text_indices = arrays.parent_indices(parts.offsets)
    part_features = {"weight": np.bincount(part_indices, weights, len(parts.distinct))}
    part_features["words"] = np.bincount(part_indices, minlength=len(parts.distinct))
    return {
        name: np.bincount(
            text_indices, values[parts.numbers], len(parts.offsets) - 1
        ).astype(float)
        for name, values in part_features.items()
    }


def _build_design_matrix(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(weight)), np.log1p(weight), np.log1p(words / 100)]
    )


def _fit_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior. Newton steps are clipped to prevent overshooting."""
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(200):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + _PRIOR_PRECISION * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + _PRIOR_PRECISION * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).sum())
    return coefficients
