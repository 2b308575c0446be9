"""Document quality filtering with two heuristic rules and gradient-boosted trees over document-level text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.boosting import TreeEnsemble, fit_boosted_trees
from clickloom.llm.examples import sample_labelled_documents
from clickloom.llm.words import Words, split_words
from clickloom.llm.workers import sanitize_text, with_computed_columns

# Monotonic constraint per feature (1 increasing, -1 decreasing, 0 none), so noise indicators never raise the score.
FEATURES = {
    "words": 1,
    "word_length": 0,
    "symbol_share": -1,
    "capital_share": -1,
    "digit_share": 0,
    "punctuation_share": 0,
    "short_word_share": 0,
    "distinct_word_share": 0,
    "top_word_share": 0,
    "repeated_word_share": -1,
    "repeated_line_share": -1,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_PUNCTUATION = b".,;:!?"


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> TreeEnsemble:
    """Train a model to predict ``labels.quality`` from at most ``max_examples`` labelled documents.

    With no training examples, the model scores every document at least 0.5.
    """
    examples = sample_labelled_documents(documents, labels, "quality", max_examples)
    schema = ", ".join(f"{name} double" for name in FEATURES)
    table = (
        with_computed_columns(examples, F.col("text"), text_statistics, schema)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit_boosted_trees(
        feature_matrix, table["label"].to_numpy(), list(FEATURES.values())
    )


def rate_quality(
    documents: DataFrame,
    model: TreeEnsemble,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add statistics over each document's full ``text``, a ``quality_score`` from 0 to 1, and filter flags.

    - ``n_words``: number of words, split on ASCII whitespace; ``word_chars``: their total length in code points.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a repeated trigram, including its first occurrence.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``kept``: the document passes the base rules and scores at least ``min_score``.

    Null or empty text has no words and fails the base rules. Each input row produces one output row regardless of its
    other columns. Existing columns with the names above are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        statistics = text_statistics(texts)
        return statistics | {
            "quality_score": model.predict(
                np.column_stack([statistics[name] for name in FEATURES])
            )
        }

    schema = ", ".join(
        [*(f"{name} long" for name in _COUNT_COLUMNS), "quality_score double"]
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    filter_flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("quality_score") >= min_score),
    }
    return with_computed_columns(
        documents, sanitize_text(), score_batch, schema
    ).withColumns(filter_flags)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the raw counts and model features for each text."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    text_indices = arrays.parent_indices(words.offsets)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    word_bytes, byte_offsets = arrays.from_binary(words.distinct)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return arrays.row_sums(word_values[words.numbers], words.offsets)

    def count_chars(characters: bytes) -> np.ndarray:
        return sum_per_text(
            arrays.row_sums(
                np.isin(np.arange(256), list(characters))[word_bytes], byte_offsets
            )
        )

    # Assign an id to each (text, word) pair so that words only match within the same text.
    scoped_word_ids, _ = arrays.factorize(text_indices << 32 | words.numbers)
    frequencies = np.bincount(scoped_word_ids)
    id_offsets = np.append(scoped_word_ids, len(frequencies))[words.offsets]
    top_word_counts = np.zeros(len(texts), np.int64)
    top_word_counts[n_words > 0] = np.maximum.reduceat(
        frequencies, id_offsets[:-1][n_words > 0]
    )

    word_chars = sum_per_text(word_lengths)
    n_symbols = count_chars(_SYMBOLS)
    n_lines, n_dup_lines = _count_lines(texts)
    n_repeat_words = _count_repeated_words(scoped_word_ids, words)
    per_word = 1 / np.maximum(n_words, 1)
    per_character = 1 / np.maximum(word_chars, 1)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "words": np.log1p(n_words),
        "word_length": word_chars * per_word,
        "symbol_share": n_symbols * per_character,
        "capital_share": count_chars(_CAPITALS) * per_character,
        "digit_share": count_chars(_DIGITS) * per_character,
        "punctuation_share": count_chars(_PUNCTUATION) * per_character,
        "short_word_share": sum_per_text(word_lengths <= 3) * per_word,
        "distinct_word_share": np.diff(id_offsets) * per_word,
        "top_word_share": top_word_counts * per_word,
        "repeated_word_share": n_repeat_words * per_word,
        "repeated_line_share": n_dup_lines / np.maximum(n_lines, 1),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines in each text and how many of them duplicate an earlier line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[is_nonblank]
    distinct_line_text_indices = (
        np.unique(text_indices << 32 | arrays.factorize(lines)[0][is_nonblank]) >> 32
    )
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        distinct_line_text_indices, minlength=len(texts)
    )


def _count_repeated_words(scoped_word_ids: np.ndarray, words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated trigram.

    Word ids are scoped to one text, so a trigram that crosses a text boundary is always unique.
    """
    word_ids = scoped_word_ids.astype(np.int64)
    bigram_ids, _ = arrays.factorize(word_ids[:-2] << 32 | word_ids[1:-1])
    starts = np.flatnonzero(np.bincount(bigram_ids)[bigram_ids] > 1)
    trigram_ids, _ = arrays.factorize(
        bigram_ids[starts].astype(np.int64) << 32 | word_ids[starts + 2]
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return arrays.row_sums(is_repeated, words.offsets)
