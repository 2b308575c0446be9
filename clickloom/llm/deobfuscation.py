"""Deobfuscate text with a noisy-channel model.

The channel may replace a letter with a look-alike ("h3ll0"), repeat it ("helllooo"), or insert separators between
letters ("h.e.l.l.o", "he llo"). The candidate decodings of the observed text form a lattice, and Viterbi decoding finds
the most probable one under the channel model and a character language model of the corpus.

Look-alikes include styled letters, such as full-width or circled ones, and Cyrillic or Greek homoglyphs mixed with
Latin letters. Words written entirely in another script are not converted to Latin.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickloom.llm import arrays
from clickloom.llm.words import WordCache, Words, split_words
from clickloom.llm.workers import (
    PerWorkerCache,
    prepare_workers,
    sanitize_text,
    with_computed_columns,
)

NON_LETTERS = r"[^\p{L}\p{M}]+"

# Maps each leetspeak character to the letters it can represent.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Maps each Cyrillic or Greek letter to the Latin letters that its lowercase or uppercase form resembles.
_HOMOGLYPHS = dict(
    pair.split(":")
    for pair in (
        "а:a в:b е:e ѕ:s і:i ј:j к:k м:m н:h о:o р:p с:c т:t у:y х:x "
        "α:a β:b ε:e ζ:z η:hn ι:i κ:k μ:mu ν:nv ο:o ρ:p τ:t υ:uy χ:x ω:w"
    ).split()
)

# Channel model costs, as negative log probabilities.
_LEET_COST = 3.5
_HOMOGLYPH_COST = 0.5
_DOUBLED_COST = 6.0
_ELONGATION_COST = 2.0
_INSERTED_SPACE_COST = 4.0
_INSERTED_PUNCTUATION_COST = 2.5
_LITERAL_PUNCTUATION_COST = 2.0

# N-grams are packed into integers. Each word is left-padded with zeros and terminated by the end symbol.
_NGRAM_ORDER = 5
_SYMBOL_BITS = 12
_END_SYMBOL = 1
_LETTER_SYMBOLS = 4093
_SLOT_BITS = 22
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_CONTEXT_MASK = (1 << _SYMBOL_BITS * (_NGRAM_ORDER - 1)) - 1
_PRIOR_COUNT = 4.0

_RUNS = re.compile(r"(.)\1*+", re.DOTALL)
_DOUBLED = re.compile(r"(.)\1")
_LATIN = re.compile("[a-z]")
# Soft hyphens, zero-width spaces and joiners, direction marks, and combining underlines and strikethroughs.
_IGNORABLE_CHARACTERS = re.compile(r"[\u00ad\u0332-\u0338\u200b-\u200f\u2060\ufeff]")

Packed = TypeVar("Packed", int, np.ndarray)


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram counts up to order five in a fixed-size hash table (16 MB), plus the total symbol count."""

    counts: np.ndarray
    total: float


def fit_character_model(documents: DataFrame) -> CharacterModel:
    """Fit a character language model by counting the letter n-grams in every word of the corpus."""
    prepare_workers(documents.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            ngrams, frequencies = _count_ngrams(batch["text"])
            for order in range(1, _NGRAM_ORDER + 1):
                np.add.at(counts, _hash_slot(ngrams, order), frequencies)
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "count": counts[slots]})

    counts_df = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "slot long, count long"
    )
    slots, totals = (
        column.to_numpy()
        for column in counts_df.groupBy("slot").sum("count").toArrow().columns
    )
    counts = np.zeros(1 << _SLOT_BITS, np.float32)
    counts[slots] = totals
    return CharacterModel(counts, float(totals.sum() / _NGRAM_ORDER))


def restore_texts(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored``: the full ``text``, deobfuscated, lowercased and single-spaced. Nulls become empty strings."""
    decoder = PerWorkerCache(documents.sparkSession, LatticeDecoder, model)
    return with_computed_columns(
        documents,
        sanitize_text(),
        lambda texts: {"restored": decoder.value.restore(texts)},
        "restored string",
    )


def extract_letter_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all maximal runs of letters and the index of each run's source text."""
    tokens = pc.split_pattern_regex(texts, NON_LETTERS)
    runs = tokens.flatten()
    has_letters = pc.binary_length(runs).to_numpy() > 0
    return (
        runs.filter(has_letters),
        pc.list_parent_indices(tokens).to_numpy()[has_letters],
    )


class LatticeDecoder:
    """Viterbi decoder that splits texts into segments at unambiguous spaces and caches each decoded segment."""

    def __init__(self, model: CharacterModel) -> None:
        self._counts = memoryview(model.counts)
        self._total = model.total
        self._chance = lru_cache(1 << 16)(self._smoothed_chance)
        self._cost = lru_cache(1 << 18)(
            lambda ngram: -math.log(self._smoothed_chance(ngram, _NGRAM_ORDER))
        )
        self._reach = lru_cache(1 << 16)(self._longest_sequel)
        self._memo = WordCache(
            lambda segments: pa.array(
                [self._decode(seg) for seg in segments], pa.string()
            ),
            24 << 20,
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the deobfuscated texts."""
        segments = self.restore_parts(texts)
        return pc.binary_join(
            arrays.to_lists(segments.distinct.take(segments.numbers), segments.offsets),
            " ",
        )

    def restore_parts(self, texts: pa.Array) -> Words:
        """Return the deobfuscated texts as segments of one or more words."""
        words = split_words(pc.utf8_lower(texts))
        lengths = pc.utf8_length(words.distinct).to_numpy()
        suffix_ids, suffixes = arrays.factorize(
            pc.utf8_slice_codeunits(words.distinct, 1 - _NGRAM_ORDER)
        )
        max_next_lengths = np.fromiter(
            map(self._reach, suffixes.to_numpy(zero_copy_only=False)), np.float32
        )[suffix_ids]

        is_boundary = np.ones(len(words.numbers) + 1, bool)
        is_boundary[1:-1] = (
            lengths[words.numbers[1:]] > max_next_lengths[words.numbers[:-1]]
        )
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, segments = arrays.factorize(
            pc.binary_join(
                arrays.to_lists(words.distinct.take(words.numbers), boundaries), " "
            )
        )
        return Words(
            codes, self._memo(segments), np.searchsorted(boundaries, words.offsets)
        )

    def _decode(self, segment: str) -> str:
        """Viterbi-decode one segment. Each state is an n-gram context, mapped to its best path's cost and backpointer."""
        is_mixed_script = False
        if not segment.isascii():
            segment = _normalize_styled_letters(segment)
            is_mixed_script = (
                not _HOMOGLYPHS.keys().isdisjoint(segment)
                and _LATIN.search(segment) is not None
            )
        is_plain = (
            segment.rstrip(".,").isalpha()
            and not is_mixed_script
            and not _DOUBLED.search(segment)
        )
        if is_plain or not any(map(str.isalpha, segment)):
            return segment
        ngram_cost, paths = self._cost, {0: (0.0, None)}
        for arcs in chain(
            (_build_arcs(run[0], is_mixed_script) for run in _RUNS.finditer(segment)),
            [[("", (_END_SYMBOL,), 0.0)]],
        ):
            next_paths: dict[int, tuple] = {}
            for prev_context, (prev_cost, backpointer) in paths.items():
                for output, symbols, channel_cost in arcs:
                    context = prev_context
                    cost = prev_cost + channel_cost
                    for symbol in symbols:
                        if symbol != _END_SYMBOL:
                            cost += ngram_cost(
                                ngram := context << _SYMBOL_BITS | symbol
                            )
                            context = ngram & _CONTEXT_MASK
                        elif context:
                            cost += ngram_cost(context << _SYMBOL_BITS | _END_SYMBOL)
                            context = 0
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (output, backpointer)
            paths = next_paths

        reversed_outputs, backpointer = [], paths[0][1]
        while backpointer:
            output, backpointer = backpointer
            reversed_outputs.append(output)
        return "".join(reversed(reversed_outputs))

    def _longest_sequel(self, suffix: str) -> float:
        """Return the maximum length of the next word for which the space after ``suffix`` is ambiguous.

        There is no limit if the suffix rarely ends a word. A single letter may be part of a spaced-out word.
        """
        ngram = 0
        for character in suffix:
            letter = (
                _LEET_SUBSTITUTIONS[character][0] if character in "0134" else character
            )
            ngram = (
                ngram << _SYMBOL_BITS | _to_symbol(ord(letter))
                if _is_letter(letter)
                else 0
            )
        if (
            ngram
            and self._cost(ngram << _SYMBOL_BITS | _END_SYMBOL) > _INSERTED_SPACE_COST
        ):
            return math.inf
        return 2 if len(set(suffix)) == 1 else 0

    def _smoothed_chance(self, ngram: int, order: int) -> float:
        """Return P(last symbol | context), using the lower-order probability as a Dirichlet prior."""
        ngram_count = self._counts[_hash_slot(ngram, order)]
        if order == 1:
            return (ngram_count + 1 / _LETTER_SYMBOLS) / (
                max(self._total, ngram_count) + 1
            )
        prior = self._chance(ngram & (1 << _SYMBOL_BITS * (order - 1)) - 1, order - 1)
        context_count = self._counts[_hash_slot(ngram >> _SYMBOL_BITS, order - 1)]
        return (ngram_count + _PRIOR_COUNT * prior) / (
            max(context_count, ngram_count) + _PRIOR_COUNT
        )


def _normalize_styled_letters(text: str) -> str:
    """Normalize styled letters to their plain forms. The mapping is unambiguous, so it needs no lattice arcs."""
    return (
        " ".join(
            unicodedata.normalize("NFKC", _IGNORABLE_CHARACTERS.sub("", text))
            .lower()
            .split()
        )
        or text
    )


@lru_cache(1 << 12)
def _build_arcs(run: str, borrows: bool) -> list[tuple[str, tuple[int, ...], float]]:
    """Build the lattice arcs for a run of one character, as (output, symbols, channel cost) tuples.

    Args:
        borrows: Whether the word mixes Latin letters with homoglyphs from another script.
    """
    character = run[0]
    if _is_letter(character):
        homoglyphs = _HOMOGLYPHS.get(character, "") if borrows else ""
        letter_costs, arcs = {character: 0.0} | dict.fromkeys(
            homoglyphs, _HOMOGLYPH_COST
        ), []
    else:
        letter_costs = dict.fromkeys(_LEET_SUBSTITUTIONS.get(character, ""), _LEET_COST)
        arcs = [
            (
                run,
                (_END_SYMBOL,),
                0.0 if character == " " else _LITERAL_PUNCTUATION_COST,
            )
        ]
        if not character.isdigit():
            arcs.append(
                (
                    "",
                    (),
                    (
                        _INSERTED_SPACE_COST
                        if character == " "
                        else _INSERTED_PUNCTUATION_COST
                    ),
                )
            )
    collapse_cost = _DOUBLED_COST if len(run) == 2 else _ELONGATION_COST
    length_costs = {1: collapse_cost, min(len(run), 2): collapse_cost, len(run): 0.0}
    return arcs + [
        (
            letter * length,
            (_to_symbol(ord(letter)),) * length,
            letter_cost + length_cost,
        )
        for letter, letter_cost in letter_costs.items()
        for length, length_cost in length_costs.items()
    ]


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct highest-order n-grams in the texts' words and their frequencies."""
    words = split_words(texts)
    runs, word_ids = extract_letter_runs(pc.utf8_lower(words.distinct))
    codes, runs = arrays.factorize(runs)
    run_counts = np.bincount(codes, np.bincount(words.numbers)[word_ids])

    lengths = pc.utf8_length(runs).to_numpy()
    offsets = arrays.lengths_to_offsets(lengths + _NGRAM_ORDER)
    symbols = np.zeros(offsets[-1], np.uint64)
    code_points = np.frombuffer(
        "".join(runs.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    symbols[arrays.concat_ranges(offsets[:-1] + _NGRAM_ORDER - 1, lengths)] = (
        _to_symbol(code_points)
    )
    symbols[offsets[1:] - 1] = _END_SYMBOL

    positions = arrays.concat_ranges(offsets[:-1] + _NGRAM_ORDER - 2, lengths + 2)
    ngrams = symbols.copy()
    for lag in range(1, _NGRAM_ORDER):
        ngrams[lag:] |= symbols[:-lag] << np.uint64(_SYMBOL_BITS * lag)
    codes, distinct_ngrams = arrays.factorize(ngrams[positions])
    return distinct_ngrams.to_numpy(), np.bincount(
        codes, run_counts.repeat(lengths + 2)
    ).astype(np.int64)


def _hash_slot(ngrams: Packed, order: int) -> Packed:
    """Return the hash table slot for the last ``order`` symbols of an n-gram, or of each n-gram in an array."""
    keys = (
        ngrams & (1 << _SYMBOL_BITS * order) - 1 | order << _SYMBOL_BITS * _NGRAM_ORDER
    )
    return ((keys ^ keys >> 31) * _HASH_MULTIPLIER & (1 << 64) - 1) >> 64 - _SLOT_BITS


def _to_symbol(code_points: Packed) -> Packed:
    return code_points % _LETTER_SYMBOLS + _END_SYMBOL + 1


def _is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"
