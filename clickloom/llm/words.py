"""Split text batches into dictionary-encoded words, so expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from clickloom.llm import arrays


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[numbers[offsets[i]:offsets[i + 1]]]``."""

    numbers: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    def replaced_by(
        self, replacements: pa.Array, dtype: np.dtype = np.uint8
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each distinct word to its bytes in ``replacements`` and return the texts as a ragged array."""
        values, word_offsets = arrays.from_binary(
            replacements.take(self.numbers), dtype
        )
        return values, word_offsets[self.offsets]


def split_words(texts: pa.Array) -> Words:
    """Split texts into non-empty words on ASCII whitespace: space, tab, LF, vertical tab, form feed and CR."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = arrays.lengths_to_offsets(parts.value_lengths().to_numpy())
    if not is_word.all():
        words = words.filter(is_word)
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return Words(*arrays.factorize(words), offsets)


def split_before_separators(texts: pa.Array, separators: bytes) -> Words:
    """Split texts before each separator that follows a visible character. Concatenating the parts restores the text."""
    data, text_offsets = arrays.from_binary(texts)
    is_split = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_split[1:-1] |= data[1:] == separator
    is_split &= _follows_visible(data)
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    return Words(
        *arrays.factorize(arrays.to_binary(data, splits).view(pa.string())),
        np.searchsorted(splits, text_offsets),
    )


def is_interior_part(parts: pa.Array, separators: bytes) -> np.ndarray:
    """Return whether each part starts with a separator and ends with a visible character, as mid-text parts do."""
    data, offsets = arrays.from_binary(parts)
    starts_with_separator = np.isin(np.append(data, 0)[offsets[:-1]], list(separators))
    return (
        starts_with_separator
        & _follows_visible(data)[offsets[1:]]
        & (np.diff(offsets) > 0)
    )


def _follows_visible(data: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(data) + 1, bool)
    np.greater(data, 0x20, out=mask[1:])
    # In UTF-8, all non-ASCII whitespace is either two bytes with lead byte C2, or three with lead byte E1 to E3.
    mask[2:] &= data[:-1] != 0xC2
    mask[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return mask


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer words yields a single shingle of all its words, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)
    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + (width - 1) * (len(texts) + 1), np.uint64)
    padded[arrays.concat_ranges(starts, word_counts)] = word_hashes[words.numbers]

    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        hashes = arrays.mix64(hashes + padded[position : position + len(hashes)])
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = hashes[arrays.concat_ranges(starts, shingle_counts)]
    offsets = arrays.lengths_to_offsets(shingle_counts)

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


class WordCache:
    """Caches the result of ``compute`` for each word, using at most ``capacity`` bytes.

    When full, it evicts the newest half of its entries, because frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 48 << 20
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the result for each of ``distinct_words``, computing and storing any cache misses."""
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses).cast(pa.string())
        chunks = (
            new_words[start : start + 4096].to_numpy(zero_copy_only=False)
            for start in range(0, len(new_words), 4096)
        )
        new_results = [self._compute(chunk.tolist()) for chunk in chunks]
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, *new_results])

        results = self._results.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._capacity
        ):
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        return results
