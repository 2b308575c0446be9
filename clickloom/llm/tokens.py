"""Encode whole documents as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickloom.llm import arrays
from clickloom.llm.words import WordCache, split_before_separators, is_interior_part

# The probes cover each character class on both sides of each kind of whitespace.
_PROBE_WORDS = ("of", "the", "It's", "2024", ".", "end.", "):", "É", "語", "'s")
_PROBE_SEPARATORS = (" ", "  ", "\n", "\n\n", " \n ", "\r\n", "\t ")
_PROBES = [
    "".join(parts)
    for parts in product(_PROBE_WORDS, _PROBE_SEPARATORS, (*_PROBE_WORDS, ""))
]

_DELIMITER = " |"
_PARTS_PER_LINE = 64


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer with its end-of-document id and vocabulary size.

    Attributes:
        specials_as_text: Encode special token strings as ordinary text, so documents cannot inject control tokens.
    """

    definition: str
    end_id: int
    size: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, specials_as_text: bool = False
    ) -> Vocabulary:
        """Load a tokenizer file. Its content is sent to executors, so they don't need access to the file."""
        definition = Path(path).read_text(encoding="utf-8")
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        if not 0 <= end_id <= size:
            raise ValueError(f"the end id must lie between 0 and {size}")
        return cls(definition, end_id, max(size, end_id + 1), specials_as_text)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest dtype that holds every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


class DocumentEncoder:
    """Encodes texts to the same ids as ``tokenizers`` without added special tokens, then appends the end id.

    Most tokenizers never merge the end of a word with the whitespace after it. For those, texts are split at these
    boundaries and each distinct part is encoded only once. Probe texts determine which separators, if any, are safe.

    The library's per-text overhead is about the cost of encoding a word, so uncached parts are batched into lines.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self._divider_ids = self._tokenizer.encode(
            _DELIMITER, add_special_tokens=False
        ).ids
        self._separators = self._safe_separators()
        self._memo = WordCache(partial(self._encode_in_lines, self._separators))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array."""
        parts = split_before_separators(texts, self._separators)
        ids, offsets = parts.replaced_by(
            self._memo(parts.distinct), self._vocabulary.dtype
        )
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _encode_in_lines(self, separators: bytes, parts: list[str]) -> pa.Array:
        """Encode parts in delimited lines. Parts without a safe boundary at both ends are encoded individually."""
        if not (parts and separators and len(self._divider_ids) == 1):
            return self._encode_each(parts)
        parts_array = pa.array(parts, pa.string())
        has_delimiter = pc.match_substring(parts_array, _DELIMITER.strip()).to_numpy(
            zero_copy_only=False
        )
        is_batchable = is_interior_part(parts_array, separators) & ~has_delimiter
        batchable = list(compress(parts, is_batchable.tolist()))
        lines = (
            batchable[start : start + _PARTS_PER_LINE]
            for start in range(0, len(batchable), _PARTS_PER_LINE)
        )
        encoded = self._encode_each(
            [_DELIMITER.join(line) + _DELIMITER for line in lines]
        )
        ids, _ = arrays.from_binary(encoded, self._vocabulary.dtype)
        ends = np.flatnonzero(ids == self._divider_ids[0])
        if len(ends) != len(batchable):
            # Other characters also map to the delimiter's id, through normalization or as unknown tokens.
            return self._encode_each(parts)
        batched_ids = arrays.to_binary(
            np.delete(ids, ends),
            arrays.lengths_to_offsets(np.diff(ends, prepend=-1) - 1),
        )
        unbatched_ids = self._encode_each(
            list(compress(parts, (~is_batchable).tolist()))
        )
        indices = (
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                len(batchable) + np.cumsum(~is_batchable),
            )
            - 1
        )
        return pa.concat_arrays([batched_ids, unbatched_ids]).take(indices)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), self._vocabulary.dtype)
        return arrays.to_binary(
            ids, arrays.lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        )

    def _safe_separators(self) -> bytes:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        ):
            expected = self._encode_each(_PROBES)
            for separators in (b" \n", b" "):
                parts = split_before_separators(pa.array(_PROBES), separators)
                distinct_parts = parts.distinct.to_pylist()
                encodings = self._encode_each(distinct_parts), self._encode_in_lines(
                    separators, distinct_parts
                )
                if all(
                    arrays.to_binary(*parts.replaced_by(ids)).equals(expected)
                    for ids in encodings
                ):
                    return separators
        return b""
