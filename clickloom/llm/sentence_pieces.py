"""SentencePiece encoding and decoding using an Aho-Corasick automaton and a single Viterbi pass.

At each character, the automaton's output links enumerate the pieces ending there, and each match relaxes the best score
for that position. Path scoring depends on the model type:

- Unigram: a path's score is the sum of its pieces' log probabilities.
- BPE: scores are merge priorities and cannot be meaningfully summed. However, a piece sequence is the BPE tokenization
  if and only if every adjacent pair tokenizes to that same pair (Berglund and van der Merwe, "Formalizing BPE
  Tokenization", 2023). Transitions between such compatible pieces have zero cost, and all others are disallowed.

In both cases, the best path matches the segmentation used to train the model. User-defined pieces, such as markup or
separators, are never split. Unigram models score them above all other pieces. BPE models extract them first by
leftmost-longest matching and run the Viterbi pass on the text between matches.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickloom.llm import arrays
from clickloom.llm.words import WordCache, split_before_separators
from clickloom.llm.workers import PerWorkerCache, sanitize_text, with_computed_columns

_SPACE_MARK = "▁"
_NO_PIECE = -1
_UNKNOWN_PENALTY = 10.0
_USER_BONUS_PER_BYTE = 0.1

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_ADDS_SPACE = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document's full ``text`` into an ``ids`` column of piece ids, without BOS or EOS ids.

    Null or empty text yields no ids. Out-of-vocabulary characters use byte fallback, or the unknown id if the model has
    no byte pieces. Each input row produces one output row regardless of its other columns. An existing ``ids`` column
    is overwritten.
    """
    encoder = PerWorkerCache(documents.sparkSession, PieceEncoder, model)
    return with_computed_columns(
        documents,
        sanitize_text(),
        lambda texts: {"ids": encoder.value.encode(texts)},
        "ids array<int>",
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    The result is the original text after model normalization; SentencePiece treats U+2581 as a space. Null lists and
    control ids decode to an empty string, null and unknown ids to " ⁇ ", and invalid UTF-8 to U+FFFD.
    """
    decoder = PerWorkerCache(df.sparkSession, PieceDecoder, model)
    return with_computed_columns(
        df,
        F.col("ids"),
        lambda ids: {"decoded": decoder.value.decode(ids)},
        "decoded string",
    )


@dataclass(frozen=True)
class PieceModel:
    """A parsed unigram or BPE model file. Pieces are indexed by id, with space markers replaced by plain spaces."""

    content: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges: bool
    adds_space: bool

    @classmethod
    def from_file(cls, path: str | Path) -> PieceModel:
        """Load a unigram or BPE model.

        Raises ``ValueError`` for other model types and for models with unused pieces or whitespace as a suffix.
        """
        content = Path(path).read_bytes()
        fields = list(_fields(content))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        kinds = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        pieces_supported = _UNUSED not in kinds and not trainer_spec.get(
            _SPACE_AS_SUFFIX
        )
        if model_type not in (_UNIGRAM, _BPE) or not pieces_supported:
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        processor = SentencePieceProcessor(model_proto=content)
        ids = range(len(kinds))
        pieces = [processor.id_to_piece(id_).replace(_SPACE_MARK, " ") for id_ in ids]
        scores = [processor.get_score(id_) for id_ in ids]
        return cls(
            content,
            pieces,
            scores,
            kinds,
            model_type == _BPE,
            bool(normalizer_spec.get(_ADDS_SPACE, True)),
        )

    def ids_by_piece(self, kind: int) -> dict[str, int]:
        return {
            piece: id_
            for id_, piece in enumerate(self.pieces)
            if self.kinds[id_] == kind
        }

    def unigram_scores(self) -> list[np.float32]:
        """Return each piece's unigram score as float32, so rounding breaks ties between paths as it does in training."""
        scores = np.array(self.scores, np.float32)
        for piece, id_ in self.ids_by_piece(_USER_DEFINED).items():
            scores[id_] = _USER_BONUS_PER_BYTE * (
                len(piece.replace(" ", _SPACE_MARK).encode()) - 1
            )
        return list(scores)


class PieceEncoder:
    """Encodes texts as piece ids. Results are cached per word if no piece spans a word and the whitespace after it."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normalizer = SentencePieceProcessor(model_proto=model.content)
        normal = model.ids_by_piece(_NORMAL)
        user_defined = model.ids_by_piece(_USER_DEFINED)
        self._ids, self._whole_ids = (
            (normal, user_defined) if model.merges else (normal | user_defined, {})
        )
        user_defined_pattern = "|".join(
            map(re.escape, sorted(self._whole_ids, key=len, reverse=True))
        )
        self._whole_pieces = re.compile(f"({user_defined_pattern})")
        self._byte_ids = [id_ for _, id_ in sorted(model.ids_by_piece(_BYTE).items())]
        self._unknown_id = model.kinds.index(_UNKNOWN)
        self._scores = (
            [0.0] * len(model.scores) if model.merges else model.unigram_scores()
        )
        self._unknown_score = min(self._scores) - _UNKNOWN_PENALTY
        self._may_follow = (
            lru_cache(1 << 18)(self._stay_apart)
            if model.merges
            else lambda left_id, right_id: True
        )
        self._automaton = _AhoCorasickAutomaton(
            {
                piece: id_
                for piece, id_ in self._ids.items()
                if not model.merges or self._merged(piece) == [piece]
            }
        )
        continuation_chars = {
            char
            for piece in normal | user_defined
            for prev_char, char in pairwise(piece)
            if prev_char > " "
        }
        self._separators = bytes(
            separator
            for separator in b" \n"
            if chr(separator) not in continuation_chars
        )
        if not self._byte_ids:
            # Consecutive unknown characters collapse into one id, so only split before in-vocabulary separators.
            self._separators = bytes(
                separator
                for separator in self._separators
                if chr(separator) in self._ids
            )
        self._memo = WordCache(self._encode_each)

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._normalizer.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        words = split_before_separators(
            pa.array(normalized, pa.string()), self._separators
        )
        return arrays.to_lists(*words.replaced_by(self._memo(words.distinct), np.int32))

    def _encode_each(self, words: list[str]) -> pa.Array:
        id_lists = list(
            map(
                self._segment_around_whole_pieces if self._whole_ids else self._segment,
                words,
            )
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return arrays.to_binary(
            ids, arrays.lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        )

    def _segment_around_whole_pieces(self, word: str) -> list[int]:
        prefix, *parts = self._whole_pieces.split(word)
        ids = self._segment(prefix)
        for piece, trailing_text in zip(parts[::2], parts[1::2], strict=True):
            ids += [self._whole_ids[piece], *self._segment(trailing_text)]
        return ids

    def _segment(self, word: str) -> list[int]:
        return self._trace_back(word, self._best_last_pieces(word))

    def _best_last_pieces(self, word: str) -> list[int]:
        """Run the Viterbi forward pass and return the last piece id of each prefix's best segmentation."""
        automaton = self._automaton
        scores = self._scores
        is_valid_transition = self._may_follow
        children = automaton.children
        failure = automaton.failure
        outputs = automaton.outputs
        best_scores = [0.0]
        backpointers = [_NO_PIECE]
        state = 0
        for char in word:
            while state and char not in children[state]:
                state = failure[state]
            state = children[state].get(char, 0)
            best_score = (
                -math.inf
                if char in self._ids
                else best_scores[-1] + self._unknown_score
            )
            best_id = _NO_PIECE
            output = outputs[state]
            while output:
                piece_id, length, output = output
                score = best_scores[-length] + scores[piece_id]
                if score > best_score and is_valid_transition(
                    backpointers[-length], piece_id
                ):
                    best_score, best_id = score, piece_id
            best_scores.append(best_score)
            backpointers.append(best_id)
        return backpointers

    def _trace_back(self, word: str, backpointers: list[int]) -> list[int]:
        ids, end, pieces = [], len(word), self._model.pieces
        while end:
            if (piece_id := backpointers[end]) != _NO_PIECE:
                ids.append(piece_id)
                end -= len(pieces[piece_id])
                continue
            end -= 1
            if self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids[::-1]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        pair = [self._model.pieces[left_id], self._model.pieces[right_id]]
        return left_id == _NO_PIECE or self._merged("".join(pair)) == pair

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges in priority order to the text of one or two pieces, breaking ties by leftmost position."""
        parts = list(text)
        ids = self._ids
        scores = self._model.scores
        while merges := [
            (-scores[ids[a + b]], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ids
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


class PieceDecoder:
    """Decodes lists of piece ids into texts."""

    def __init__(self, model: PieceModel) -> None:
        self._unknown_id = model.kinds.index(_UNKNOWN)
        special_piece_bytes = {_UNKNOWN: " ⁇ ".encode(), _CONTROL: b""}
        piece_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if kind == _BYTE
                else special_piece_bytes.get(kind, piece.encode())
            )
            for piece, kind in zip(model.pieces, model.kinds, strict=True)
        ]
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._added = b" " if model.adds_space else b""

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, piece_offsets = arrays.from_binary(self._spellings.take(ids))
        texts = arrays.to_binary(
            data,
            piece_offsets[
                arrays.lengths_to_offsets(
                    id_lists.value_lengths().fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [
                text.removeprefix(self._added).decode(errors="replace")
                for text in texts.to_pylist()
            ],
            "utf8",
        )


class _AhoCorasickAutomaton:
    """A trie of pieces with Aho-Corasick failure and output links. State 0 is the root.

    Attributes:
        failure: For each state, the state of its longest proper suffix in the trie.
        outputs: For each state, the longest piece ending there as ``(id, length, next shorter match)``, or None.
    """

    def __init__(self, ids: Mapping[str, int]) -> None:
        self.children: list[dict[str, int]] = [{}]
        terminals = {}
        for piece, id_ in ids.items():
            state = 0
            for char in piece:
                state = self.children[state].setdefault(char, len(self.children))
                if state == len(self.children):
                    self.children.append({})
            terminals[state] = id_, len(piece)

        self.failure = [0] * len(self.children)
        self.outputs: list[tuple | None] = [None] * len(self.children)
        queue = deque(self.children[0].values())
        while queue:
            state = queue.popleft()
            suffix_output = self.outputs[self.failure[state]]
            self.outputs[state] = (
                (*terminals[state], suffix_output)
                if state in terminals
                else suffix_output
            )
            for char, child in self.children[state].items():
                suffix = self.failure[state]
                while suffix and char not in self.children[suffix]:
                    suffix = self.failure[suffix]
                self.failure[child] = self.children[suffix].get(char, 0)
                queue.append(child)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message.

    Needed because the sentencepiece library doesn't expose the model type.
    """
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
