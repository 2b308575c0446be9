"""Tests for word splitting, the word cache, and word-by-word encoding."""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import arrays
from clickloom.llm.tokens import DocumentEncoder, Vocabulary
from clickloom.llm.words import WordCache, split_words
from tests.llm.corpora import reference_connected_components

_TEXT_FRAGMENTS = [
    *"ab1.'Σé語🙂 \n\t\r\x0b\x1c\x85\xa0 　́",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    actual = [
        words.distinct.take(words.numbers[start:end]).to_pylist()
        for start, end in pairwise(words.offsets)
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir, name):
    _assert_matches_reference_tokenizer(
        Vocabulary.from_file(tokenizer_dir / name, end_id=2)
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tokenizer_dir):
    definition = json.loads(
        (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    definition["normalizer"] = {"type": "Prepend", "prepend": "_"}
    _assert_matches_reference_tokenizer(Vocabulary(json.dumps(definition), 2, 50_257))


def _assert_matches_reference_tokenizer(vocabulary):
    encoder = DocumentEncoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @HYPOTHESIS_SETTINGS
    @given(TEXTS)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


def test_full_cache_evicts_newer_words_and_retains_earliest():
    cache_misses = []

    def to_uppercase(words):
        cache_misses.extend(words)
        return pa.array([word.upper() for word in words], pa.string())

    cache = WordCache(to_uppercase, capacity=400)
    for batch in range(30):
        words = ["the", *(f"w{batch}-{i}" for i in range(10)), "w5-9"][
            : 11 + (batch == 29)
        ]
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]
    assert (cache_misses.count("the"), cache_misses.count("w5-9")) == (1, 2)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_union_sets_uses_smallest_member_as_root(edges):
    roots = np.arange(20)
    arrays.union_sets(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(20), edges)
