from __future__ import annotations

import json
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickloom.llm.tokens import DocumentEncoder, Vocabulary


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("as_text", [False, True])
def test_special_token_encodes_to_its_id_unless_treated_as_text(
    tokenizer_dir, name, as_text
):
    text = "one <|endoftext|> two<|endoftext|>"
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    tokenizer.encode_special_tokens = as_text
    vocabulary = Vocabulary.from_file(
        tokenizer_dir / name, end_id=0, specials_as_text=as_text
    )
    ids, _ = DocumentEncoder(vocabulary).encode(pa.array([text]))
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert (tokenizer.token_to_id("<|endoftext|>") in ids) != as_text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batches_uncached_words_into_few_tokenizer_inputs(tokenizer_dir, name):
    text = " ".join(f"word{i}" for i in range(3000)) + " a|b | end \n"
    encoder = DocumentEncoder(Vocabulary.from_file(tokenizer_dir / name, end_id=0))
    tokenizer_spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == [
        *tokenizer_spy.encode(text, add_special_tokens=False).ids,
        0,
    ]
    assert (
        sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 100
    )


def test_preserves_id_of_character_normalized_to_separator(tokenizer_dir):
    definition = json.loads(
        (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    vocabulary = Vocabulary(
        json.dumps(definition | {"normalizer": {"type": "NFKC"}}), 0, 50_257
    )
    text = "one \N{FULLWIDTH VERTICAL LINE} two three"
    ids, _ = DocumentEncoder(vocabulary).encode(pa.array([text]))
    assert ids.tolist() == [
        *Tokenizer.from_str(vocabulary.definition)
        .encode(text, add_special_tokens=False)
        .ids,
        0,
    ]
