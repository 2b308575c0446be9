from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from clickloom.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpora import EDGE_CASE_ROWS, sample_rows


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel.from_file(tokenizer_dir / "piece_bpe_32k.model")


def random_texts(fragments):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]


def encode_protobuf_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_model_file(folder, pieces, model_type=1):
    """Write a SentencePiece model without normalization from ``(piece, score, piece_type)`` tuples."""
    encoded_pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    path = folder / "by_hand.model"
    path.write_bytes(
        b"".join(encoded_pieces)
        + encode_protobuf_field(2, bytes([0x18, model_type]))
        + encode_protobuf_field(3, bytes([0x20, 0]))
    )
    return path


def test_bpe_ids_match_sentencepiece(model, samples):
    texts = [text for _, text in sample_rows(samples)] + [
        "a" * 5000,
        " " * 100,
        "=" * 333,
        "▁x",
    ]
    texts += random_texts(
        [*"aeht.-=_1é語🙂\n\t\r\xa0\U0010ffff", " ", " ", "    ", "in", "the", "\r\n"]
    )
    reference = SentencePieceProcessor(model_proto=model.content)
    assert PieceEncoder(model).encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


@pytest.mark.parametrize("extra", [[], ["a▁b"]])
def test_unigram_ids_match_sentencepiece(tmp_path, extra):
    tokens = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "bc",
        "abc",
        "▁abc",
        "bca",
        "cb",
        "dc",
        *extra,
    ]
    rng = random.Random(1)
    pieces = [
        ("<unk>", 0, 2),
        *((token, -rng.randint(2000, 9000) / 1024, 1) for token in tokens),
    ]
    unigram = PieceModel.from_file(write_model_file(tmp_path, pieces))
    texts = random_texts([*"aabbcc  dx\n"])
    expected = SentencePieceProcessor(model_proto=unigram.content).encode(
        texts, num_threads=1
    )
    assert PieceEncoder(unigram).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_user_defined_pieces_match_sentencepiece(tmp_path, model_type):
    tokens = ["ab", "▁a", "<b", "b>", "▁ab", "▁", "a", "b", "<", ">", "\n"]
    pieces = [
        ("<unk>", 0, 2),
        *((token, 0, 4) for token in ("<b>", "<b><b>", "[a▁b]", "[\n]")),
    ]
    pieces += [(token, -3 - 1.1**rank, 1) for rank, token in enumerate(tokens)]
    custom_model = PieceModel.from_file(write_model_file(tmp_path, pieces, model_type))
    texts = random_texts([*"aabb <>x\n", "<b>", "[a b]", "[\n]"])
    reference = SentencePieceProcessor(model_proto=custom_model.content)
    ids = PieceEncoder(custom_model).encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert PieceDecoder(custom_model).decode(ids).to_pylist() == reference.decode(
        ids.to_pylist(), num_threads=1
    )


@pytest.mark.parametrize(
    ("kind", "model_type"), [(5, 1), (1, 3)], ids=["unused piece", "word model"]
)
def test_rejects_unsupported_models(tmp_path, kind, model_type):
    with pytest.raises(ValueError, match="not a plain"):
        PieceModel.from_file(
            write_model_file(
                tmp_path, [("<unk>", 0, 2), ("a", -1, 1), ("b", -2, kind)], model_type
            )
        )


def test_decodes_edge_case_ids(model):
    id_lists = pa.array(
        [None, [], [1, 272, 2], [272, None, -1, 10**6], [3 + 0xFF]],
        pa.list_(pa.int32()),
    )
    assert PieceDecoder(model).decode(id_lists).to_pylist() == [
        "",
        "",
        "the",
        "the" + " ⁇ " * 3,
        "�",
    ]


def test_edge_case_rows_round_trip(model, odd_documents, no_documents):
    rows = decode_pieces(encode_pieces(odd_documents, model), model).collect()
    reference = SentencePieceProcessor(model_proto=model.content)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        (row.ids, row.decoded) == (reference.encode(row.text or ""), row.text or "")
        for row in rows
    )
    assert decode_pieces(encode_pieces(no_documents, model), model).collect() == []
