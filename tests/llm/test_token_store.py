from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from clickloom.llm.rans import RansCoder, CorruptBlockError, scale_counts
from clickloom.llm.token_store import read_token_store, write_token_store
from clickloom.llm.tokens import Vocabulary
from clickloom.runtime import session_settings
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, sample_rows


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.from_file(tokenizer_dir / "word_bpe_49k.json", end_id=2)


def make_skewed_ids(count, size=70_000):
    ids = np.random.default_rng(count).zipf(1.3, count) % size
    return ids, RansCoder(scale_counts(np.bincount(ids, minlength=size)))


def assert_store_matches_rows(stored_rows, input_rows, vocabulary):
    tokenizer, stored_rows = Tokenizer.from_str(vocabulary.definition), sorted(
        stored_rows, key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text in input_rows
    )
    assert (
        Counter(
            (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
        )
        == expected
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 1023, 1024, 5000, 300_001])
def test_blocks_round_trip_in_full_and_from_any_checkpoint(count):
    ids, coder = make_skewed_ids(count)
    block = coder.encode(ids)
    for start, stop in [
        (0, count),
        (count // 2, count),
        (count // 3, count // 2),
        (count, count),
    ]:
        assert np.array_equal(coder.decode(block, start, stop), ids[start:stop])


def test_single_symbol_block_round_trips():
    ids, coder = make_skewed_ids(3000, size=1)
    assert np.array_equal(coder.decode(coder.encode(ids)), ids)


def test_compressed_size_is_close_to_entropy():
    ids, coder = make_skewed_ids(1_000_000)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert len(coder.encode(ids)) < 1.03 * entropy_bytes


def test_detects_corruption_and_mismatched_frequency_table():
    ids, coder = make_skewed_ids(600)
    block = coder.encode(ids)
    # Deliberately corrupt each byte in turn by flipping one bit.
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*bit_flipped_blocks, block[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupt_block)
    with pytest.raises(CorruptBlockError):
        make_skewed_ids(700)[1].decode(block)


def test_store_is_sorted_across_files_and_supports_range_reads(
    spark, samples, vocabulary, tmp_path
):
    rows = sample_rows(samples)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            create_documents_df(spark, rows),
            vocabulary,
            str(tmp_path),
            block_tokens=5000,
        )
    stored_rows = read_token_store(spark, str(tmp_path)).collect()
    assert_store_matches_rows(stored_rows, rows, vocabulary)

    files = sorted(tmp_path.glob("blocks/*/*.parquet"))
    starts = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert len(starts) > len(files) > 1 and starts == sorted(starts)
    rows_in_range = read_token_store(spark, str(tmp_path), id_range=(37, 81)).collect()
    assert sorted(rows_in_range) == sorted(
        row for row in stored_rows if 37 <= row.doc_id <= 81
    )


def test_stores_all_edge_case_rows(spark, odd_documents, vocabulary, tmp_path):
    write_token_store(odd_documents, vocabulary, str(tmp_path))
    assert_store_matches_rows(
        read_token_store(spark, str(tmp_path)).collect(), EDGE_CASE_ROWS, vocabulary
    )
    assert [
        row.doc_id
        for row in read_token_store(spark, str(tmp_path), id_range=(0, 2)).collect()
    ] == [1, 2]


def test_empty_store_is_readable_and_not_overwritten(
    spark, no_documents, vocabulary, tmp_path
):
    write_token_store(no_documents, vocabulary, str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_store(no_documents, vocabulary, str(tmp_path))
