from __future__ import annotations

from itertools import permutations

import pyarrow as pa

from clickloom.llm.blocks import NO_ID, Block, DocumentBlocks
from tests.llm.corpora import create_documents_df, generate_text


def test_block_is_independent_of_row_order():
    for rows in permutations([(3, "b"), (1, "b"), (1, "b"), (2, "a"), (None, "")]):
        block = Block.of(
            pa.Table.from_pylist(
                [{"block": 7, "doc_id": doc_id, "text": text} for doc_id, text in rows]
            )
        )
        assert (block.texts.to_pylist(), block.first_ids.tolist()) == (
            ["", "a", "b"],
            [NO_ID, 2, 1],
        )
        assert (block.rows["doc_id"].to_pylist(), block.text_numbers.tolist()) == (
            [1, 2, 3, None],
            [2, 1, 2, 0],
        )


def test_heavily_duplicated_text_does_not_skew_block_sizes(spark):
    duplicate_text = generate_text(0, 100)
    rows = [
        (n, duplicate_text if n % 3 == 0 else generate_text(n, 100))
        for n in range(3000)
    ] + [(7, duplicate_text)] * 1000
    blocks = DocumentBlocks.of(create_documents_df(spark, rows), block_bytes=60_000)
    sizes = [size for _, size in blocks.rows.groupBy("block").count().collect()]
    assert sum(sizes) == 3001 and max(sizes) < 3 * 60_000 / len(duplicate_text)
