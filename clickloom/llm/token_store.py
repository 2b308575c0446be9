"""On-disk storage for token ids, entropy-coded in independent blocks that share one frequency table.

A store is a directory containing:

- ``blocks/``: one row per block, sorted by ascending ``doc_id`` across files. Each row holds the encoded ``block`` (see
  :mod:`clickloom.llm.rans`), its token offset in the corpus (``start``), and its documents' ids and lengths. Using
  Parquet as the container lets Spark commit files safely on any file system, split them across readers and prune
  blocks by id.
- ``frequencies.json``: the shared frequency table. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import arrays
from clickloom.llm.rans import RansCoder, scale_counts
from clickloom.llm.tokens import DocumentEncoder, Vocabulary
from clickloom.llm.workers import PerWorkerCache, sanitize_text
from clickloom.storage import materialize
from clickloom.storage.files import Folder

_FREQUENCIES_FILE = "frequencies.json"
_BLOCK_SCHEMA = "start long, min_doc_id long, max_doc_id long, doc_ids array<long>, lengths array<long>, block binary"
_UNCOMPRESSED_BLOCK_SCHEMA = (
    "part long, start long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary, "
    "used array<long>, counts array<long>"
)


def write_token_store(
    documents: DataFrame, vocabulary: Vocabulary, path: str, block_tokens: int = 1 << 20
) -> None:
    """Tokenize the documents, append the EOS id to each, and write them to a new store. Fails if the store exists.

    A block holds whole documents totalling at most ``block_tokens`` tokens, or a single oversized document. Null or
    empty text is stored as just the EOS id. Every row is written: null ids sort first, and rows with duplicate ids are
    ordered by text hash. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    raw_blocks = materialize(
        _build_uncompressed_blocks(documents, vocabulary, block_tokens),
        "token-blocks",
        compression="zstd",
    )
    frequencies = scale_counts(_count_token_ids(raw_blocks, vocabulary.size))
    tokens_by_partition = dict(
        sorted(raw_blocks.groupBy("part").sum("n_tokens").collect())
    )
    partition_offsets = dict(
        zip(
            tokens_by_partition,
            accumulate(tokens_by_partition.values(), initial=0),
            strict=False,
        )
    )
    coder = PerWorkerCache(spark, RansCoder, frequencies)
    dtype = vocabulary.dtype

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_row_batches(batches):
            doc_id_bounds = pc.min_max(row["doc_ids"].flatten())
            yield pa.record_batch(
                {
                    "start": pc.add(
                        row["start"], partition_offsets[row["part"][0].as_py()]
                    ),
                    "min_doc_id": pa.repeat(doc_id_bounds["min"], 1),
                    "max_doc_id": pa.repeat(doc_id_bounds["max"], 1),
                    "doc_ids": row["doc_ids"],
                    "lengths": row["lengths"],
                    "block": [
                        coder.value.encode(arrays.from_binary(row["ids"], dtype)[0])
                    ],
                    "part": [f"{row['part'][0].as_py():08d}"],
                }
            )

    blocks = raw_blocks.drop("used", "counts").mapInArrow(
        encode_blocks, f"{_BLOCK_SCHEMA}, part string"
    )
    blocks.sortWithinPartitions("part", "start").write.partitionBy("part").parquet(
        f"{path}/blocks", compression="none"
    )
    Folder(spark, path).create(
        _FREQUENCIES_FILE, json.dumps(frequencies.tolist()).encode()
    )


def read_token_store(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read and decode a store, optionally filtered to an inclusive ``doc_id`` range. A corrupt block fails the job.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``, and ``ids`` as little-endian
    unsigned 32-bit integers.
    """
    coder = PerWorkerCache(
        spark,
        RansCoder,
        np.array(json.loads(Folder(spark, path).read_text(_FREQUENCIES_FILE))),
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_row_batches(batches):
            doc_ids = row["doc_ids"].flatten()
            lengths = row["lengths"].flatten()
            doc_start, doc_stop = (
                _find_range_bounds(id_range, doc_ids) if id_range else (0, len(doc_ids))
            )
            offsets = arrays.lengths_to_offsets(lengths.to_numpy())[
                doc_start : doc_stop + 1
            ]
            ids = coder.value.decode(row["block"][0].as_py(), offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_start:doc_stop],
                    "start": row["start"][0].as_py() + offsets[:-1],
                    "n_tokens": lengths[doc_start:doc_stop],
                    "ids": arrays.to_binary(ids, offsets - offsets[0]),
                }
            )

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if id_range:
        blocks = blocks.where(
            (F.col("max_doc_id") >= id_range[0]) & (F.col("min_doc_id") <= id_range[1])
        )
    return blocks.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _build_uncompressed_blocks(
    documents: DataFrame, vocabulary: Vocabulary, block_tokens: int
) -> DataFrame:
    """Tokenize documents into uncompressed blocks with occurrence counts per token id.

    ``part`` is the range partition id, and ``start`` is the block's token offset within that partition.
    """
    encoder = PerWorkerCache(documents.sparkSession, DocumentEncoder, vocabulary)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            batch_ids, offsets = encoder.value.encode(batch["text"])
            for doc_start, doc_stop in arrays.iter_row_slices(offsets, block_tokens):
                ids = batch_ids[offsets[doc_start] : offsets[doc_stop]]
                counts = np.bincount(ids)
                yield pa.record_batch(
                    {
                        "part": [partition_id],
                        "start": [token_offset],
                        "n_tokens": [len(ids)],
                        "doc_ids": arrays.to_lists(
                            batch["doc_id"][doc_start:doc_stop],
                            np.array([0, doc_stop - doc_start]),
                        ),
                        "lengths": [np.diff(offsets[doc_start : doc_stop + 1])],
                        "ids": [ids.tobytes()],
                        "used": [np.flatnonzero(counts)],
                        "counts": [counts[counts > 0]],
                    }
                )
                token_offset += len(ids)

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(tokenize, _UNCOMPRESSED_BLOCK_SCHEMA)
    )


def _count_token_ids(raw_blocks: DataFrame, vocab_size: int) -> np.ndarray:
    totals = (
        raw_blocks.select(F.inline(F.arrays_zip("used", "counts")))
        .groupBy("used")
        .sum("counts")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _find_range_bounds(id_range: tuple[int, int], doc_ids: pa.Array) -> tuple[int, int]:
    """Return the slice bounds of the inclusive ``id_range`` in ``doc_ids``, which must be sorted with nulls first."""
    non_null_ids = doc_ids.drop_null().to_numpy()
    start = np.searchsorted(non_null_ids, id_range[0])
    stop = np.searchsorted(non_null_ids, id_range[1], "right")
    return doc_ids.null_count + start, doc_ids.null_count + max(start, stop)


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
