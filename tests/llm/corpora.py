"""Synthetic text corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

CONFLICTING_COLUMN_NAMES = (
    "Block count digest hash ids kept label length node n_removed n_words part rank row shard size slot start toxicity "
    "document a.b"
).split()

_SYLLABLES = "ba de ki lo mu ne ra si tu ve wan tor lin mes pa go fé".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random pronounceable words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (1, generate_text(1, 80)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c "),
    (5, "One"),
    (6, "  It's 2024:\n\n naïve  café — 語  🙂  é \x00 ΟΔΟΣ <|endoftext|> end. \n"),
    (7, generate_text(1, 80)),
    (8, generate_text(8, 60)),
    (8, generate_text(8, 60)),
    (8, generate_text(9, 70)),
    (None, generate_text(8, 60)),
    (None, None),
    (-5, generate_text(5, 60_000)),
    (2**62, "one"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def sample_rows(samples_dir: Path, scale_factor: str = "sf0.001") -> list[Row]:
    table = pq.read_table(samples_dir / scale_factor / "documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node of a small graph to the smallest node in its connected component, by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
