"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The quality and toxicity
filters train on the ``documents`` and ``labels`` in ``sf_dir``. All stages but the last return the columns of ``docs``.

Null and empty texts fail the quality rules; later stages pass them through. Both deduplication stages collapse rows
with the same ID and text. Rows with a null ID are never near duplicates, and are ordered last in passage deduplication.
Extra columns are preserved regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.jaccard import Similarity, drop_near_duplicates
from clickloom.llm.jobs import (
    TOXICITY_THRESHOLD,
    load_packing_vocabulary,
    train_quality_model,
    read_table,
    train_toxicity_model,
)
from clickloom.llm.packing import pack_documents
from clickloom.llm.passages import remove_repeated_passages
from clickloom.llm.quality import rate_quality
from clickloom.llm.toxicity import score_toxicity
from clickloom.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or the boosted tree model."""
    return (
        rate_quality(_wrap_input_rows(docs), train_quality_model(spark, sf_dir))
        .where("kept")
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic after spelling normalization."""
    scored = score_toxicity(_wrap_input_rows(docs), train_toxicity_model(spark, sf_dir))
    return scored.where(F.col("toxicity") < TOXICITY_THRESHOLD).select("document.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document. Drop documents that become empty."""
    # Avoid shuffling the text twice: the copy in the struct only records whether it was null.
    wrapped_docs = _wrap_input_rows(docs).withColumn(
        "document", F.col("document").withField("text", F.substring("text", 1, 0))
    )
    cleaned = remove_repeated_passages(
        wrapped_docs, min_bytes=50, whole_characters=True
    )
    document = F.col("document").withField(
        "text", F.concat("document.text", F.col("kept").cast("string"))
    )
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars",
            F.expr("IF(n_removed > 0, length(string(kept)), document.n_chars)"),
        )
    return (
        cleaned.where("n_removed < greatest(n_bytes, 1)")
        .select(document.alias("document"))
        .select("document.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their token IDs, into sequences of 1,024 tokens."""
    return pack_documents(docs, load_packing_vocabulary(), window=1024).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in a struct, so output columns can't overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
