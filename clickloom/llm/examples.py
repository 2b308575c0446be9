"""Sample a bounded number of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.workers import sanitize_text
from clickloom.operators.relational import top_n_per_key


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` documents, sampled by a hash of their id.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. Examples are deduplicated by id.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = (
        valid_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = documents.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return top_n_per_key(examples, ["doc_id"], [F.asc("text")], 1, "version").drop(
        "version"
    )
