"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding)
and ``pages`` (page_id, url, html). Each job returns an audit of its operator's output: its decisions, with checksums
in place of large texts and token ids. Tokenizer files are read from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.boosting import TreeEnsemble
from clickloom.llm.embedding_dedup import link_embeddings
from clickloom.llm.html_text import extract_main_text
from clickloom.llm.jaccard import Similarity, near_duplicates
from clickloom.llm.packing import pack_documents
from clickloom.llm.passages import remove_repeated_passages
from clickloom.llm.quality import fit_quality_model, rate_quality
from clickloom.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from clickloom.llm.sharding import shuffle_into_shards
from clickloom.llm.token_store import read_token_store, write_token_store
from clickloom.llm.tokens import Vocabulary
from clickloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from clickloom.storage import materialize, scratch_folder

TOXICITY_THRESHOLD = 0.3

# Hold out the labels of a quarter of the documents to evaluate the toxicity model.
_HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 4 <=> 2"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def load_packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary for sequence packing, with id 0 as the end-of-document token."""
    return Vocabulary.from_file(
        _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def train_quality_model(spark: SparkSession, input_dir: str) -> TreeEnsemble:
    """Train a boosted-tree quality model on the labelled documents."""
    return fit_quality_model(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "labels"),
    )


def train_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents, excluding the held-out labels."""
    train_labels = read_table(spark, input_dir, "labels").where(
        f"NOT ({_HOLDOUT_CONDITION})"
    )
    return fit_toxicity_model(read_table(spark, input_dir, "documents"), train_labels)


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each piece."""
    pieces = pack_documents(
        read_table(spark, input_dir, "documents"),
        load_packing_vocabulary(tokenizer_dir),
        window=1024,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score, its prediction, and whether its label was held out from training."""
    scored = score_toxicity(
        read_table(spark, input_dir, "documents"),
        train_toxicity_model(spark, input_dir),
    )
    return scored.selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics, and whether it passes the base rules and the boosted-tree filter."""
    scored = rate_quality(
        read_table(spark, input_dir, "documents"), train_quality_model(spark, input_dir)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def embedding_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.9), its component, and whether it is the representative."""
    return link_embeddings(read_table(spark, input_dir, "embeddings"), min_cosine=0.9)


def shuffled_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 16 shards balanced by row count."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(
        read_table(spark, input_dir, "documents"), shards=16
    ).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and Jaccard similarity >= 0.85."""
    return near_duplicates(
        read_table(spark, input_dir, "documents"), Similarity(words=4, percent=85)
    )


def stored_tokens(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to a new token store, then read back each one's offset, token count and checksum."""
    vocabulary = Vocabulary.from_file(
        _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    path = scratch_folder(spark, "token-store")
    write_token_store(read_table(spark, input_dir, "documents"), vocabulary, path)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Materialize and return each document's SentencePiece ids, and check that they decode to the original text."""
    model = PieceModel.from_file(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    encoded = encode_pieces(read_table(spark, input_dir, "documents"), model)
    encoded = encoded.selectExpr(
        "doc_id", "ids", "sha2(coalesce(text, ''), 256) AS digest"
    )
    return decode_pieces(
        materialize(encoded, "piece-ids", compression="zstd"), model
    ).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "crc32(decoded) AS decoded_crc32",
        "sha2(decoded, 256) = digest AS round_trips",
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, input_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much is removed per document when each 50-byte substring is kept only in the first document containing it."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents, min_bytes=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename
