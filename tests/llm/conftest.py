from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def odd_documents(spark: SparkSession) -> DataFrame:
    """Return edge-case documents: nulls, empty and very long texts, and duplicate rows.

    Includes extra columns whose names conflict with those the operators use.
    """
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])
