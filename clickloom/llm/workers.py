"""Utilities for running this package's vectorized code in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property
from typing import Any, Generic, TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.storage import ship_package

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20

State = TypeVar("State")

_worker_state_cache: dict[str, Any] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and set an Arrow batch size for long texts, unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    ship_package(spark)


class PerWorkerCache(Generic[State]):
    """An object that each Python worker builds once from broadcast arguments and reuses across tasks.

    Each worker caches only the most recently built object. Eviction does not affect results.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., State], *args: Any
    ) -> None:
        prepare_workers(spark)
        self._key = uuid4().hex
        self._build = factory
        self._arguments = spark.sparkContext.broadcast(args)

    @cached_property
    def value(self) -> State:
        if self._key not in _worker_state_cache:
            _worker_state_cache.clear()
            _worker_state_cache[self._key] = self._build(*self._arguments.value)
        return _worker_state_cache[self._key]


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_computed_columns(
    df: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow batches of ``input_column``.

    Existing columns with the same names are replaced. Only ``input_column`` is serialized to Python.
    """
    prepare_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)

    def compute_batch(values: pa.Array) -> pa.Array:
        columns = compute(values)
        return pa.StructArray.from_arrays(
            [columns[name] for name in return_type.names], return_type.names
        )

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it in every filter on its result.
    compute_udf = F.arrow_udf(compute_batch, return_type).asNondeterministic()
    temp_column = f"_computed_{uuid4().hex}"
    computed = df.withColumn(temp_column, compute_udf(input_column))
    return computed.withColumns(
        {name: F.col(temp_column)[name] for name in return_type.names}
    ).drop(temp_column)
