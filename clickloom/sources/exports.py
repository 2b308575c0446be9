"""Readers for the tracker's exports."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.time import timestamp
from clickloom.sources import schemas
from clickloom.sources.schemas import Source

CATALOG_PREFIX = "catalog:"
# Optional partition column holding the date of synced_at. Enables partition pruning when filtering by load time.
LOAD_DATE_COLUMN = "synced_date"


@dataclass(frozen=True)
class Exports:
    """Reader for the exported tables.

    Rows are returned as delivered, including redelivered duplicates. Each transformation deduplicates after selecting
    the columns it needs, or skips deduplication if duplicates can't affect its result. The first read of a source
    raises ``SchemaMismatch`` if it doesn't match its declared schema.

    Attributes:
        location: A directory with one ``<table>.parquet`` file or directory per table, or ``catalog:<database>``.
        synced_before: If set, rows loaded at or after this time are excluded.
        synced_from: If set, rows loaded before this time are excluded.
    """

    spark: SparkSession
    location: str
    synced_before: datetime | None = None
    synced_from: datetime | None = None
    _validated: set[str] = field(default_factory=set, repr=False, compare=False)

    def events(self) -> DataFrame:
        return self.read(schemas.EVENTS)

    def pageviews(self) -> DataFrame:
        return self.read(schemas.PAGEVIEWS)

    def native_sessions(self) -> DataFrame:
        return self.read(schemas.SESSIONS)

    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    def migrations(self) -> DataFrame:
        return self.read(schemas.MIGRATIONS)

    def funnel_steps(self) -> DataFrame:
        return self.read(schemas.FUNNEL_STEPS)

    def event_table(self, event_name: str) -> DataFrame:
        """Read the table for one event type, including any property columns beyond the declared schema."""
        source = schemas.event_table(event_name)
        df = self._as_stored(source)
        source.check(df.schema)
        return source.rename(self._visible(df))

    def read(self, source: Source) -> DataFrame:
        """Read a source with its declared schema and business column names."""
        return source.rename(self.raw(source))

    def raw(self, source: Source) -> DataFrame:
        """Read a source with its declared schema and the tracker's column names."""
        return self._scan(source).to(source.schema)

    def files(self, source: Source) -> list[Row]:
        """Return the ``path``, ``size``, ``first_load`` and ``last_load`` of each non-empty file."""
        df = self._scan(source).selectExpr(
            "_metadata.file_path AS path", "_metadata.file_size AS size", "synced_at"
        )
        load_time_bounds = F.min("synced_at").alias("first_load"), F.max(
            "synced_at"
        ).alias("last_load")
        return df.groupBy("path", "size").agg(*load_time_bounds).collect()

    def stream(
        self,
        source: Source,
        max_batch_bytes: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read a source as a file stream with business column names.

        Partition discovery is disabled, so the files themselves must contain all declared columns.

        Args:
            where: A predicate on the tracker's columns and the files' ``_metadata``.
        """
        reader = self.spark.readStream
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        self._check(source, recursiveFileLookup=True)
        if table := self._table_name(source):
            df = reader.table(table)
        else:
            df = reader.schema(source.schema).parquet(
                self.path(source), recursiveFileLookup=True
            )
        return source.rename(
            self._visible(df if where is None else df.where(where)).to(source.schema)
        )

    def as_of(self, synced_before: datetime | None) -> Exports:
        """Return a reader limited to rows loaded before ``synced_before``."""
        return replace(self, synced_before=synced_before)

    def since(self, synced_from: datetime | None) -> Exports:
        """Return a reader limited to rows loaded at or after ``synced_from``."""
        return replace(self, synced_from=synced_from)

    def validate(self, sources: Iterable[Source]) -> Exports:
        """Validate source schemas eagerly, before any processing starts."""
        for source in sources:
            self._check(source)
        return self

    def path(self, source: Source) -> str:
        return f"{self.location}/{source.name}.parquet"

    def _table_name(self, source: Source) -> str | None:
        if not str(self.location).startswith(CATALOG_PREFIX):
            return None
        return f"{self.location.removeprefix(CATALOG_PREFIX)}.`{source.name}`"

    def _check(self, source: Source, **options: bool) -> None:
        if (cache_key := f"{self.path(source)} {options}") in self._validated:
            return
        try:
            source.check(self._as_stored(source, **options).schema)
            self._validated.add(cache_key)
        except AnalysisException as exc:
            # An empty directory has no schema to validate yet.
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise

    def _scan(self, source: Source) -> DataFrame:
        self._check(source)
        table = self._table_name(source)
        df = (
            self.spark.table(table)
            if table
            else self.spark.read.schema(source.schema).parquet(self.path(source))
        )
        return self._visible(df)

    def _as_stored(self, source: Source, **options: bool) -> DataFrame:
        table = self._table_name(source)
        return (
            self.spark.table(table)
            if table
            else self.spark.read.parquet(self.path(source), **options)
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        columns = df.columns if self.synced_before or self.synced_from else []
        if self.synced_before and "synced_at" in columns:
            df = df.where(F.col("synced_at") < timestamp(self.synced_before))
        if self.synced_from and "synced_at" in columns:
            df = df.where(F.col("synced_at") >= timestamp(self.synced_from))
        if LOAD_DATE_COLUMN in columns:
            start = self.synced_from or datetime.min
            end = self.synced_before or datetime.max
            df = df.where(
                F.col(LOAD_DATE_COLUMN).between(
                    start.date().isoformat(), end.date().isoformat()
                )
            )
        return df
