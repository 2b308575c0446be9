"""Parquet tables with atomic commits.

Plain Parquet has no ``MERGE``, and an interrupted overwrite leaves a corrupt table. Every write is therefore staged
in a new directory, validated, and only then committed to the table's manifest, a small JSON file. Updates are
merge-on-read: only the new rows and the replaced keys are written, and readers drop superseded rows with an anti-join.
An incremental refresh never rewrites unchanged history; that only happens when :meth:`Table.compact` is called.

This module never deletes files; see :meth:`Table.unused_folders`.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.operators.checks import validate_primary_key
from clickloom.operators.relational import join_lookup
from clickloom.storage.files import Folder, Journal

TARGET_FILE_BYTES = 256 * 2**20
MIN_FILE_BYTES = 2**20

_PARTITION_COLUMN = "table_part"
_WRITTEN, _COMPACTED = "write_id=w", "write_id=c"

Notes = Mapping[str, Any]


@dataclass(frozen=True)
class Layout:
    """A table's physical layout and keys.

    Attributes:
        distribute_by: The column used to hash-distribute rows evenly across files.
        sort_by: The column that each file is sorted by.
        replace_by: The merge key that :meth:`Table.replace` and :meth:`Table.upsert` use to match existing rows.
        unique_key: A column that must be unique and non-null. A write that violates this isn't committed.
        partition_by: A SQL expression for a date or a small number. Each value gets its own directories, which can be
            read independently. It overrides ``distribute_by``, and must be derivable from ``replace_by`` if that is set.
    """

    distribute_by: str | None = None
    sort_by: str | None = None
    replace_by: Sequence[str] = ()
    unique_key: str | None = None
    partition_by: str | None = None

    @property
    def partition(self) -> Column:
        """A row's partition value, as a string column."""
        return F.expr(f"coalesce(string({self.partition_by}), 'none')").alias(
            _PARTITION_COLUMN
        )

    def arrange(self, rows: DataFrame, num_files: int | None = None) -> DataFrame:
        """Repartition and sort rows for writing. If ``num_files`` is omitted, Spark chooses the file count."""
        sort_cols = [self.sort_by] if self.sort_by else []
        if self.partition_by:
            rows = rows.select("*", self.partition).hint("rebalance", _PARTITION_COLUMN)
            sort_cols = [_PARTITION_COLUMN, *sort_cols]
        elif self.distribute_by:
            rows = (
                rows.repartition(num_files, self.distribute_by)
                if num_files
                else rows.repartition(self.distribute_by)
            )
        elif num_files:
            rows = (
                rows.repartitionByRange(num_files, *sort_cols)
                if sort_cols
                else rows.repartition(num_files)
            )
        return rows.sortWithinPartitions(*sort_cols) if sort_cols else rows


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. A row is superseded if its key appears in a later version's ``key_folders``."""

    schema: Mapping[str, Any] | None = None
    layout: Mapping[str, Any] = field(default_factory=dict)
    row_folders: Sequence[str] = ()
    key_folders: Sequence[str] = ()
    last_written: Sequence[str] = ()
    batch: int | None = None
    row_count: int | None = None
    greatest: str | None = None
    notes: Notes = field(default_factory=dict)

    def only(self, partitions: Collection[str]) -> _Manifest:
        row_folders, key_folders = (
            [name for name in names if _parse_partition(name) in partitions]
            for names in self.folders
        )
        return replace(self, row_folders=row_folders, key_folders=key_folders)

    @property
    def folders(self) -> tuple[Sequence[str], Sequence[str]]:
        return self.row_folders, self.key_folders


class Table:
    """A snapshot of a table at the time it was opened, plus any writes made through this instance.

    Every write takes an optional ``batch``, the monotonically increasing ID of its run or micro-batch. Writing an
    already committed batch is a no-op, so a restarted job can replay its steps idempotently. ``notes`` are small
    JSON metadata values committed together with the rows. Only one writer at a time is supported. If no layout is
    given, the one stored in the manifest is used.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._versions = Journal(spark, f"{path}/_manifests")
        self.layout = layout or Layout(**self._manifest.layout)

    @property
    def exists(self) -> bool:
        return self._versions.length > 0

    @property
    def notes(self) -> Notes:
        return self._manifest.notes

    @property
    def batch(self) -> int | None:
        """The ID of the latest committed batch."""
        return self._manifest.batch

    @property
    def row_count(self) -> int | None:
        """The row count from the last primary key validation, or ``None`` without a ``unique_key``."""
        return self._manifest.row_count

    @property
    def greatest(self) -> str | None:
        """The maximum ``sort_by`` value from the last primary key validation, as a string."""
        return self._manifest.greatest

    @property
    def partitions(self) -> set[str]:
        """All stored partition values. An unpartitioned table has a single one, the empty string."""
        return {
            _parse_partition(name) for names in self._manifest.folders for name in names
        }

    def holds(self, batch: int | None) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch is not None and self.batch is not None and self.batch >= batch

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Other partitions are pruned before file listing."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._rows_of(
            self._manifest if partitions is None else self._manifest.only(partitions)
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        return self.read(
            {
                name
                for (name,) in rows.select(self.layout.partition).distinct().collect()
            }
        )

    def last_written(self) -> DataFrame:
        """Read only the rows added by the latest write."""
        return self._rows_of(
            replace(
                self._manifest, row_folders=self._manifest.last_written, key_folders=()
            )
        )

    def overwrite(
        self, rows: DataFrame, batch: int | None = None, notes: Notes | None = None
    ) -> Table:
        """Overwrite the whole table with ``rows``."""
        if not self.holds(batch):
            empty_manifest = _Manifest(batch=self.batch)
            self._publish(
                empty_manifest,
                rows.schema,
                self._write(self.layout.arrange(rows)),
                (),
                batch,
                notes,
            )
        return self

    def append(
        self, rows: DataFrame, batch: int | None = None, notes: Notes | None = None
    ) -> Table:
        """Append ``rows`` to the table."""
        if not self.holds(batch):
            schema = self._checked(rows.schema)
            self._publish(
                self._manifest,
                schema,
                self._write(self.layout.arrange(rows)),
                (),
                batch,
                notes,
            )
        return self

    def append_loads(
        self, rows: DataFrame, load_id: Column, batch: int | None = None
    ) -> Table:
        """Backfill an append-only table in one pass, with separate files for each value of ``load_id``."""
        if self.layout.replace_by or self.layout.partition_by:
            raise ValueError(f"{self.path} isn't a plain append-only table")
        if not self.holds(batch):
            loads_df = rows.withColumn("load", load_id).hint("rebalance", "load")
            self._publish(
                self._manifest,
                self._checked(rows.schema),
                self._write(loads_df, split_by="load"),
                (),
                batch,
            )
        return self

    def append_line(
        self, values: Mapping[str, Column], batch: int | None = None
    ) -> Table:
        """Append a single row, such as a log entry."""
        return self.append(
            self.spark.range(1, numPartitions=1).select().withColumns(dict(values)),
            batch,
        )

    def upsert(self, rows: DataFrame, batch: int | None = None) -> Table:
        """Upsert ``rows`` on the ``replace_by`` key. The input must have one row per key."""
        return self.replace(rows, None, batch)

    def replace(
        self,
        rows: DataFrame,
        keys: DataFrame | None,
        batch: int | None = None,
        notes: Notes | None = None,
    ) -> Table:
        """Replace all rows matching the distinct ``keys`` with ``rows``. Keys with no new rows are deleted."""
        if not self.layout.replace_by:
            raise ValueError(f"{self.path} has no replace_by columns")
        if not self.exists:
            return self.overwrite(rows, batch, notes)
        if not self.holds(batch):
            schema = self._checked(rows.schema)
            row_folders = key_folders = self._write(self.layout.arrange(rows))
            if keys is not None:
                key_layout = Layout(partition_by=self.layout.partition_by)
                key_folders = self._write(
                    key_layout.arrange(keys.select(*self.layout.replace_by))
                )
            self._publish(
                self._manifest, schema, row_folders, key_folders, batch, notes
            )
        return self

    def compact(self) -> tuple[int, int]:
        """Compact each changed partition into a few sorted files. Returns the file counts before and after."""
        files_before = self.file_count()
        if changed_partitions := self._changed_partitions():
            self._rewrite(changed_partitions)
        return files_before, self.file_count()

    def plain_folder(self) -> str:
        """Return a plain Parquet directory with exactly this version's rows, compacting the table if needed."""
        write_dirs = set(map(_parse_write_dir, self._manifest.row_folders))
        is_fully_compacted = len(write_dirs) == 1 and not self._changed_partitions()
        return f"{self.path}/{write_dirs.pop() if is_fully_compacted else self._rewrite(self.partitions)}"

    def file_count(self) -> int:
        return len(self.read().inputFiles())

    def unused_folders(self) -> list[str]:
        """List directories left by superseded versions and aborted writes. Delete them once no job uses the table."""
        manifest = self._manifest
        root = Folder(self.spark, self.path)
        version_dirs = [
            name for name in root.names() if name.startswith("table_version=")
        ]
        write_dirs = {
            f"{version_dir}/{name}"
            for version_dir in version_dirs
            for name in root.names(version_dir)
        }
        referenced = {
            *manifest.row_folders,
            *manifest.key_folders,
            *manifest.last_written,
        }
        active_dirs = set(map(_parse_write_dir, referenced))
        unused = (write_dirs - active_dirs) | {
            name for write_dir in active_dirs for name in self._folders_of(write_dir)
        } - referenced
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    @property
    def _manifest(self) -> _Manifest:
        return _Manifest(**(self._versions.latest or {}))

    def _changed_partitions(self) -> set[str]:
        return {
            _parse_partition(name)
            for names in self._manifest.folders
            for name in names
            if _COMPACTED not in name
        }

    def _rows_of(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        last_replace_version = max(map(_parse_version, manifest.key_folders), default=0)
        older_folders = [
            name
            for name in manifest.row_folders
            if _parse_version(name) < last_replace_version
        ]
        newer_folders = [
            name
            for name in manifest.row_folders
            if _parse_version(name) >= last_replace_version
        ]
        newer_df = self._scan(newer_folders, schema, recursiveFileLookup=True)
        if not older_folders:
            return newer_df
        keys_df = self._scan(manifest.key_folders, schema, basePath=self.path)
        keys_df = keys_df.select(
            *self.layout.replace_by, F.col("table_version").alias("replaced_in_version")
        )
        is_superseded = F.col("replaced_in_version") > F.col("table_version")
        older_df = self._scan(older_folders, schema, basePath=self.path)
        return (
            join_lookup(
                older_df, keys_df, self.layout.replace_by, "left_anti", is_superseded
            )
            .select(*schema.names)
            .union(newer_df)
        )

    def _scan(
        self, folders: Sequence[str], schema: StructType, **options: Any
    ) -> DataFrame:
        if not folders:
            return self.spark.range(0).select().to(schema.toNullable())
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*(f"{self.path}/{name}" for name in folders))
        )

    def _checked(self, schema: StructType) -> StructType:
        table_schema = (
            StructType.fromJson(self._manifest.schema) if self.exists else schema
        )
        if schema.simpleString() != table_schema.simpleString():
            raise ValueError(
                f"{self.path} holds {table_schema.simpleString()}, not {schema.simpleString()}"
            )
        return schema

    def _new_write(self, prefix: str) -> str:
        return f"table_version={self._versions.length + 1}/{prefix}{uuid4().hex[:12]}"

    def _write(
        self, rows: DataFrame, write_dir: str | None = None, split_by: str | None = None
    ) -> list[str]:
        write_dir = write_dir or self._new_write(_WRITTEN)
        split_by = _PARTITION_COLUMN if self.layout.partition_by else split_by
        rows.write.parquet(
            f"{self.path}/{write_dir}", partitionBy=split_by, compression="zstd"
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.layout.partition_by:
            return [write_dir]
        names = Folder(self.spark, self.path).names(write_dir)
        return [
            f"{write_dir}/{name}"
            for name in sorted(names)
            if name.startswith(_PARTITION_COLUMN)
        ]

    def _publish(
        self,
        base: _Manifest,
        schema: StructType,
        row_folders: Sequence[str],
        key_folders: Sequence[str],
        batch: int | None,
        notes: Notes | None = None,
    ) -> None:
        manifest = _Manifest(
            schema=schema.jsonValue(),
            layout=asdict(self.layout),
            row_folders=[*base.row_folders, *row_folders],
            key_folders=[*base.key_folders, *key_folders],
            last_written=row_folders,
            batch=base.batch if batch is None else batch,
            notes={**base.notes, **(notes or {})},
        )
        if key := self.layout.unique_key:
            new_df = self._scan(row_folders, schema, recursiveFileLookup=True)
            existing_df = (
                self._rows_of(replace(manifest, row_folders=base.row_folders))
                if base.row_folders
                else None
            )
            row_count, max_value = validate_primary_key(
                new_df, existing_df, key, self.layout.sort_by or key, self.path
            )
            manifest = replace(manifest, row_count=row_count, greatest=max_value)
        self._versions.append(asdict(manifest))

    def _rewrite(self, partitions: set[str]) -> str:
        selected = self._manifest.only(partitions)
        remaining = self._manifest.only(self.partitions - partitions)
        df = self._rows_of(selected)
        write_dir = self._new_write(_COMPACTED)
        total_bytes = sum(
            map(Folder(self.spark, self.path).size_of, selected.row_folders)
        )
        # Use all cores even if the data would fit in fewer files, unless that would produce tiny files.
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, total_bytes // MIN_FILE_BYTES
        )
        num_files = min(
            len(df.inputFiles()),
            max(math.ceil(total_bytes / TARGET_FILE_BYTES), parallelism),
        )
        folders = self._write(self.layout.arrange(df, num_files), write_dir)
        last_written = (
            folders
            if selected.row_folders == selected.last_written
            else selected.last_written
        )
        manifest = replace(
            remaining,
            row_folders=[*remaining.row_folders, *folders],
            last_written=last_written,
        )
        self._versions.append(asdict(manifest))
        return write_dir


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("table_version=").partition("/")[0])


def _parse_write_dir(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[0]


def _parse_partition(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]
