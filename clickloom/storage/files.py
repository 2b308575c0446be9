"""Directory listings and metadata files on any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path, name))

    def names(self, subdir: str = ".") -> list[str]:
        """List the entry names in this directory or one of its subdirectories."""
        entries = (
            self._files.listStatus(self._hadoop_path(self.path, subdir))
            if self.has(subdir)
            else []
        )
        return [entry.getPath().getName() for entry in entries]

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(
            self._hadoop_path(self.path, name)
        ).getLength()

    def move(self, name: str, target_dir: str, new_name: str) -> None:
        """Move an entry, if it exists, into a subdirectory. The subdirectory is created either way."""
        self._files.mkdirs(self._hadoop_path(self.path, target_dir))
        source = self._hadoop_path(self.path, name)
        target = self._hadoop_path(self.path, f"{target_dir}/{new_name}")
        if self.has(name) and not self._files.rename(source, target):
            raise OSError(f"could not move {self.path}/{name}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self.path, f".{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self.path, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")


class Journal:
    """An append-only log of JSON records, numbered from 1. The latest record holds the current state.

    Attributes:
        length: The number of records.
        latest: The latest record, or ``None`` if the journal is empty.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self.length = self._count()
        self.latest = (
            json.loads(self._folder.read_text(_file_name(self.length)))
            if self.length
            else None
        )

    def append(self, record: Mapping[str, Any]) -> None:
        """Append a record. Raises ``FileExistsError`` if another writer has appended since this journal was opened."""
        text = json.dumps(record)
        self._folder.create(_file_name(self.length + 1), text.encode())
        self.length, self.latest = self.length + 1, json.loads(text)

    def _count(self) -> int:
        """Count records by exponential search to avoid a full listing, since a stream can append for years."""
        upper_bound = 1
        while self._folder.has(_file_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda seq_num: not self._folder.has(_file_name(seq_num)),
        )


def _file_name(seq_num: int) -> str:
    return f"{seq_num:010d}.json"
