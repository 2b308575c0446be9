"""Base class and helpers for consumers: starting and resuming queries, and exactly-once processing.

A micro-batch's cost should scale with its input, not with the stored state. Spark has no Parquet predicate pushdown
for ``timestamp_ntz``, so state is partitioned by date or user hash, and each batch reads only the affected partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.config import DEFAULT_RULES, SIGNUP_FUNNEL, Funnel, SessionRules
from clickloom.functions.time import dates_between, interval
from clickloom.operators.relational import join_lookup, stack
from clickloom.sources import Exports, Source
from clickloom.storage import Layout, Table, Warehouse


@dataclass(frozen=True)
class Consumer(ABC):
    """Reads exports as a stream and incrementally updates the warehouse table :attr:`name`.

    Every write is tagged with its micro-batch ID, so replaying a batch after a restart is idempotent.

    Attributes:
        user_buckets: The number of hash partitions for per-user state. It is fixed when a table is created.
        compact_every: The number of batches between compactions of the changed partitions.
        awaited_from: If set, loads from this time onward are still pending, regardless of the data seen so far.
    """

    name: ClassVar[str]
    sources: ClassVar[tuple[Source, ...]]

    exports: Exports
    warehouse: Warehouse
    funnel: Funnel = SIGNUP_FUNNEL
    rules: SessionRules = DEFAULT_RULES
    user_buckets: int = 32
    compact_every: int = 50
    awaited_from: datetime | None = None
    _table_names: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. With multiple sources, columns that a row's source lacks are null."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`update`."""
        return stream

    def finish(self) -> None:
        """Run any work that must be deferred until the end of the input."""

    def result(self) -> DataFrame:
        """Read the current snapshot of the output table."""
        return self.warehouse.table(self.name).read()

    def start(
        self, every: timedelta | None = None, max_batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint in the warehouse.

        Args:
            every: The trigger interval. If omitted, the query processes all available files and then stops.
            max_batch_bytes: The maximum bytes per source in each batch. A batch always includes at least one file.
        """
        return self.consume(
            (self.exports.stream(source, max_batch_bytes) for source in self.sources),
            every,
        )

    def consume(
        self,
        streams: Iterable[DataFrame],
        every: timedelta | None = None,
        ahead: int = 0,
    ) -> StreamingQuery:
        """Like :meth:`start`, but read from the given source streams.

        Args:
            ahead: How many passes before the main query this one runs. If nonzero, it uses its own checkpoint, and its
                batch IDs are offset to stay below those of the later queries.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.update(batch_df, batch_id - (ahead << 32))
            if (batch_id + 1) % self.compact_every == 0:
                for name in sorted(self._table_names):
                    self.warehouse.table(name).compact()

        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": f"{every.total_seconds()} seconds"}
        )
        checkpoint = self.warehouse.path(
            f"_streams/{self.name}-{ahead}" if ahead else f"_streams/{self.name}"
        )
        writer = (
            self.prepare(stack(streams))
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", checkpoint).start()

    def table(
        self, name: str, replace_by: Sequence[str] = (), partition_by: str | None = None
    ) -> Table:
        """Open a table that this consumer writes to, and register it for periodic compaction."""
        self._table_names.add(name)
        table = self.warehouse.table(name)
        if not table.exists:
            table.layout = Layout(replace_by=replace_by, partition_by=partition_by)
        return table

    def by_date(
        self, name: str, time_col: str = "synced_at", replace_by: Sequence[str] = ()
    ) -> Table:
        """Open a :meth:`table` partitioned by the date of ``time_col``."""
        return self.table(name, replace_by, f"date({time_col})")

    def by_user(
        self, name: str, user_col: str = "user_id", replace_by: Sequence[str] = ()
    ) -> Table:
        """Open a :meth:`table` partitioned by a hash of ``user_col``."""
        return self.table(
            name, replace_by, f"pmod(xxhash64({user_col}), {self.user_buckets})"
        )


def get_dates_in_range(
    df: DataFrame,
    time_col: str,
    back: timedelta = timedelta(0),
    on: timedelta = timedelta(0),
) -> DataFrame:
    """Explode each row into the dates from ``time_col - back`` to ``time_col + on``, aliased as ``time_col``."""
    dates = dates_between(
        F.col(time_col) - interval(back), F.col(time_col) + interval(on)
    )
    return df.select(F.explode(dates).alias(time_col))


def read_partitions_since(table: Table, start: datetime | None) -> DataFrame:
    """Read a date-partitioned table from the date of ``start`` onward."""
    return table.read(
        {
            day
            for day in table.partitions
            if start is None or day >= start.date().isoformat()
        }
    )


def append_new_rows(
    table: Table, df: DataFrame, key_cols: Sequence[str], batch_id: int
) -> DataFrame:
    """Append and return the distinct rows whose key is not already in the partitioned table."""
    if not table.holds(batch_id):
        new_df = df.distinct()
        if table.exists:
            new_df = join_lookup(
                new_df, table.read_around(df).select(*key_cols), key_cols, "left_anti"
            )
        table.append(new_df, batch_id)
    return table.last_written()


def upsert_aggregates(
    table: Table,
    df: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
    batch_id: int,
    derive: Mapping[str, Column] | None = None,
) -> None:
    """Aggregate ``df`` with the existing rows for the same keys, add the ``derive`` columns, and upsert the result."""
    key_cols = list(table.layout.replace_by)
    if table.exists:
        existing_df = table.read_around(df).select(*key_cols, *aggregations)
        df = df.unionByName(
            join_lookup(
                existing_df, df.select(*key_cols).distinct(), key_cols, "left_semi"
            )
        )
    merged_df = df.groupBy(*key_cols).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
    table.upsert(merged_df.withColumns(dict(derive or {})), batch_id)
