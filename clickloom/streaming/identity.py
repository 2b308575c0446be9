"""Consumer of the identify call stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickloom.analytics.identity import (
    get_latest_migration_targets,
    filter_valid_migrations,
)
from clickloom.operators.relational import join_lookup
from clickloom.plans.loading import get_rejected_rows
from clickloom.sources.schemas import MIGRATIONS
from clickloom.streaming.consumer import Consumer, append_new_rows


@dataclass(frozen=True)
class IdentityMap(Consumer):
    """Maps each old user ID to the target of its latest identify call, by event time rather than arrival order.

    Calls with a missing ID are rejected.
    """

    name = "identity_map"
    sources = (MIGRATIONS,)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        key = ["from_user_id"]
        append_new_rows(
            self.by_date("rejected_migrations"),
            get_rejected_rows(batch_df, MIGRATIONS),
            batch_df.columns,
            batch_id,
        )
        calls_table = self.by_user(f"{self.name}_calls", *key).append(
            filter_valid_migrations(batch_df).distinct(), batch_id
        )
        affected_ids = calls_table.last_written().select(*key).distinct()
        affected_calls = join_lookup(
            calls_table.read_around(affected_ids), affected_ids, key, "left_semi"
        )
        self.table(self.name, replace_by=key).upsert(
            get_latest_migration_targets(affected_calls), batch_id
        )
