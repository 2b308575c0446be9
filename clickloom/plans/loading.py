"""Load the raw exports into clean tables, and compact the small files left by repeated loads."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.time import calendar_date
from clickloom.operators.relational import filter_not_null, global_aggregate, stack
from clickloom.runtime import map_concurrently
from clickloom.sources import Exports, Source
from clickloom.sources.schemas import TRACKER_SOURCES
from clickloom.storage import Layout, Table, Warehouse

COMPACTION_LOG = "compaction_log"

logger = logging.getLogger(__name__)


def load_sources(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Write each source to ``<name>_clean`` and ``<name>_rejected``, and return a row count reconciliation.

    All schemas are validated before anything is written.
    """
    exports.validate(TRACKER_SOURCES)
    return stack(
        map_concurrently(
            exports.spark, partial(_load_source, exports, warehouse), TRACKER_SOURCES
        )
    )


def get_rejected_rows(df: DataFrame, source: Source) -> DataFrame:
    """Return rows with nulls in required columns, with a ``reject_reason`` that lists those columns.

    ``df`` must use the source's business column names.
    """
    required_cols = [source.business_name(column) for column in source.required]
    missing_cols = F.concat_ws(
        ", ", *(F.when(F.isnull(column), column) for column in required_cols)
    )
    rejected_df = df.where(" OR ".join(f"{column} IS NULL" for column in required_cols))
    return rejected_df.withColumn(
        "reject_reason", F.concat(F.lit("missing "), missing_cols)
    )


def store_daily_loads(
    events_df: DataFrame, warehouse: Warehouse, table_name: str
) -> Table:
    """Backfill a table with deduplicated events, one load per arrival date. No-op if it is already backfilled."""
    table = warehouse.table(
        table_name, Layout(distribute_by="event_id", sort_by="event_time")
    )
    return table.append_loads(events_df.distinct(), calendar_date("synced_at"), batch=0)


def compact_table(warehouse: Warehouse, table_name: str) -> Table:
    """Compact a table, and append its before and after file counts to the ``compaction_log``."""
    table = warehouse.table(table_name)
    files_before, files_after = table.compact()
    logger.info(
        "compacted %s from %d to %d files", table_name, files_before, files_after
    )
    log_entry = {
        "table_name": F.lit(table_name),
        "files_before": F.lit(files_before),
        "files_after": F.lit(files_after),
    }
    warehouse.table(COMPACTION_LOG).append_line(log_entry)
    return table


def _load_source(exports: Exports, warehouse: Warehouse, source: Source) -> DataFrame:
    raw_df = exports.read(source)
    valid_df = filter_not_null(raw_df, *map(source.business_name, source.required))
    clean_df = warehouse.store(f"{source.name}_clean", valid_df.distinct())
    rejected_df = warehouse.store(
        f"{source.name}_rejected", get_rejected_rows(raw_df, source).distinct()
    )
    counts_df = raw_df.agg(F.count("*").alias("rows_read")).withColumns(
        {
            "rows_rejected": global_aggregate(rejected_df, F.count("*")),
            "rows_written": global_aggregate(clean_df, F.count("*")),
        }
    )
    return counts_df.select(
        F.lit(source.name).alias("source_table"),
        "rows_read",
        F.expr("rows_read - rows_rejected - rows_written AS repeats_dropped"),
        "rows_rejected",
        "rows_written",
    )
