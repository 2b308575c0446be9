"""Backfill a consumer from all existing export files, reading them in place."""

from __future__ import annotations

import math
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.time import MICROSECOND, format_time, parse_time, timestamp
from clickloom.storage.files import Folder, Journal
from clickloom.streaming.consumer import Consumer


def backfill(
    consumer: Consumer, max_batch_bytes: int = 64 * 2**30, min_batches: int = 3
) -> DataFrame:
    """Stream all rows through a consumer, and return its result. It can then go live from the same checkpoint.

    Each batch reads at most ``max_batch_bytes`` per source, or less if needed to reach ``min_batches``, so an
    interruption loses little work. The file source never splits a file across batches, so oversized files are read in
    multiple passes, each covering a load time range. The last pass also reads all remaining files. No data is copied,
    and an interrupted backfill resumes where it left off.
    """
    progress = Journal(
        consumer.exports.spark, consumer.warehouse.path(f"_backfills/{consumer.name}")
    )
    if not progress.latest:
        progress.append(_plan_backfill(consumer, max_batch_bytes, min_batches))
    plan = progress.latest
    num_passes = len(plan["borders"]) + 1
    for pass_index in range(plan["next_pass"], num_passes):
        pass_filter = _build_pass_filter(plan, pass_index)
        streams = [
            consumer.exports.stream(source, plan["bytes"][source.name], pass_filter)
            for source in consumer.sources
        ]
        pass_consumer = replace(
            consumer, awaited_from=parse_time(plan["awaited_from"][pass_index])
        )
        pass_consumer.consume(
            streams, ahead=num_passes - 1 - pass_index
        ).awaitTermination()
        if pass_index + 1 < num_passes:
            progress.append(plan | {"next_pass": pass_index + 1})
    consumer.finish()
    return consumer.result()


def _plan_backfill(
    consumer: Consumer, max_batch_bytes: int, min_batches: int
) -> dict[str, Any]:
    """Compute per-source batch sizes, oversized files, pass boundaries and each pass's earliest pending load time."""
    # Extra passes can only precede the main query if it has never run.
    is_first_run = not Folder(
        consumer.exports.spark, consumer.warehouse.path("_streams")
    ).has(consumer.name)
    batch_bytes, large_files, small_files, num_passes = {}, [], [], 1
    for source in consumer.sources:
        files = consumer.exports.files(source)
        limit = batch_bytes[source.name] = min(
            max_batch_bytes, sum(file.size for file in files) // min_batches + 1
        )
        for file in files:
            if is_first_run and file.size > 2 * limit:
                large_files.append(file)
                num_passes = max(num_passes, math.ceil(file.size / limit))
            else:
                small_files.append(file)

    start_times = [
        min((file.first_load for file in large_files or small_files), default=None)
    ]
    if large_files:
        pass_interval = (
            max(file.last_load for file in large_files) - start_times[0]
        ) // num_passes + MICROSECOND
        start_times = [
            start_times[0] + pass_index * pass_interval
            for pass_index in range(num_passes)
        ]
    return {
        "bytes": batch_bytes,
        "large": [file.path for file in large_files],
        "borders": [format_time(start) for start in start_times[1:]],
        "awaited_from": [
            format_time(min([start, *(file.first_load for file in small_files)]))
            for start in start_times
        ],
        "next_pass": 0,
    }


def _build_pass_filter(plan: dict[str, Any], pass_index: int) -> Column:
    boundaries = [timestamp(parse_time(boundary)) for boundary in plan["borders"]]
    is_large_file = F.col("_metadata.file_path").isin(plan["large"])
    meets_lower_bound = (
        F.col("synced_at") >= boundaries[pass_index - 1] if pass_index else F.lit(True)
    )
    if pass_index == len(boundaries):
        return meets_lower_bound | ~is_large_file
    return (
        is_large_file
        & meets_lower_bound
        & (F.col("synced_at") < boundaries[pass_index])
    )
