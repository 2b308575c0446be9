"""Aggregate the facts within a time range of each row, per key, without a range join.

A range join of an account's conversions with its sessions is quadratic. Instead, time is split into blocks as long
as the range, so that every range is a prefix of the row's block plus a suffix of the adjacent block::

    |   previous block  |   current block   |
    |          [ suffix | prefix    ]       |
         row - duration            row

Prefixes and suffixes are running aggregates, so the work is linear. Nothing is ever subtracted, which avoids
precision loss in sums of decayed values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import as_column, trunc_div
from clickloom.functions.time import (
    MICROSECOND,
    floor_time,
    micros_between,
    time_bucket,
)
from clickloom.operators.ordered import (
    SLICE_WIDTH,
    MergeableAggregate,
    Ordering,
    with_running_aggregates,
)
from clickloom.operators.relational import stack


def aggregate_in_time_range(
    df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    aggregates: Mapping[str, MergeableAggregate],
    look_ahead: bool = False,
    half_lives: Mapping[str, timedelta] | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed over the facts with the same key in the ``duration`` before each row.

    Both bounds are inclusive. An aggregate is null if the range contains no facts.

    Args:
        df: Distinct rows with the ``keys`` and a non-null ``time_col``.
        facts_df: Rows with the ``keys``, a non-null ``time_col`` and the input columns of the aggregates.
        look_ahead: Use the ``duration`` after each row instead.
        half_lives: Half-life for exponential time decay, by name of sum aggregate. Each fact is weighted by its
            distance in time from the row.
    """
    half_lives = half_lives or {}
    direction = -1 if look_ahead else 1
    block = time_bucket(time_col, duration)
    offset = micros_between(floor_time(time_col, duration), time_col) * direction
    lanes = F.explode(F.array(F.lit(0), F.lit(1))).alias("_lane")
    lane = F.col("_lane")

    # Decay is applied in two steps: from the fact to the start of its block, then from there to the row.
    def apply_decay(name: str, value: Column, micros: Column) -> Column:
        return (
            value * F.pow(0.5, micros / (half_lives[name] / MICROSECOND))
            if name in half_lives
            else value
        )

    # Lane 0 groups a row with the facts in its own block. Lane 1 covers the adjacent block, in reverse order.
    values = [
        apply_decay(name, as_column(agg.value), -offset).alias(name)
        for name, agg in aggregates.items()
    ]
    fact_lanes_df = facts_df.select(*keys, time_col, *values, lanes).withColumn(
        "_block", block + lane * direction
    )
    row_lanes_df = df.select(
        "*", F.lit(True).alias("_asks"), block.alias("_block"), lanes
    )
    combined_df = stack([row_lanes_df, fact_lanes_df]).withColumn(
        "_place", offset * (1 - 2 * lane)
    )

    slice_id = trunc_div(F.col("_place"), F.lit(SLICE_WIDTH // MICROSECOND))
    ordering = Ordering([*keys, "_block", "_lane"], ["_place", "_asks"], slice_id)
    partials_df = with_running_aggregates(
        combined_df,
        ordering,
        {
            name: MergeableAggregate(agg.combine, name)
            for name, agg in aggregates.items()
        },
    ).where("_asks")

    distance = offset + lane * F.lit(duration // MICROSECOND)
    final_aggs = [
        agg.combine(apply_decay(name, F.col(name), distance)).alias(name)
        for name, agg in aggregates.items()
    ]
    return partials_df.groupBy(*df.columns).agg(*final_aggs)
