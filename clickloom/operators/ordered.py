"""Skew-resistant window operations that avoid processing all rows of a key in one task.

``Window.partitionBy(user)`` sorts all rows of a shared account on one core. These operators instead split each key's
rows into slices along the sort order, and propagate only one summary row per slice.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickloom.functions.columns import ColumnLike, as_column
from clickloom.functions.time import SECOND, floor_time, time_bucket

# Wide enough to fit most visits in one slice, and narrow enough to split a month of one account into 2,880 slices.
SLICE_WIDTH = timedelta(minutes=15)


@dataclass(frozen=True)
class Ordering:
    """How the rows of each key are ordered and sliced.

    Attributes:
        keys: The grouping columns. Null is treated as a regular key value.
        by: The sort expressions, ascending.
        slice: An expression that is non-decreasing when rows are sorted by ``by``.
    """

    keys: Sequence[str]
    by: Sequence[ColumnLike]
    slice: Column

    @classmethod
    def in_time(
        cls,
        keys: Sequence[str],
        time_col: str,
        *tiebreakers: ColumnLike,
        width: timedelta = SLICE_WIDTH,
    ) -> Ordering:
        """Order by ``time_col`` ascending, then by ``tiebreakers``."""
        return cls(keys, [time_col, *tiebreakers], time_bucket(time_col, width))


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged with the same function: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[ColumnLike], Column]
    value: ColumnLike


def with_running_aggregates(
    df: DataFrame,
    ordering: Ordering,
    aggregates: Mapping[str, MergeableAggregate],
    reverse: bool = False,
) -> DataFrame:
    """Add one column per aggregate, computed over the key's rows up to and including the current row.

    Args:
        reverse: Aggregate from the current row to the key's last row instead.
    """
    keys = list(ordering.keys)

    def to_sort_order(column: ColumnLike) -> Column:
        return F.desc(column) if reverse else F.asc(column)

    sliced_df = df.withColumns(
        {"_slice": ordering.slice}
        | {name: as_column(agg.value) for name, agg in aggregates.items()}
    )
    totals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(agg.combine(name).alias(name) for name, agg in aggregates.items())
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(to_sort_order("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals_df = totals_df.withColumns(
        {
            name: agg.combine(name).over(preceding_slices)
            for name, agg in aggregates.items()
        }
    )

    # Prepend the total of the preceding slices to each slice as an extra row to avoid a join.
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_first("_is_row"), *map(to_sort_order, ordering.by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.withColumn("_is_row", F.lit(True))
        .unionByName(prefix_totals_df, allowMissingColumns=True)
        .withColumns(
            {
                name: agg.combine(name).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        .where("_is_row")
        .drop("_slice", "_is_row")
    )


def with_row_number(df: DataFrame, ordering: Ordering, output_col: str) -> DataFrame:
    """Add a 1-based ``bigint`` row number within each key."""
    return with_running_aggregates(
        df, ordering, {output_col: MergeableAggregate(F.sum, F.lit(1))}
    )


def with_lags(
    df: DataFrame, ordering: Ordering, lags: Mapping[str, tuple[ColumnLike, int]]
) -> DataFrame:
    """Add one lag column per ``(value, offset)`` in ``lags``, within each key. A negative offset gives a lead.

    The ordering must have no ties. Only the few rows at slice boundaries go through a window over the whole key.
    """
    offsets = {offset for _, offset in lags.values()}
    boundary_size = max(0, *offsets) - min(0, *offsets)
    slice_window = Window.partitionBy(*ordering.keys, "_slice").orderBy(*ordering.by)
    key_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.by)

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(value, offset).over(window)
            for name, (value, offset) in lags.items()
        }

    def crosses_boundary(lag_offsets: Iterable[int]) -> Column:
        return reduce(
            operator.or_,
            (
                F.lag(F.lit(False), offset, True).over(slice_window)
                for offset in lag_offsets
            ),
        )

    flags = {
        "_unanswered": crosses_boundary(offsets),
        "_at_edge": crosses_boundary([boundary_size, -boundary_size]),
    }
    flagged_df = df.withColumn("_slice", ordering.slice).withColumns(
        build_lag_columns(slice_window) | flags
    )
    cross_slice_df = (
        flagged_df.where("_at_edge")
        .withColumns(build_lag_columns(key_window))
        .where("_unanswered")
    )
    return (
        flagged_df.where("NOT _unanswered")
        .unionByName(cross_slice_df)
        .drop("_slice", *flags)
    )


def compute_peak_concurrency(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    output_col: str,
) -> DataFrame:
    """Return the maximum number of concurrent intervals for each key. Interval ends are exclusive.

    The input is typically bursty, so each second is first pre-aggregated to its net change and its maximum
    increase. The running sum per key then only processes those summaries.
    """
    endpoints = F.array(
        F.struct(start.alias("instant"), F.lit(1).alias("change")),
        F.struct(end.alias("instant"), F.lit(-1).alias("change")),
    )
    per_second_df = (
        intervals_df.select(*keys, F.inline(endpoints))
        .groupBy(*keys, "instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("second", floor_time("instant", SECOND))
        .withColumn(
            "rise",
            F.sum("change").over(
                Window.partitionBy(*keys, "second").orderBy("instant")
            ),
        )
        .groupBy(*keys, "second")
        .agg(F.sum("change").alias("change"), F.max("rise").alias("rise"))
    )
    concurrency_df = with_running_aggregates(
        per_second_df,
        Ordering.in_time(keys, "second"),
        {"level_after": MergeableAggregate(F.sum, "change")},
    )
    return concurrency_df.groupBy(*keys).agg(
        F.expr("max(level_after - change + rise)").alias(output_col)
    )
