"""Exact quantiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.ordered import MergeableAggregate
from clickloom.operators.relational import join_lookup
from clickloom.storage import materialize

# A bucket covers 2**22 consecutive values, or about four seconds if the values are microseconds.
_BUCKET_BITS = 22


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Compute the ``aggregates`` and the nearest-rank ``percentiles`` of ``value_col`` for each key.

    A percentile is the value at rank ``ceil(n * percent / 100)`` among the key's ``n`` rows. ``value_col`` must be a
    non-null integer column. Exact duplicate rows are counted once.

    The first pass builds a histogram to locate the bucket that contains each rank, and also computes the aggregates.
    The second pass filters to the rows in those buckets and sorts their distinct values.
    """
    bucketed_df = df.withColumn("bucket", F.shiftright(value_col, _BUCKET_BITS))
    key_window = Window.partitionBy(*keys)
    target_buckets_df = (
        bucketed_df.distinct()
        .groupBy(*keys, "bucket")
        .agg(
            F.count("*").alias("size"),
            *(agg.combine(agg.value).alias(name) for name, agg in aggregates.items()),
        )
        .withColumns(
            {
                "through": F.sum("size").over(key_window.orderBy("bucket")),
                "n": F.sum("size").over(key_window),
            }
        )
        .withColumns(
            {
                name: agg.combine(name).over(key_window)
                for name, agg in aggregates.items()
            }
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("place", F.expr("(n * percent + 99) div 100 - (through - size)"))
        .where("place BETWEEN 1 AND size")
        .select(*keys, *aggregates, "bucket", "percent", "place")
    )
    candidates_df = (
        join_lookup(
            bucketed_df,
            materialize(target_buckets_df, "percentile-buckets"),
            [*keys, "bucket"],
        )
        .distinct()
        .groupBy(*keys, *aggregates, "percent", "place", value_col)
        .agg(F.count("*").alias("size"))
        .withColumn(
            "through",
            F.sum("size").over(Window.partitionBy(*keys, "percent").orderBy(value_col)),
        )
        .where("through >= place")
    )
    return candidates_df.groupBy(*keys, *aggregates).agg(
        *(
            F.min(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
            for name, percent in percentiles.items()
        )
    )
