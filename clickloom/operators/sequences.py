"""Mine frequent sequential patterns of two to four items."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.relational import join_lookup
from clickloom.operators.relational import join_lookup
from clickloom.storage import materialize

# Pruning only preserves patterns up to this length.
MAX_PATTERN_LENGTH = 4
PRUNE_THRESHOLD_ROWS = 1_000


def mine_frequent_patterns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    item_col: str,
    min_support: Fraction,
    prune_threshold_rows: int = PRUNE_THRESHOLD_ROWS,
) -> DataFrame:
    """Return each ``pattern`` found in at least ``min_support`` of all sequences, with ``sequence_count`` and ``support``.

    A sequence consists of one key's string items sorted by ``order_by``, which must have no ties. Duplicate rows are
    counted once. A sequence contains a pattern if the pattern's items occur in order, not necessarily consecutively.

    Args:
        prune_threshold_rows: Longer sequences are pruned to shorter ones that contain exactly the same patterns.
    """
    steps_df = df.select(
        *keys, F.struct(*order_by).alias("place"), F.col(item_col).alias("item")
    )
    length_flags_df = steps_df.groupBy(*keys).agg(
        (F.count("*") > prune_threshold_rows).alias("is_long")
    )
    total_count, long_count = length_flags_df.agg(
        F.count("*"), F.count_if("is_long")
    ).first()
    min_count = math.ceil(total_count * min_support)

    if long_count:
        long_keys_df = materialize(
            length_flags_df.where("is_long").select(*keys), "long-sequences"
        )
        frequent_items_df = (
            steps_df.select(*keys, "item")
            .distinct()
            .groupBy("item")
            .count()
            .where(F.col("count") >= min_count)
        )
        long_steps_df = join_lookup(
            join_lookup(steps_df, long_keys_df, keys, "left_semi"),
            frequent_items_df,
            ["item"],
            "left_semi",
        ).distinct()
        pruned_df = _prune_sequences(materialize(long_steps_df, "long-steps"), keys)
        steps_df = join_lookup(steps_df, long_keys_df, keys, "left_anti").unionByName(
            pruned_df
        )
    sequences_df = (
        steps_df.groupBy(*keys)
        .agg(F.sort_array(F.collect_set(F.struct("place", "item"))).alias("steps"))
        .where("size(steps) > 1")
        .selectExpr("transform(steps, step -> array(step.item)) AS sequence")
    )
    patterns_df = _run_prefix_span(min_count, materialize(sequences_df, "sequences"))
    return patterns_df.where("size(sequence) > 1").select(
        F.flatten("sequence").alias("pattern"),
        F.col("freq").alias("sequence_count"),
        F.try_divide("freq", F.lit(total_count)).alias("support"),
    )


def _run_prefix_span(min_count: int, sequences_df: DataFrame) -> DataFrame:
    sequence_count = sequences_df.count()
    if sequence_count < max(min_count, 1):
        return sequences_df.selectExpr("sequence", "0L AS freq").limit(0)
    # Subtract 0.5 so that PrefixSpan rounds the threshold up to exactly min_count.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / sequence_count,
        maxPatternLength=MAX_PATTERN_LENGTH,
    )
    return prefix_span.findFrequentSequentialPatterns(sequences_df)


def _prune_sequences(steps_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prune each sequence so that its maximum length depends only on its number of distinct items.

    A pattern ``a b c d`` occurs if and only if it occurs at the first ``a``, the first ``b`` after that, the last
    ``c`` before the last ``d``, and the last ``d``. The first and last occurrences of each item (``landmarks``)
    therefore split the sequence into segments, within which only each item's first and last occurrences matter.
    """
    endpoints = F.array_distinct(F.array(F.min("place"), F.max("place"))).alias("ends")
    item_endpoints_df = steps_df.groupBy(*keys, "item").agg(endpoints)
    boundaries_df = item_endpoints_df.groupBy(*keys).agg(
        F.flatten(F.collect_list("ends")).alias("landmarks")
    )
    segment_id = F.expr(
        "aggregate(landmarks, 0, (passed, mark) -> passed + int(mark < place) + int(mark <= place))"
    )
    joined_df = join_lookup(steps_df, materialize(boundaries_df, "landmarks"), keys)
    segments_df = joined_df.groupBy(*keys, "item", segment_id.alias("stretch")).agg(
        endpoints
    )
    return segments_df.select(*keys, F.explode("ends").alias("place"), "item")
