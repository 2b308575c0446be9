"""Filters, unions and joins shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery for use in another DataFrame."""
    return df.select(aggregate).scalar()


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one arbitrary row per key, leaving the result partitioned by ``keys``.

    Spark drops duplicates map-side before the shuffle. Unlike ``dropDuplicates``, this needs no per-column
    aggregate, which halves the runtime on wide rows.
    """
    return top_n_per_key(df, keys, [F.asc(keys[0])], 1, "_copy").drop("_copy")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    The join is null-safe: null keys match each other, as they do in ``groupBy``.

    Spark broadcasts ``lookup_df`` if it is under the session's broadcast threshold, and otherwise splits skewed
    partitions. Skew join optimization only applies to a join with its own shuffles, though, and a plain equi-join
    shares its partitioning with an upstream or downstream aggregation on the same key. A null-safe join hashes
    different expressions, so it never shares that partitioning.

    Args:
        condition: An additional join predicate, applied on top of key equality.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    is_integer_key = len(keys) == 1 and all(
        _is_integer_column(side, keys[0]) for side in (df, lookup_df)
    )
    conditions = [
        (
            _null_safe_integer_equals(F.col(key), F.col(alias))
            if is_integer_key
            else F.col(key).eqNullSafe(F.col(alias))
        )
        for key, alias in aliases.items()
    ]
    if condition is not None:
        conditions.append(condition)
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_users(df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is in ``users_df``. Its ids must be unique and may include null."""
    return join_lookup(df, users_df.select("user_id"), ["user_id"], "left_semi")


def filter_new_or_changed(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Keep rows that are new or differ from the stored row with the same unique ``key``."""
    row_struct = F.struct(*df.columns)
    joined_df = df.join(stored_df.select(key, row_struct.alias("_stored")), key, "left")
    return joined_df.where(~row_struct.eqNullSafe(F.col("_stored"))).select(*df.columns)


def with_share(
    df: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add each row's ``count_col`` as a fraction of the total for its key."""
    totals_df = df.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    return (
        join_lookup(df, totals_df, keys)
        .withColumn(output_col, F.col(count_col) / F.col("_total"))
        .drop("_total")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit map-side before the shuffle, so even a hot key sends few rows to its window.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(F.col(rank_col) <= limit)


def top_n(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows overall, numbered from 1 in ``rank_col``. Only those rows reach the window."""
    return top_n_per_key(
        df.orderBy(*order_by).limit(limit), [], order_by, limit, rank_col
    )


def _is_integer_column(df: DataFrame, name: str) -> bool:
    return any(
        field.name == name and isinstance(field.dataType, IntegralType)
        for field in df.schema
    )


def _null_safe_integer_equals(left: Column, right: Column) -> Column:
    """Build null-safe equality on one integer join key, which is faster to look up than the composite key of ``<=>``."""
    zero = F.lit(0)
    return (F.coalesce(left, zero) == F.coalesce(right, zero)) & F.coalesce(
        left == right, left.isNull() & right.isNull()
    )
