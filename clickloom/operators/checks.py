"""Not-null, uniqueness and freshness checks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import floor_div
from clickloom.functions.time import MICROS_PER_SECOND, micros_between, timestamp
from clickloom.operators.relational import filter_not_null

_LARGE_KEY_COUNT = 1 << 20
_MAX_KEYS_PER_TASK = 1 << 22


class DataQualityError(RuntimeError):
    """Raised when a table fails one of its declared data quality tests."""


def profile_key(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``rows_checked``, the null count of ``column``, and its count of duplicated non-null values.

    The last two are named after the corresponding tests, ``not_null`` and ``unique``.
    """
    return (
        df.groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS rows_checked",
            "coalesce(sum(copies) FILTER (WHERE value IS NULL), 0) AS not_null",
            "count_if(value IS NOT NULL AND copies > 1) AS `unique`",
        )
    )


def run_column_tests(df: DataFrame, column: str, unique: bool) -> DataFrame:
    """Run the ``not_null`` test and, optionally, the ``unique`` test on a column, returning one row per test."""
    if unique:
        profile = profile_key(df, column)
    else:
        profile = df.agg(
            F.count("*").alias("rows_checked"),
            F.count_if(F.isnull(column)).alias("not_null"),
        )
    return profile.unpivot("rows_checked", None, "test_name", "failures").select(
        F.lit(column).alias("column_name"),
        "test_name",
        "rows_checked",
        "failures",
        F.expr("failures = 0 AS passed"),
    )


def validate_primary_key(
    new_df: DataFrame,
    existing_df: DataFrame | None,
    key_column: str,
    max_column: str,
    table_name: str,
) -> tuple[int, str | None]:
    """Raise :class:`DataQualityError` if appending ``new_df`` would put nulls or duplicates in ``key_column``.

    Only the new keys are grouped; ``existing_df`` is assumed valid and is only probed for collisions. Returns the
    total row count and the maximum of ``max_column`` as a string, both computed in the same pass.
    """
    new_keys = (
        filter_not_null(new_df, key_column)
        .groupBy(F.col(key_column).alias("_added"))
        .agg(F.count("*").alias("_copies"))
    )
    metrics = new_df.select(
        F.lit(1), F.isnull(key_column).cast("int"), F.lit(False), max_column
    )
    metrics = metrics.union(
        new_keys.where("_copies > 1").select(
            F.lit(0), F.lit(0), F.lit(True), F.lit(None)
        )
    )
    if existing_df is not None:
        num_partitions = int(
            new_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if _LARGE_KEY_COUNT < new_df.count() <= num_partitions * _MAX_KEYS_PER_TASK:
            # Without the hint, Spark would either broadcast this large key set or sort all existing rows.
            new_keys = new_keys.hint("shuffle_hash")
        joined = existing_df.join(
            new_keys, F.col(key_column) == F.col("_added"), "left"
        )
        metrics = metrics.union(
            joined.select(F.lit(1), F.lit(0), F.isnotnull("_copies"), max_column)
        )
    agg_exprs = (
        "coalesce(sum(rows), 0)",
        "sum(nulls)",
        "count_if(repeats)",
        "string(max(top))",
    )
    row_count, null_count, duplicate_count, max_value = (
        metrics.toDF("rows", "nulls", "repeats", "top").selectExpr(*agg_exprs).first()
    )
    if null_count or duplicate_count:
        raise DataQualityError(
            f"{table_name}.{key_column} has {null_count} nulls and {duplicate_count} repeated values"
        )
    return row_count, max_value


def require_tests_passed(report: DataFrame) -> None:
    """Raise :class:`DataQualityError` if any test failed in ``report``, which has one row per test."""
    failed = report.where("NOT passed").collect()
    if failed:
        raise DataQualityError(f"failed tests: {[row.asDict() for row in failed]}")


def check_freshness(
    df: DataFrame, column: str, checked_at: datetime, max_age: timedelta
) -> DataFrame:
    """Return one row with the latest timestamp in ``column``, its age in whole seconds, and ``pass`` or ``warn``."""
    age_micros = micros_between("newest_time", timestamp(checked_at))
    is_fresh = F.col("newest_time") >= timestamp(checked_at - max_age)
    return df.agg(F.max(column).alias("newest_time")).select(
        "newest_time",
        floor_div(age_micros, MICROS_PER_SECOND).alias("age_seconds"),
        F.when(is_fresh, "pass").otherwise("warn").alias("status"),
    )
