"""Small helpers for column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def or_zero(name: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return F.coalesce(name, F.lit(0)).alias(name)


def total_or_zero(name: str) -> Column:
    """Sum a column, preserving its name and defaulting to 0 if it has no non-null values."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def trunc_div(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient of two integers or two intervals, truncated towards zero."""
    return F.call_function("div", dividend, divisor)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact floor division, rounding down even for a negative dividend."""
    return trunc_div(dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor))
