"""Exact arithmetic on ``timestamp_ntz`` columns.

``timestampdiff``, ``date_trunc`` and ``unix_micros`` convert through the session time zone and shift timestamps that
fall into a daylight saving gap. Interval arithmetic doesn't, so these helpers give the same results in every zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions.columns import ColumnLike, as_column, floor_div, trunc_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROS_PER_SECOND = 1_000_000

EPOCH = datetime(1970, 1, 1)
# Buckets are numbered from the minimum datetime, so their indexes are never negative.
_BUCKET_ORIGIN = datetime.min

Duration = timedelta | Column


def format_time(dt: datetime | None) -> str | None:
    """Format a datetime as an ISO 8601 string for commit metadata and literals."""
    return None if dt is None else dt.isoformat()


def parse_time(text: str | None) -> datetime | None:
    """Parse an ISO 8601 string. This is the inverse of :func:`format_time`."""
    return None if text is None else datetime.fromisoformat(text)


def latest_of(*moments: datetime | None) -> datetime | None:
    """Return the latest datetime, ignoring None values."""
    return max(filter(None, moments), default=None)


def timestamp(dt: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(format_time(dt)).cast("timestamp_ntz")


def interval(duration: Duration) -> Column:
    """Convert a timedelta to a day-time interval literal, or return a Column unchanged."""
    if isinstance(duration, timedelta):
        return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")
    return duration


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in microseconds."""
    return trunc_div(as_column(end) - as_column(start), interval(MICROSECOND))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(time: ColumnLike) -> Column:
    """Return microseconds since the Unix epoch, treating the timestamp as UTC."""
    return micros_between(timestamp(EPOCH), time)


def epoch_seconds(time: ColumnLike) -> Column:
    """Return whole seconds since the Unix epoch, treating the timestamp as UTC."""
    return floor_div(epoch_micros(time), MICROS_PER_SECOND)


def time_bucket(time: ColumnLike, width: Duration) -> Column:
    """Return the index of the bucket of size ``width`` that contains ``time``."""
    return trunc_div(as_column(time) - timestamp(_BUCKET_ORIGIN), interval(width))


def bucket_start(bucket: ColumnLike, width: Duration) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    return timestamp(_BUCKET_ORIGIN) + interval(width) * as_column(bucket)


def floor_time(time: ColumnLike, width: Duration) -> Column:
    """Round ``time`` down to the start of its bucket of size ``width``."""
    return bucket_start(time_bucket(time, width), width)


def calendar_date(time: ColumnLike) -> Column:
    """Extract the date from a timestamp, without time zone conversion."""
    return as_column(time).cast("date")


def dates_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return an array of the dates from ``start`` to ``end``, inclusive. Expects ``start <= end``."""
    start_date = calendar_date(start)
    return F.transform(
        F.sequence(F.lit(0), F.datediff(calendar_date(end), start_date)),
        lambda days: start_date + days,
    )


def week_start(time: ColumnLike) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return F.trunc(calendar_date(time), "week")


def time_desc_key(time: ColumnLike) -> Column:
    """Build a sort key that orders timestamps descending, with nulls last."""
    return F.struct(
        as_column(time).isNull().alias("untimed"), (-epoch_micros(time)).alias("age")
    )
