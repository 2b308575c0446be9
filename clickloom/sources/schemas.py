"""Declared schemas and constraints for the tracker's exported tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    cls().simpleString(): cls()
    for cls in (BooleanType, IntegerType, LongType, StringType, TimestampNTZType)
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an export or has a different type."""


@dataclass(frozen=True)
class Source:
    """Definition of an exported table, using the tracker's raw column names.

    Attributes:
        name: The table name. Its files are stored under ``<name>.parquet``.
        columns: The SQL type of each column.
        business_names: Mapping from raw column names to the business names used in the library.
        optional: Columns missing from older exports. They are read as null.
        row_key: The deduplication key. Rows with the same key are redeliveries of one row.
        required: Columns that every job needs in order to process a row.
        not_null: Columns with a not-null constraint.
        unique: The column with a uniqueness constraint, if any.
        refers_to: Foreign keys, each mapped to the source whose unique column it references.
        freshness_column: The timestamp column used to measure data freshness.
    """

    name: str
    columns: Mapping[str, str]
    business_names: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    row_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: str | None = None
    refers_to: Mapping[str, Source] = field(default_factory=dict)
    freshness_column: str = "time"

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, _TYPES[sql_type])
                for name, sql_type in self.columns.items()
            ]
        )

    def business_name(self, column: str) -> str:
        return self.business_names.get(column, column)

    def rename(self, df: DataFrame) -> DataFrame:
        """Rename this source's raw columns to their business names."""
        return df.withColumnsRenamed(dict(self.business_names))

    def check(self, actual_schema: StructType) -> None:
        """Raise :class:`SchemaMismatch` if a non-optional column is missing or a declared column has the wrong type."""
        actual_types = {
            column.name: column.dataType.simpleString() for column in actual_schema
        }
        errors = [
            f"{name} is missing"
            for name in self.columns
            if name not in (*actual_types, *self.optional)
        ]
        errors += [
            f"{name} is {actual_types[name]}, not {expected_type}"
            for name, expected_type in self.columns.items()
            if actual_types.get(name, expected_type) != expected_type
        ]
        if errors:
            raise SchemaMismatch(f"{self.name}: {'; '.join(errors)}")


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# Column groups that the tracker repeats on sessions and pageviews.
LOCATION_COLUMNS = ("country", "region", "city", "ip")
ENTRY_COLUMNS = (
    "referrer",
    "landing_page",
    "landing_page_query",
    "landing_page_hash",
    "browser",
)
UTM_COLUMNS = ("utm_source", "utm_campaign", "utm_medium", "utm_term", "utm_content")
APP_COLUMNS = ("device", "carrier", "app_name", "app_version")
SCREEN_COLUMNS = ("view_controller", "screen_a11y_id", "screen_a11y_label")

_VISIT_SCHEMA = _string_columns(
    "library",
    "platform",
    "device_type",
    *LOCATION_COLUMNS,
    *ENTRY_COLUMNS,
    *UTM_COLUMNS,
    *APP_COLUMNS,
)
_EVENT_SCHEMA = {
    "event_id": "bigint",
    "user_id": "bigint",
    "session_id": "bigint",
    "time": "timestamp_ntz",
}
_SYNC_SCHEMA = {"synced_at": "timestamp_ntz"}
_EVENT_COLUMN_RENAMES = {"time": "event_time", "library": "event_source"}

USERS = Source(
    "raw_users",
    {"user_id": "bigint", "joindate": "timestamp_ntz", "last_modified": "timestamp_ntz"}
    | _string_columns("identity", "email", "bets_id")
    | {"bets_approved": "boolean", "signup_type": "string"}
    | _SYNC_SCHEMA,
    {"joindate": "first_session_time", "last_modified": "last_updated"},
    optional=("bets_approved",),
    row_key=("user_id",),
    required=("user_id",),
    not_null=("user_id",),
    unique="user_id",
    freshness_column="last_modified",
)

SESSIONS = Source(
    "raw_sessions",
    {"session_id": "bigint", "user_id": "bigint", "time": "timestamp_ntz"}
    | _VISIT_SCHEMA
    | _SYNC_SCHEMA,
    {"time": "session_start_time", "library": "session_source"},
    row_key=("session_id",),
    required=("user_id", "time"),
    not_null=("session_id",),
    unique="session_id",
    refers_to={"user_id": USERS},
)

PAGEVIEWS = Source(
    "pageviews",
    _EVENT_SCHEMA | _VISIT_SCHEMA | _string_columns(*SCREEN_COLUMNS) | _SYNC_SCHEMA,
    {"event_id": "pageview_id", "time": "pageview_time", "library": "pageview_source"},
    row_key=("event_id",),
    required=("user_id", "time"),
    not_null=("event_id",),
    unique="event_id",
    refers_to={"user_id": USERS, "session_id": SESSIONS},
)

EVENTS = Source(
    "all_events",
    _EVENT_SCHEMA | _string_columns("event_table_name", "library") | _SYNC_SCHEMA,
    _EVENT_COLUMN_RENAMES | {"event_table_name": "event_name"},
    row_key=("event_id",),
    required=("user_id", "time"),
    refers_to={"user_id": USERS, "session_id": SESSIONS},
)

MIGRATIONS = Source(
    "user_migrations",
    {"from_user_id": "bigint", "to_user_id": "bigint", "time": "timestamp_ntz"}
    | _SYNC_SCHEMA,
    {"time": "identified_at"},
    row_key=("from_user_id", "to_user_id", "time", "synced_at"),
    required=("from_user_id", "to_user_id"),
    not_null=("from_user_id", "to_user_id"),
    unique="to_user_id",
    refers_to={"to_user_id": USERS},
)

FUNNEL_STEPS = Source(
    "funnel_steps",
    _string_columns("funnel_name", "event_name")
    | {"funnel_position": "int", "is_conversion": "boolean"},
)

TRACKER_SOURCES = (EVENTS, PAGEVIEWS, SESSIONS, USERS, MIGRATIONS)


def event_table(event_name: str) -> Source:
    """Return the source for a per-event table. Only the columns common to all such tables are declared."""
    return Source(
        event_name,
        _EVENT_SCHEMA | _string_columns("library") | _SYNC_SCHEMA,
        _EVENT_COLUMN_RENAMES,
    )
