"""One morning of synthetic data that covers every sessionization boundary case and is small enough to check by hand."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom import Funnel, FunnelStep

FUNNEL = Funnel(
    (
        FunnelStep("view", 1),
        FunnelStep("signup", 2),
        FunnelStep("purchase", 3, is_conversion=True),
    )
)


def at(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-01 {time_of_day}")


def pageviews(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "u1", "web", at("10:00:00")),
        (2, "u1", "web", at("10:30:00")),
        (2, "u1", "web", at("10:30:00")),
        (3, "u1", "web", at("11:00:01")),
        (4, "u1", "ios", at("10:00:00")),
        (5, "u1", "ios", at("10:05:00")),
        (6, "u1", "ios", at("10:10:01")),
        (7, "u2", "web", at("09:00:00")),
        (9, "u2", "web", at("09:45:00")),
        (8, "u2", "web", at("09:45:00")),
        (10, "u3", None, at("09:00:00")),
        (11, "u3", None, at("09:04:00")),
        (12, None, "web", at("09:00:00")),
        (13, "u1", "web", None),
    ]
    schema = "pageview_id long, user_id string, pageview_source string, pageview_time timestamp_ntz"
    return spark.createDataFrame(rows, schema).selectExpr("*", "'native' AS session_id")


def events(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "u1", "web", "view", at("10:15:00")),
        (2, "u1", "web", "signup", at("10:45:00")),
        (3, "u1", "web", "purchase", at("11:00:01")),
        (3, "u1", "web", "purchase", at("11:00:01")),
        (4, "u1", "ios", "signup", at("10:05:00")),
        (5, "u1", "ios", "error", at("10:10:00")),
        (6, "u2", "web", "purchase", at("09:45:00")),
        (7, "u3", None, "view", at("09:02:00")),
        (8, "u4", "web", "purchase", at("09:00:00")),
        (9, "u1", "web", None, None),
    ]
    schema = "event_id long, user_id string, event_source string, event_name string, event_time timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def users(spark: SparkSession) -> DataFrame:
    rows = [("u1", "a"), ("u2", "b"), ("u3", None), ("u4", "null"), ("u5", "NULL")]
    null_columns = (
        "first_session_time",
        "last_updated",
        "email",
        "bets_id",
        "bets_approved",
        "signup_type",
    )
    accounts = spark.createDataFrame(rows, "user_id string, identity string")
    return accounts.selectExpr("*", *(f"NULL AS {name}" for name in null_columns))
