"""Data quality jobs for the raw exports and the stored fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import quality
from clickloom.jobs.options import DEFAULTS, Options
from clickloom.operators.checks import require_tests_passed
from clickloom.plans.staging import (
    EVENTS_FACT,
    SESSIONS_FACT,
    StagingSettings,
    StagingTables,
)
from clickloom.sources import Exports, schemas


def source_tests(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Run the declared not-null and uniqueness tests on the raw sources, and write the results."""
    return options.warehouse(spark).store(
        "source_tests", quality.run_source_tests(Exports(spark, input_dir))
    )


def source_duplicate_keys(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the keys that fail a uniqueness test, distinguishing redeliveries from conflicting rows."""
    duplicate_keys = quality.find_duplicate_keys(Exports(spark, input_dir))
    return options.warehouse(spark).store("source_duplicate_keys", duplicate_keys)


def source_column_profile(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write a profile of every raw column: nulls, placeholders, most frequent value and maximum length."""
    return options.warehouse(spark).store(
        "source_column_profile", quality.profile_sources(Exports(spark, input_dir))
    )


def source_freshness(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Write the age of each source's latest row, with a warning if it is over a day old."""
    report = quality.source_freshness(Exports(spark, input_dir), options.checked_at)
    return options.warehouse(spark).store("source_freshness", report)


def model_tests(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build both fact tables and run key tests on the stored data, raising an error if any test fails."""
    settings = StagingSettings(
        funnel=options.funnel, rules=options.rules, tables=(EVENTS_FACT, SESSIONS_FACT)
    )
    tables = StagingTables(options.warehouse(spark), settings).build(
        Exports(spark, input_dir)
    )
    report = tables.warehouse.store("model_tests", tables.key_tests())
    require_tests_passed(report)
    return report


def source_reconciliation(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Reconcile the pageview and per-event tables against the all-events table, and write the mismatched IDs."""
    exports = Exports(spark, input_dir)
    table_names = [schemas.PAGEVIEWS.name, *options.funnel.event_names]
    tables = {name: exports.read(schemas.event_table(name)) for name in table_names}
    discrepancies = quality.find_discrepancies(exports.events(), tables)
    return quality.summarize_reconciliation(
        options.warehouse(spark).store("source_discrepancies", discrepancies), tables
    )


def source_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orphan rows whose user or session is missing from the parent table, since rollups exclude them."""
    return quality.count_orphans(Exports(spark, input_dir))


def late_arrivals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile arrival lag per source, to tune the allowed lateness for incremental refreshes."""
    return quality.profile_arrival_lag(Exports(spark, input_dir))


def heaviest_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the top 100 users by event count, to find shared accounts and bots."""
    return quality.heaviest_users(Exports(spark, input_dir).events())


def volume_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag spikes and drops in each event's daily volume, a common sign of broken tracking."""
    return quality.detect_volume_anomalies(Exports(spark, input_dir).events())
