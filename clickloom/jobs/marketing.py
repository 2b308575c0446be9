"""Marketing jobs for campaign performance, landing pages and channel attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import marketing
from clickloom.jobs.inputs import build_sessions_with_counts
from clickloom.jobs.options import DEFAULTS, Options
from clickloom.sources import Exports


def utm_from_query(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse UTM tags from each session's landing page query string, and count mismatches with the stored tags."""
    return marketing.parse_campaign_tags(Exports(spark, input_dir).native_sessions())


def referrer_hosts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count sessions and users by referrer host."""
    return marketing.referrer_hosts(Exports(spark, input_dir).native_sessions())


def top_landing_pages(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Rank the top 10 landing pages per country by native session count, with their conversions."""
    exports = Exports(spark, input_dir)
    return marketing.rank_landing_pages(
        exports.native_sessions(), exports.events(), options.funnel
    )


def funnel_by_campaign(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Aggregate session counts and funnel progress by campaign."""
    sessions = build_sessions_with_counts(
        spark, input_dir, options, marketing.CAMPAIGN_TAGS
    )
    return marketing.aggregate_funnel_by_campaign(sessions, options.funnel)


def conversion_by_segment(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute session conversion over a cube of source, device type and country, including all subtotals."""
    sessions = build_sessions_with_counts(
        spark, input_dir, options, marketing.SEGMENT_ATTRIBUTES
    )
    return marketing.compute_conversion_by_segment(sessions)


def conversion_touches(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Attribute each conversion to its first-touch, last-touch and last tagged channel, with a 30-day lookback."""
    return marketing.attribute_first_and_last_touch(
        *_load_conversions_and_touches(spark, input_dir, options)
    )


def conversion_credit(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Allocate conversion credit across sessions with linear and time-decay attribution, and sum it by channel."""
    return marketing.allocate_channel_credit(
        *_load_conversions_and_touches(spark, input_dir, options)
    )


def channel_removal_effect(
    spark: SparkSession, input_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate each channel's removal effect (the conversion lost without it) from users' channel journeys."""
    return marketing.compute_removal_effects(
        *_load_conversions_and_touches(spark, input_dir, options)
    )


def _load_conversions_and_touches(
    spark: SparkSession, input_dir: str, options: Options
) -> tuple[DataFrame, DataFrame]:
    exports = Exports(spark, input_dir)
    conversions = marketing.get_valid_conversions(exports.events(), options.funnel)
    return conversions, marketing.build_channel_touches(
        exports.pageviews(), options.rules
    )
