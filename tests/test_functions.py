from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from clickloom import Funnel, FunnelStep
from clickloom.functions import labels, time, urls
from tests.example import FUNNEL


@pytest.fixture
def assert_maps(spark):
    """Return a helper that asserts an expression over column ``x`` maps each dict key to its value."""

    def check(expression, expected, sql_type="string"):
        df = spark.createDataFrame([(value,) for value in expected], f"x {sql_type}")
        assert dict(df.select("x", expression).collect()) == expected

    return check


def test_timestamps_in_dst_gap_are_not_shifted(assert_maps):
    gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    assert_maps(
        time.floor_time("x", time.HOUR),
        {gap_time: datetime(2024, 3, 10, 2)},
        "timestamp_ntz",
    )
    since_midnight = time.micros_between(time.timestamp(datetime(2024, 3, 10)), "x")
    assert_maps(
        since_midnight,
        {gap_time: 9_000_000_001, datetime(2024, 3, 10, 4): 14_400_000_000},
        "timestamp_ntz",
    )


def test_epoch_seconds_rounds_down(assert_maps):
    expected = {
        datetime(1970, 1, 1, 0, 0, 1, 999_999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 1): -1,
        None: None,
    }
    assert_maps(time.epoch_seconds("x"), expected, "timestamp_ntz")


def test_weeks_begin_on_monday(assert_maps):
    expected = {
        datetime(2024, 3, 10, 23, 59): date(2024, 3, 4),
        datetime(2024, 3, 11): date(2024, 3, 11),
    }
    assert_maps(time.week_start("x"), expected, "timestamp_ntz")


def test_funnel_labels_require_exact_name_match(assert_maps):
    assert_maps(
        labels.funnel_position("x", FUNNEL),
        {"view": 1, "purchase": 3, "View": 0, "view ": 0, None: 0},
    )
    assert_maps(
        labels.is_conversion("x", FUNNEL), {"purchase": True, "view": False, None: None}
    )


def test_funnel_conversion_step_is_optional(assert_maps):
    assert_maps(
        labels.is_conversion("x", Funnel((FunnelStep("view", 1),))), {"view": False}
    )


def test_referrer_hosts(assert_maps):
    # These URLs are synthetic, and some are intentionally malformed.
    expected = {
        "HTTPS://WWW.News.example:443/a?b": "news.example",
        "app+x://www.www.example#top": "www.example",
        "https://www./": urls.INVALID_HOST,
        " https://a.example": urls.INVALID_HOST,
        "a.example/https://b.example": urls.INVALID_HOST,
        "": urls.DIRECT_HOST,
        None: urls.DIRECT_HOST,
    }
    assert_maps(urls.referrer_host("x"), expected)


def test_query_values_are_decoded_once_or_preserved_if_malformed(assert_maps):
    # These query strings are synthetic, and some escapes are intentionally malformed.
    expected = {
        "?tag=caf%C3%A9+cr%c3%a8me&tag=second": "café crème",
        "a=1&tag=x=%2541": "x=%41",
        "?tag=100%+off": "100%+off",
        "?tag=%FF+x": "%FF+x",
        "?tag=%EF%BF%BD+x": "\N{REPLACEMENT CHARACTER} x",
        "?tag=&tag=second": None,
        "??tag=a&Tag=b&mytag=c": None,
        None: None,
    }
    assert_maps(urls.form_decode(urls.query_parameter(F.col("x"), "tag")), expected)


def test_campaign_tags_are_trimmed_and_lowercased(assert_maps):
    assert_maps(
        urls.campaign_tag("x"),
        {" ÉTÉ ": "été", "a\t": "a\t", " ": urls.NO_TAG, None: urls.NO_TAG},
    )
