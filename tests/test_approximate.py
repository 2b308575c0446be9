"""Compare approximate and exact results on edge-case data and on a dataset large enough to saturate the sketches."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from clickloom.functions.time import HOUR, MICROSECOND
from clickloom.jobs import Options, traffic
from tests.comparing import assert_same_rows, query
from tests.made_up import write_exports


@pytest.fixture(scope="module", params=["awkward", "large"])
def folder(request, awkward, tmp_path_factory):
    if request.param == "awkward":
        return awkward.location
    rows = [
        {
            "event_id": n,
            "session_id": n,
            "user_id": n % 45_000,
            "time": datetime(2024, 1, 27)
            + n % 240 * HOUR
            + n * n % 10**8 * MICROSECOND,
            "utm_source": "abc"[n // 30_000 % 3],
            "landing_page": f"page {n % (n % 400 + 1)}",
            "ip": f"address {n if n % 3 else n % 189}",
        }
        for n in range(120_000)
    ]
    return write_exports(
        tmp_path_factory.mktemp("large"),
        all_events=rows,
        pageviews=rows,
        raw_sessions=rows,
    )


def index_by_key(rows, width):
    return {tuple(row[:width]): row[width:] for row in rows}


def test_active_users_are_estimated_within_five_percent(spark, folder):
    exact_sql = """
        SELECT grain, date_trunc(grain, time)::DATE, count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM timed)
        GROUP BY ALL"""
    expected = index_by_key(query(folder, exact_sql), 2)
    actual = index_by_key(traffic.approx_active_users(spark, folder).collect(), 2)
    assert actual.keys() == expected.keys()
    assert all(
        actual[period] == pytest.approx(users, rel=0.05, abs=2)
        for period, users in expected.items()
    )


def test_quantile_estimates_are_observed_values_within_half_percent_rank_error(
    spark, folder
):
    exact_sql = """
        SELECT source, list(epoch_us(end_time) - epoch_us(start_time)), list(pageview_count)
        FROM sessions GROUP BY ALL"""
    measures = index_by_key(query(folder, exact_sql), 1)
    actual = traffic.approx_session_quantiles(spark, folder).collect()
    assert len(actual) == 6 * len(measures)
    for library, measure, percent, count, estimate in actual:
        values = sorted(measures[library,][measure == "pageviews"])
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= count * (percent + 0.5) / 100 + 1
        assert bisect_right(values, estimate) >= count * (percent - 0.5) / 100 - 1


def test_all_heavy_hitters_are_found_with_counts_within_tolerance(spark, folder):
    exact_sql = """
        SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)
        FROM (UNPIVOT (SELECT DISTINCT * FROM pageviews) ON landing_page, referrer, ip)
        GROUP BY name, value"""
    expected = index_by_key(query(folder, exact_sql), 2)
    actual = index_by_key(traffic.approx_heavy_hitters(spark, folder).collect(), 2)
    assert (
        actual.keys()
        >= {key for key, (count, total) in expected.items() if count >= 0.005 * total}
        != set()
    )
    for key, (estimate,) in actual.items():
        count, total = expected[key]
        assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total


def test_audience_overlaps_are_estimated_within_five_percent_of_union(spark, folder):
    exact_sql = """
        SELECT lower(trim(utm_source)) AS source, list(DISTINCT user_id)
        FROM raw_sessions WHERE user_id IS NOT NULL AND source <> '' GROUP BY ALL"""
    audiences = {source: set(users) for source, users in query(folder, exact_sql)}
    actual = index_by_key(traffic.approx_audience_overlap(spark, folder).collect(), 2)
    assert actual.keys() == {
        (left, right) for left in audiences for right in audiences if left < right
    }
    for (left, right), estimates in actual.items():
        union_size = len(audiences[left] | audiences[right])
        overlap_size = len(audiences[left] & audiences[right])
        assert estimates == pytest.approx(
            (union_size, overlap_size), abs=max(2, 0.05 * union_size)
        )


def test_user_sample_keeps_full_history_for_ten_percent_of_users(
    spark, folder, warehouse
):
    exact_sql = """
        SELECT user_id, count(DISTINCT event_id), count(DISTINCT view_id)
        FROM (FROM all_events UNION ALL BY NAME SELECT user_id, event_id AS view_id FROM pageviews)
        WHERE user_id IS NOT NULL GROUP BY ALL"""
    all_users = query(folder, exact_sql)
    sample = traffic.user_sample(
        spark, folder, Options(output_dir=warehouse.folder)
    ).collect()
    assert set(sample) <= set(all_users)
    assert abs(len(sample) - len(all_users) / 10) <= 1.2 * math.sqrt(len(all_users)) + 1
    assert warehouse.table("sampled_events").read().count() == sum(
        row.event_count for row in sample
    )
    assert_same_rows(traffic.user_sample(spark, folder), sample)
