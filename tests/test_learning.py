"""Evaluate each model on held-out data against a simple baseline."""

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from clickloom.functions.time import DAY, MINUTE, SECOND
from clickloom.jobs import Options, learning
from clickloom.learning import segments
from tests.comparing import assert_same_rows, query

NEW_YEAR = datetime(2024, 1, 1)


def roc_auc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def add_ids_and_dirty_rows(rows):
    """Assign event IDs, then append some duplicates and one row that contains only an ID."""
    rows = [row | {"event_id": event_id} for event_id, row in enumerate(rows)]
    return [*rows, *rows[::7], {"event_id": -1}]


def read_model_metrics(warehouse):
    return warehouse.table(learning.MODEL_METRICS).read().first()


def test_conversion_propensity_ranks_sessions_by_channel_conversion_rate(
    spark, export, warehouse
):
    rng = random.Random(1)
    rates = {"email": 0.6, "cpc": 0.2, None: 0.05}
    views = [
        {
            "user_id": n,
            "library": "web",
            "time": NEW_YEAR + n % 90 * DAY,
            "utm_medium": rng.choice(list(rates)),
        }
        for n in range(1_500)
    ]
    converting_views = [
        view for view in views if rng.random() < rates[view["utm_medium"]]
    ]
    signups = [
        view | {"event_table_name": "complete_signup"} for view in converting_views
    ]
    exports = export(
        pageviews=add_ids_and_dirty_rows(views),
        all_events=add_ids_and_dirty_rows(signups),
    )

    scored = learning.conversion_propensity(
        spark, exports.location, Options(warehouse.folder)
    ).collect()
    converters = {signup["user_id"] for signup in signups}
    holdout = {
        f"{view['user_id']}_web_1": view
        for view in views
        if view["time"] >= Options().trained_before
    }
    assert_same_rows(
        [row[:2] for row in scored],
        [(key, view["user_id"] in converters) for key, view in holdout.items()],
    )
    sessions, labels, scores = zip(*scored, strict=True)
    oracle_auc = roc_auc(
        labels, [rates[holdout[session]["utm_medium"]] for session in sessions]
    )
    assert roc_auc(labels, scores) >= oracle_auc - 0.01
    assert read_model_metrics(warehouse).value == pytest.approx(
        roc_auc(labels, scores), abs=1e-9
    )
    assert PipelineModel.load(read_model_metrics(warehouse).path).stages


@pytest.mark.parametrize(
    ("first_day", "margin"),
    [("2024-01-01", 0), ("2024-02-05", 0), ("2024-03-03", 1e-9)],
)
def test_return_propensity_beats_recency_or_ties_with_one_day_of_history(
    spark, samples, tmp_path, first_day, margin
):
    input_dir = str(tmp_path)
    events = spark.read.parquet(str(samples / "sf0.1" / "all_events.parquet"))
    events.where(f"time >= TIMESTAMP_NTZ '{first_day}'").write.parquet(
        f"{input_dir}/all_events.parquet"
    )
    recency = "SELECT user_id, max(time) FILTER (time < '2024-03-04') AS seen, bool_or(time >= '2024-03-04') FROM timed"
    recency = query(input_dir, f"{recency} WHERE time < '2024-04-01' GROUP BY ALL")
    users, last_seen, labels = zip(*(row for row in recency if row[1]), strict=True)

    scored = {
        row.user_id: row
        for row in learning.return_propensity(spark, input_dir).collect()
    }
    assert_same_rows(
        [row[:2] for row in scored.values()], zip(users, labels, strict=True)
    )
    scores = [scored[user].score for user in users]
    assert roc_auc(labels, scores) > roc_auc(labels, last_seen) - margin


def test_return_propensity_does_not_leak_future_events(
    spark, awkward, awkward_rows, export
):
    past_events = [
        row
        for row in awkward_rows["all_events"]
        if row["time"] and row["time"] < Options().returns_from
    ]
    scores = dict(
        learning.return_propensity(spark, awkward.location).drop("returned").collect()
    )
    past_only_scores = learning.return_propensity(
        spark, export(all_events=past_events).location
    )
    assert dict(past_only_scores.drop("returned").collect()) == pytest.approx(
        scores, abs=1e-6
    )


@pytest.mark.parametrize(
    "proposal", [segments._by_k_means, segments._segment_by_top_action]
)
def test_segments_converge_and_beat_top_action_baseline(
    spark, export, warehouse, monkeypatch, proposal
):
    monkeypatch.setattr(segments, "_by_k_means", proposal)
    rng = random.Random(2)
    action_weights = [
        [6, 3, 1, 0, 0],
        [6, 0, 0, 3, 1],
        [1, 1, 6, 1, 1],
        [3, 0, 0, 0, 7],
        [2, 2, 2, 2, 2],
    ]
    actions = [
        {"user_id": user, "event_table_name": name}
        for user in range(300)
        for name in rng.choices(
            ["a", "b", "é", "", "d "], action_weights[user % 5], k=rng.randrange(8, 40)
        )
    ]
    ignored_events = [
        {"user_id": 1, "event_table_name": name} for name in ("pageviews", None)
    ]
    exports = export(all_events=add_ids_and_dirty_rows(actions + ignored_events))
    members = (
        learning.user_segments(spark, exports.location, Options(warehouse.folder))
        .toPandas()
        .set_index("user_id")
    )

    counts = (
        pd.DataFrame(actions)
        .value_counts()
        .unstack(fill_value=0)
        .loc[lambda df: df.sum(axis=1) >= 10]
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    members = members.sort_index()
    assert members.action_count.to_dict() == counts.sum(axis=1).to_dict()

    def compute_squared_distances(labels):
        return (
            ((profiles - profiles.groupby(labels).transform("mean")) ** 2)
            .sum(axis=1)
            .to_numpy()
        )

    centroids = profiles.groupby(members.segment).mean()
    min_distances = (
        ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    top_actions = profiles.idxmax(axis=1)
    baseline_segments = top_actions.where(
        top_actions.isin(top_actions.value_counts().index[:3]), "others"
    )
    assert members.squared_distance.to_numpy() == pytest.approx(
        compute_squared_distances(members.segment), abs=1e-9
    )
    assert (members.squared_distance <= min_distances + 1e-9).mean() >= 0.98
    assert (
        members.squared_distance.sum()
        < compute_squared_distances(baseline_segments).sum()
    )
    expected_profiles = [
        (*key, share) for key, share in centroids.stack().items() if share
    ]
    assert_same_rows(warehouse.table("segment_profiles").read(), expected_profiles)


def test_segments_separate_users_who_differ_only_in_rare_actions(spark, export):
    common = [f"common {i}" for i in range(300)] * 2
    actions = [
        {"user_id": user, "event_table_name": name}
        for user in range(8)
        for name in [*common, f"{user % 4}"]
    ]
    members = learning.user_segments(
        spark, export(all_events=add_ids_and_dirty_rows(actions)).location
    ).collect()
    assert len({member.segment for member in members}) == 4
    assert len({(member.user_id % 4, member.segment) for member in members}) == 4


@pytest.mark.parametrize("favourites", ["a", "aaaaa", "abb"])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(
    spark, export, favourites
):
    actions = [
        {"user_id": user, "event_table_name": name}
        for user, name in enumerate(favourites)
    ] * 10
    members = learning.user_segments(
        spark, export(all_events=add_ids_and_dirty_rows(actions)).location
    ).collect()
    assert [member.squared_distance for member in members] == [0.0] * len(favourites)
    assert len({member.segment for member in members}) == len(set(favourites))


def log_likelihood(x, weight, short_mean, short_sd, long_mean, long_sd):
    def normal_pdf(mean, sd):
        return np.exp(-(((x - mean) / sd) ** 2) / 2) / (sd * math.sqrt(2 * math.pi))

    return np.log(
        weight * normal_pdf(short_mean, short_sd)
        + (1 - weight) * normal_pdf(long_mean, long_sd)
    ).mean()


def test_gap_fit_recovers_true_mixture_parameters(spark, export):
    rng, views = random.Random(3), []
    for user in range(3_000):
        seconds = math.exp(rng.gauss(4, 1) if rng.random() < 0.7 else rng.gauss(9, 1.5))
        views += [
            {"user_id": user, "time": time}
            for time in (NEW_YEAR, NEW_YEAR, NEW_YEAR + seconds * SECOND)
        ]
    (fit,) = learning.session_gap_fit(
        spark, export(pageviews=add_ids_and_dirty_rows(views)).location
    ).collect()
    assert fit[:2] == ("unknown", 3_000)
    assert fit[2:7] == pytest.approx((0.7, 4, 1, 9, 1.5), rel=0.06)


@pytest.mark.parametrize(
    "seconds", [(60, 7_200), (1_800, 1_800.000_001), (0.000_001, 10**9)]
)
def test_gap_fit_handles_only_two_distinct_gap_lengths(spark, export, seconds):
    gaps = [seconds[0]] * 30 + [seconds[1]] * 20
    times = [
        (user, time)
        for user, gap in enumerate(gaps)
        for time in (NEW_YEAR, NEW_YEAR + gap * SECOND)
    ]
    views = [{"user_id": user, "time": time} for user, time in times]
    (fit,) = learning.session_gap_fit(
        spark, export(pageviews=add_ids_and_dirty_rows(views)).location
    ).collect()
    short_mean, long_mean = np.log(seconds)
    assert fit[3:7] == pytest.approx((short_mean, 0.01, long_mean, 0.01))
    # Check the weight via the likelihood, since it is not identifiable when the two components coincide.
    assert fit.mean_log_likelihood == pytest.approx(
        log_likelihood(np.log(gaps), 0.6, *fit[3:7]), abs=1e-9
    )


def test_gap_fit_matches_or_beats_thirty_minute_baseline(spark, awkward):
    gaps_sql = """
        SELECT source, list((epoch_us(time) - epoch_us(previous_time)) / 1e6)
        FROM session_views WHERE time > previous_time GROUP BY ALL"""
    gaps = {
        source: np.array(seconds)
        for source, seconds in query(awkward.location, gaps_sql)
    }
    splits = {
        source: (np.log(gap[gap <= 1_800]), np.log(gap[gap > 1_800]))
        for source, gap in gaps.items()
    }
    fits = learning.session_gap_fit(spark, awkward.location).collect()
    assert (
        {fit.library for fit in fits}
        == {source for source in splits if min(map(len, splits[source])) >= 20}
        != set()
    )
    for fit in fits:
        x, (short, long) = np.log(gaps[fit.library]), splits[fit.library]
        baseline = log_likelihood(
            x, len(short) / len(x), short.mean(), short.std(), long.mean(), long.std()
        )
        assert fit.mean_log_likelihood == pytest.approx(
            log_likelihood(x, *fit[2:7]), abs=1e-9
        )
        assert fit.mean_log_likelihood >= baseline - 0.001


def test_next_event_model_uses_two_previous_actions_when_one_is_ambiguous(
    spark, export, warehouse
):
    paths = [["search", "list", "buy"], ["mail", "list", "leave"]]
    actions = [
        {
            "user_id": 1,
            "session_id": n,
            "time": NEW_YEAR + n % 90 * DAY + 10 * MINUTE * step,
            "event_table_name": name,
        }
        for n in range(180)
        for step, name in enumerate(["new", "unheard_of"] if n == 89 else paths[n % 2])
    ]
    exports = export(all_events=add_ids_and_dirty_rows(actions))
    predictions = learning.next_event_model(
        spark, exports.location, Options(warehouse.folder)
    )
    misclassified = predictions.where(
        "event_name IS DISTINCT FROM predicted_name"
    ).drop("event_id")
    assert_same_rows(misclassified, [("new", "unheard_of", "list")])
    assert predictions.count() == 119
    assert read_model_metrics(warehouse).value == pytest.approx(118 / 119)
