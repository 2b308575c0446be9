"""Compare the Markov chain jobs with reference implementations in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from clickloom.jobs import journeys, marketing
from clickloom.operators.markov import solve_markov_chain
from tests.comparing import assert_same_rows, query

CONVERSION_EVENT = "complete_signup"


def compute_absorption_probabilities(paths, absorbing_state, removed_state=None):
    """Compute each state's probability of reaching ``absorbing_state`` by fixed-point iteration."""
    transitions = defaultdict(Counter)
    for path in paths:
        for origin, target in pairwise(path):
            transitions[origin][target] += 1
    probs = defaultdict(float, {absorbing_state: 1.0})
    for _ in range(3_000):
        for origin in transitions.keys() - {absorbing_state, removed_state}:
            outgoing = transitions[origin]
            probs[origin] = (
                sum(probs[target] * count for target, count in outgoing.items())
                / outgoing.total()
            )
    return probs


def assert_matches_matrix_inversion(spark, paths, **options):
    """Check the solver against matrix inversion. Each path is a list of states followed by a conversion flag."""
    counts = Counter(
        transition for path in paths for transition in pairwise([None, *path])
    )
    states = [
        None,
        *sorted({state for path in paths for state in path[:-1]}),
        True,
        False,
    ]
    state_index = {state: i for i, state in enumerate(states)}
    count_matrix = np.zeros((len(states), len(states)))
    for (origin, target), count in counts.items():
        count_matrix[state_index[origin], state_index[target]] = count
    visits = np.linalg.inv(
        np.eye(len(states))
        - count_matrix / np.maximum(count_matrix.sum(axis=1, keepdims=True), 1)
    )
    expected = zip(
        states[:-2],
        (visits[0] / np.diag(visits)).tolist(),
        visits[:, -2].tolist(),
        strict=False,
    )

    rows = [
        (a, b if isinstance(b, str) else None, b is True, count)
        for (a, b), count in counts.items()
    ]
    transitions = spark.createDataFrame(
        rows, "origin string, target string, converts boolean, move_count long"
    )
    assert_same_rows(solve_markov_chain(transitions, **options), expected)


@pytest.mark.parametrize("block_states", [1024, 1])
def test_block_size_does_not_affect_probabilities(spark, block_states):
    paths = [
        ["a", "a", "b", "goal", True],
        ["b", "a", "", False],
        ["", "", False],
        *[["a", False], ["b", False]] * 40,
    ]
    assert_matches_matrix_inversion(spark, paths, block_states=block_states)


def test_solves_large_chain_with_long_loop(spark):
    rng = random.Random(1)
    names = [f"name {i}" for i in range(1_500)]
    paths = [
        [rng.choice(names[:20]), name, *rng.choices(names, k=2), rng.random() < 0.2]
        for name in names
    ]
    assert_matches_matrix_inversion(
        spark, [*paths, [*["ping", "pong"] * 1_000, names[0], True]]
    )


def test_conversion_odds(spark, awkward):
    paths_sql = (
        "SELECT list(name ORDER BY place) FROM actions GROUP BY user_id, session_id"
    )
    paths = [
        (
            names[: names.index(CONVERSION_EVENT) + 1]
            if CONVERSION_EVENT in names
            else [*names, None]
        )
        for (names,) in query(awkward.location, paths_sql)
    ]
    probs = compute_absorption_probabilities(paths, CONVERSION_EVENT)
    occurrences = Counter(name for path in paths for name in path if name is not None)
    expected = [(name, count, probs[name]) for name, count in occurrences.items()]
    assert_same_rows(journeys.event_conversion_odds(spark, awkward.location), expected)


def test_removal_effects(spark, awkward):
    paths_sql = """
        SELECT list(channel ORDER BY start_time, event_id), converted_at IS NOT NULL
        FROM sessions
        LEFT JOIN (SELECT user_id, min(time) AS converted_at FROM timed WHERE step = 4 GROUP BY ALL) USING (user_id)
        WHERE converted_at IS NULL OR start_time <= converted_at
        GROUP BY user_id, converted_at"""
    start = object()
    observed = query(awkward.location, paths_sql)
    paths = [[start, *channels, converted] for channels, converted in observed]
    base_prob = compute_absorption_probabilities(paths, True)[start]
    removal_probs = {
        channel: compute_absorption_probabilities(paths, True, channel)[start]
        for channel in {c for path in paths for c in path[1:-1]}
    }
    expected = [
        (channel, base_prob, prob, 1 - prob / base_prob)
        for channel, prob in removal_probs.items()
    ]
    assert_same_rows(
        marketing.channel_removal_effect(spark, awkward.location), expected
    )


def test_removal_effect_is_null_without_conversions(spark, export, awkward_rows):
    effects = marketing.channel_removal_effect(
        spark, export(pageviews=awkward_rows["pageviews"]).location
    )
    assert_same_rows(effects.drop("channel").distinct(), [(0.0, 0.0, None)])
