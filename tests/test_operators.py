"""Tests that compare the generic operators with naive reference implementations."""

import math
import random
from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickloom.functions.time import DAY, HOUR, MICROSECOND, MINUTE, interval
from clickloom.operators import checks
from clickloom.operators.graphs import connected_components, follow_pointers
from clickloom.operators.nearby import aggregate_in_time_range
from clickloom.operators.ordered import (
    MergeableAggregate,
    Ordering,
    compute_peak_concurrency,
    with_running_aggregates,
    with_lags,
)
from clickloom.operators.quantiles import compute_exact_percentiles
from clickloom.operators.relational import (
    deduplicate_by_key,
    join_lookup,
    filter_new_or_changed,
)
from clickloom.operators.sequences import mine_frequent_patterns
from tests.comparing import assert_same_rows


def in_time():
    return Ordering.in_time(["key"], "time", "id")


def unsliced_window():
    return Window.partitionBy("key").orderBy("time", "id")


def generate_skewed_rows(seed, count):
    """Generate rows with hot, rare and null keys, and many timestamps that are tied or near a slice boundary."""
    rng = random.Random(seed)
    times = [
        datetime(2024, 3, 10) + 5 * MINUTE * n + MICROSECOND * offset
        for n in range(60)
        for offset in (-1, 0, 0, 1)
    ]
    keys = ["hot"] * 8 + ["rare", None]
    return [
        (row_id, rng.choice(keys), rng.choice(times), rng.randrange(-9, 9))
        for row_id in range(count)
    ]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(
        rows, "id long, key string, time timestamp_ntz, value long"
    )


@pytest.mark.parametrize("reverse", [False, True])
def test_running_aggregates_match_unsliced_window(frame, reverse):
    df = frame(generate_skewed_rows(1, 200))
    window = unsliced_window().rowsBetween(
        *((0, Window.unboundedFollowing) if reverse else (Window.unboundedPreceding, 0))
    )
    aggs = {
        "total": MergeableAggregate(F.sum, "value"),
        "lowest": MergeableAggregate(F.min, F.expr("IF(value > 5, id, NULL)")),
    }
    expected = df.withColumns(
        {name: agg.combine(agg.value).over(window) for name, agg in aggs.items()}
    )
    assert_same_rows(
        with_running_aggregates(df, in_time(), aggs, reverse=reverse), expected
    )


@pytest.mark.parametrize("offsets", [[1], [-1], [1, 2], [3, -2]])
def test_lags_match_unsliced_window(frame, offsets):
    df = frame(generate_skewed_rows(2, 200)).withColumn(
        "value", F.expr("nullif(value, 0)")
    )
    expected = df.select(
        "*", *(F.lag("value", offset).over(unsliced_window()) for offset in offsets)
    )
    assert_same_rows(
        with_lags(
            df, in_time(), {f"lag {offset}": ("value", offset) for offset in offsets}
        ),
        expected,
    )


def test_peak_concurrency_matches_max_overlapping_intervals(frame):
    rows = generate_skewed_rows(3, 120)
    duration = 20 * MINUTE
    peaks = Counter()
    for _, key, timestamp, _ in rows:
        concurrency = sum(
            key == other_key and start <= timestamp < start + duration
            for _, other_key, start, _ in rows
        )
        peaks[key] = max(peaks[key], concurrency)
    actual = compute_peak_concurrency(
        frame(rows), ["key"], F.col("time"), F.col("time") + interval(duration), "peak"
    )
    assert_same_rows(actual, peaks.items())


@pytest.mark.parametrize("look_ahead", [False, True])
def test_time_range_aggregates_match_naive_range_join(frame, look_ahead):
    rows = generate_skewed_rows(4, 60)
    facts = generate_skewed_rows(5, 90)
    half_life = 25 * MINUTE
    expected = []
    for row_id, key, time, _ in rows:
        deltas = [
            ((ts - time if look_ahead else time - ts), value)
            for _, fact_key, ts, value in facts
            if fact_key == key
        ]
        in_range = [
            (delta, value) for delta, value in deltas if 0 * HOUR <= delta <= HOUR
        ]
        weight = sum(0.5 ** (delta / half_life) for delta, _ in in_range)
        expected.append(
            (row_id, max(value for _, value in in_range), weight)
            if in_range
            else (row_id, None, None)
        )

    aggs = {
        "highest": MergeableAggregate(F.max, "value"),
        "weight": MergeableAggregate(F.sum, F.lit(1)),
    }
    left_df = frame(rows).drop("value")
    actual = aggregate_in_time_range(
        left_df,
        frame(facts),
        ["key"],
        "time",
        HOUR,
        aggs,
        look_ahead,
        {"weight": half_life},
    )
    assert_same_rows(actual.select("id", *aggs), expected)


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(6)
    groups = {
        "wide": [rng.randrange(-(2**40), 2**40) for _ in range(200)],
        "tied": [rng.choice([-1, 0, 2**22 - 1, 2**22]) for _ in range(101)],
        None: [7],
    }
    percentiles = {"lowest": 1, "median": 50, "high": 99, "highest": 100}
    rows = [
        (key, *indexed_value)
        for key, values in groups.items()
        for indexed_value in enumerate(values)
    ]
    duplicated_df = spark.createDataFrame(
        rows + rows[::3], "key string, id long, value long"
    )
    expected = [
        (
            key,
            sum(values),
            *(
                sorted(values)[math.ceil(Fraction(len(values) * p, 100)) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    actual = compute_exact_percentiles(
        duplicated_df,
        ["key"],
        "value",
        percentiles,
        {"total": MergeableAggregate(F.sum, "value")},
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("thin_above_rows", [1_000, 3])
def test_frequent_patterns_match_brute_force_subsequence_counts(spark, thin_above_rows):
    rng = random.Random(7)
    sequences = [
        rng.choices("aaabbcde", k=rng.choice([1, 2, 3, 6, 22])) for _ in range(40)
    ] + [["rare"] * 5]
    counts = Counter(
        pattern
        for items in sequences
        for size in (2, 3, 4)
        for pattern in set(combinations(items, size))
    )
    expected = [
        (list(pattern), count, count / 41)
        for pattern, count in counts.items()
        if count >= 4
    ]

    rows = [
        (key, position, item)
        for key, items in enumerate(sequences)
        for position, item in enumerate(items)
    ]
    duplicated_df = spark.createDataFrame(
        rows + rows[::3], "key long, place long, item string"
    )
    actual = mine_frequent_patterns(
        duplicated_df, ["key"], ["place"], "item", Fraction(4, 41), thin_above_rows
    )
    assert_same_rows(actual, expected)


def test_follow_pointers_handles_long_chains_and_cycles(spark):
    ids = random.Random(8).sample(range(-500, 500), 260)
    chain = ids[:70]
    cyclic_chain = ids[70:140]
    random_nodes = ids[140:]
    pointers = dict(zip(chain, chain[1:], strict=False)) | dict(
        zip(cyclic_chain, [*cyclic_chain[1:], cyclic_chain[33]], strict=True)
    )
    pointers |= dict(
        zip(
            random_nodes,
            random.Random(9).choices(ids, k=len(random_nodes)),
            strict=True,
        )
    ) | {600: 601, 601: 600}

    def resolve_root(node):
        path = [node]
        while path[-1] in pointers:
            if (target := pointers[path[-1]]) in path:
                return node, min(path[path.index(target) :]), None, True
            path.append(target)
        return node, path[-1], len(path) - 1, False

    actual = follow_pointers(
        spark.createDataFrame(pointers.items(), "node long, target long")
    )
    assert_same_rows(actual, map(resolve_root, pointers))


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(10)
    ids = rng.sample(range(-500, 500), 300)
    edges = [
        *zip(ids[:60], ids[1:61], strict=True),
        *((ids[61], leaf) for leaf in ids[62:120]),
    ]
    edges += [(rng.choice(ids[120:]), rng.choice(ids[120:])) for _ in range(110)] + [
        (900, 900)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)

    actual = connected_components(
        spark.createDataFrame([*edges, (None, ids[0])], "one long, other long")
    )
    assert_same_rows(
        actual,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_deduplication_and_lookup_join_are_null_safe(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (0,)], "key long")
    lookup_df = spark.createDataFrame(
        [(None, "nobody"), (1, "one")], "key long, name string"
    )
    joined_df = join_lookup(deduplicate_by_key(df, "key"), lookup_df, ["key"], "left")
    assert_same_rows(joined_df, [(1, "one"), (None, "nobody"), (0, None)])


def test_semi_and_anti_joins_are_complementary_and_null_safe(spark):
    df = spark.range(-500, 500).selectExpr("id", "nullif(id % 300, 0) AS key")
    in_lookup = "key % 7 = 0 OR key IS NULL"
    keys_df = df.where(in_lookup).select("key").distinct()
    assert_same_rows(
        join_lookup(df, keys_df, ["key"], "left_semi"), df.where(in_lookup)
    )
    assert_same_rows(
        join_lookup(df, keys_df, ["key"], "left_anti"), df.where(f"NOT ({in_lookup})")
    )


def test_filter_new_or_changed_drops_unchanged_rows(spark):
    existing_df = spark.createDataFrame(
        [(None, 1), (None, 2), ("a", 3), ("a", 4), ("a", 9)], "name string, id long"
    )
    incoming_df = spark.createDataFrame(
        [(None, 1), ("a", 2), (None, 3), ("a", 4), (None, 5)], existing_df.schema
    )
    assert_same_rows(
        filter_new_or_changed(incoming_df, existing_df, "id"),
        [("a", 2), (None, 3), (None, 5)],
    )


def test_column_tests_count_null_rows_and_duplicate_values(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,), (2,)], "id long")
    report = checks.run_column_tests(df, "id", unique=True)
    assert_same_rows(
        report, [("id", "not_null", 6, 2, False), ("id", "unique", 6, 1, False)]
    )
    with pytest.raises(checks.DataQualityError, match="not_null"):
        checks.require_tests_passed(report)


@pytest.mark.parametrize(
    ("age", "expected"),
    [
        (DAY, (86_400, "pass")),
        (DAY + MICROSECOND, (86_400, "warn")),
        (-MICROSECOND, (-1, "pass")),
        (None, (None, "warn")),
    ],
)
def test_freshness_check_uses_exact_age(frame, age, expected):
    now = datetime(2024, 3, 10, 12)
    report = checks.check_freshness(
        frame([(1, "a", now - age if age else None, 0)]), "time", now, DAY
    )
    assert_same_rows(report.drop("newest_time"), [expected])
