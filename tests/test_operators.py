"""Tests for the generic operators against brute-force results, on skewed data (one key has a third of the rows)."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from wardlight.operators import classification, distributions, ordering, timelines
from wardlight.operators.joins import fits_broadcast, join_dimension
from wardlight.operators.skew import SALT, Salting


def generate_skewed_keys(rng: random.Random, count: int) -> list[str]:
    return [
        "hot" if rng.random() < 1 / 3 else str(rng.randrange(count // 8))
        for _ in range(count)
    ]


def generate_random_dates(rng: random.Random, count: int) -> list[date]:
    return [date(2023, 1, 1) + timedelta(days=rng.randrange(365)) for _ in range(count)]


@pytest.mark.parametrize("hot_key", ["'walk-in'", "NULL"])
def test_salting_splits_hot_key_into_small_buckets(spark, hot_key):
    df = spark.range(300_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, string(id % 5000)) AS key"
    )
    bucket_counts = Salting.measure(df, "key").scatter(df).groupBy("key", SALT).count()
    assert bucket_counts.agg(F.max("count")).first()[0] < 300_000 / 40


@pytest.mark.parametrize("small", [True, False])
def test_join_dimension_matches_left_join(spark, small):
    fact_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )
    dim_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(
        join_dimension(fact_df, dim_df, "key", small=small),
        fact_df.join(dim_df, "key", "left"),
    )


def test_table_with_few_rows_but_large_strings_is_not_broadcast(spark):
    assert fits_broadcast(spark.range(1000).selectExpr("repeat('x', 100) AS name"))
    assert not fits_broadcast(
        spark.range(1000).selectExpr("repeat('x', 100000) AS name")
    )


@pytest.mark.parametrize(
    ("direction", "within_days"), [("before", None), ("after", None), ("after", 30)]
)
def test_nearby_events_match_brute_force(spark, direction, within_days):
    rng = random.Random(5)
    anchors = {
        "id": range(1500),
        "key": generate_skewed_keys(rng, 1500),
        "day": generate_random_dates(rng, 1500),
    }
    events = {
        "key": generate_skewed_keys(rng, 9000),
        "day": generate_random_dates(rng, 9000),
        "amount": range(9000),
    }
    assert (
        create_df(spark, **events)
        .where(Salting.measure(create_df(spark, **events), "key").is_hot)
        .count()
        > 0
    )

    sign = 1 if direction == "after" else -1
    by_key = {}
    expected = []
    for key, day, amount in zip(*events.values()):
        by_key.setdefault(key, []).append((day, amount))
    for row_id, key, day in zip(*anchors.values()):
        nearby = [
            event
            for event in by_key.get(key, ())
            if 0 < sign * (event[0] - day).days <= (within_days or 365)
        ]
        nearest_dates = sorted(
            (event[0] for event in nearby), reverse=direction == "before"
        ) + [None, None]
        expected.append(
            (row_id, key, day, sum(amount for _, amount in nearby), *nearest_dates[:2])
        )

    dfs = create_df(spark, **anchors), create_df(spark, **events)
    assert (
        collect_sorted_rows(
            timelines.with_nearby_events(
                *dfs, "key", ["amount"], direction, within_days
            )
        )
        == expected
    )


def test_merges_overlapping_but_not_adjacent_intervals(spark):
    intervals = [(1, 10), (2, 3), (10, 12), (13, 13), (13, 14)]
    starts, ends = (
        [date(2023, 1, day) for day in endpoints] for endpoints in zip(*intervals)
    )
    merged = timelines.merge_intervals(
        create_df(spark, key=["a"] * 5, start=starts, end=ends), "key", "start", "end"
    )
    assert [
        (start.day, end.day, count)
        for _, start, end, count in collect_sorted_rows(merged)
    ] == [(1, 12, 3), (13, 14, 2)]


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_and_lag_values_are_correct_across_partitions(spark):
    rng = random.Random(6)
    keys = generate_skewed_keys(rng, 2000)
    steps = rng.sample(range(10**6), 2000)
    df = create_df(spark, key=keys, step=steps)
    sorted_rows = sorted(zip(keys, steps))

    numbered_df = ordering.with_position(df, ["key", "step"], start=10)
    assert collect_sorted_rows(numbered_df) == [
        (*row, position) for position, row in enumerate(sorted_rows, 10)
    ]

    row_pairs = pairwise([(None, None), *sorted_rows])
    expected = [
        (key, step, prev_step if key == prev_key else None)
        for (prev_key, prev_step), (key, step) in row_pairs
    ]
    assert (
        collect_sorted_rows(ordering.with_previous(df, ["key"], ["step"], ["step"]))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_quantiles_match_numpy_for_continuous_and_tied_values(spark):
    rng = np.random.default_rng(7)
    groups = {
        "wide": rng.standard_cauchy(3000),
        "tied": rng.integers(-2, 3, 500) * 1.0,
        "one": [4.0],
        None: [1.0, 2.0],
    }
    df = create_df(
        spark,
        key=[key for key, values in groups.items() for _ in values],
        x=np.hstack([*groups.values()]),
    )
    quantiles = {"p0": 0, "p25": 0.25, "p95": 0.95, "p100": 1}
    actual = distributions.describe(
        distributions.value_counts(df, ["key"], "x"), ["key"], "x", quantiles
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(actual)} == {
        key: pytest.approx(
            (
                len(x),
                min(x),
                max(x),
                np.mean(x),
                *np.quantile(x, list(quantiles.values())),
            )
        )
        for key, x in groups.items()
    }


def test_histogram_puts_constant_values_in_last_bin(spark):
    bins = distributions.day_histogram(
        create_df(spark, days=[3, 3, None]), "days", {"n": lit(True)}, bins=3
    )
    assert collect_sorted_rows(bins) == [(1, 3, 3, 0), (2, 3, 3, 0), (3, 3, 3, 2)]


@pytest.fixture(scope="module")
def scored():
    """Return (scores, labels) by key. All ``narrow`` scores fall in a single histogram bin."""
    rng = np.random.default_rng(8)
    labels = rng.integers(0, 2, 900)
    signal = rng.normal(size=900) + labels
    return {
        "wide": (signal * 1e6, labels),
        "tied": (np.rint(signal), labels),
        "narrow": (5000 + signal / 1000, labels),
        "one class": (signal, labels * 0),
    }


@pytest.mark.parametrize("tolerance", [None, 0.004])
def test_exact_and_approximate_auc_match_brute_force(spark, scored, tolerance):
    scores, labels = (np.hstack(arrays) for arrays in zip(*scored.values()))
    args = (
        create_df(spark, key=np.repeat(list(scored), 900), score=scores, label=labels),
        "score",
        "label",
        ["key"],
    )
    auc_df = (
        classification.approximate_auc(*args, tolerance)
        if tolerance
        else classification.roc_auc(*args)
    )
    expected = {key: brute_force.auc(*pair) for key, pair in scored.items()}
    assert dict(collect_sorted_rows(auc_df, "key", "auc")) == pytest.approx(
        expected, abs=tolerance or 1e-12
    )


def test_threshold_metrics_are_zero_when_denominator_is_zero(spark):
    confusion = classification.confusion_counts(
        create_df(spark, predicted=[0, 0], label=[0, 0]), "predicted", "label"
    )
    assert collect_sorted_rows(classification.with_threshold_metrics(confusion)) == [
        (2, 0, 0, 0, 1, 0, 0)
    ]
