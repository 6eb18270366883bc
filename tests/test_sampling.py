"""Tests that samples, splits and folds are exactly sized, uniformly distributed and independent of partitioning."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.support import assert_same_rows, get_fixture_tables_dir, collect_sorted_rows
from wardlight.models.features import model_rows
from wardlight.operators import sampling
from wardlight.plans import inputs
from wardlight.plans.modelling import queries


def create_labelled_df(spark, negatives: int, positives: int):
    return spark.range(negatives + positives).selectExpr(
        "id", f"double(id >= {negatives}) AS label"
    )


def test_samples_are_drawn_uniformly_from_clean_rows_without_replacement(spark):
    columns = ("row_ord", "patientid", "appointmentid", "waitingdays")
    clean_rows = collect_sorted_rows(
        inputs.appointments(spark, get_fixture_tables_dir("sf0.01")), *columns
    )
    decile_by_row = {row: 10 * i // len(clean_rows) for i, row in enumerate(clean_rows)}
    sampled_rows = collect_sorted_rows(
        queries.sample_appointments(spark, get_fixture_tables_dir("sf0.01"))
    )
    for size in queries.SAMPLE_SIZES:
        sample = [row[1:] for row in sampled_rows if row[0] == size]
        assert len(sample) == len(set(sample)) == min(size, len(clean_rows))
        np.testing.assert_allclose(
            np.bincount([decile_by_row[row] for row in sample]) / len(sample),
            0.1,
            atol=0.025,
        )


def test_sample_sizes_are_exact_with_many_rows_per_bucket(spark):
    sizes = [0, 1, 777_777, 2_999_999]
    sample_counts = (
        sampling.exact_samples(spark.range(3_000_000), "id", sizes)
        .groupBy("sample_size")
        .count()
    )
    assert collect_sorted_rows(sample_counts) == [(size, size) for size in sizes[1:]]


@pytest.mark.parametrize(
    ("classes", "held_out"),
    [((800, 201), (201, 50)), ((2, 2), (1, 0)), ((1, 2), (0, 1)), ((0, 5), (0, 2))],
)
def test_stratified_split_allocates_by_largest_remainder_with_ties_to_class_zero(
    spark, classes, held_out
):
    counts = Counter(
        collect_sorted_rows(
            sampling.stratified_split(
                create_labelled_df(spark, *classes), "id", "label"
            ),
            "split",
            "label",
        )
    )
    assert (counts["test", 0], counts["test", 1]) == held_out
    assert counts.total() == sum(classes)


def test_stratified_split_preserves_model_rows_and_holds_out_a_quarter(spark, odd_data):
    split = queries.stratified_split(spark, odd_data)
    assert_same_rows(
        split.drop("split"),
        model_rows(inputs.appointments(spark, odd_data)).select(*split.columns[:2]),
    )
    assert split.where("split = 'test'").count() == math.ceil(split.count() / 4)


def test_fold_assignment_depends_on_seed_but_not_partitioning(spark):
    df = create_labelled_df(spark, 5003, 1002)
    folds = collect_sorted_rows(sampling.stratified_folds(df, "id", "label", 4))
    assert folds == collect_sorted_rows(
        sampling.stratified_folds(df.repartition(5), "id", "label", 4)
    )
    assert folds != collect_sorted_rows(
        sampling.stratified_folds(df, "id", "label", 4, seed=1)
    )
    assert sorted(Counter(row[1:] for row in folds).values()) == [
        250,
        250,
        251,
        251,
        1250,
        1251,
        1251,
        1251,
    ]


def test_exact_samples_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="not unique"):
        sampling.exact_samples(spark.range(10).selectExpr("1 AS id"), "id", [5])
