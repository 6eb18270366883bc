"""Tests for the no-show models against closed-form solutions and a NumPy reference implementation."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tests import brute_force
from tests.support import assert_same_rows, get_fixture_tables_dir, collect_sorted_rows
from wardlight.models import no_show
from wardlight.models.features import (
    CATEGORIES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    WEIGHT,
    FeatureEncoder,
    weighted_examples,
    fit_scales,
    model_rows,
    unit_weight_examples,
)
from wardlight.models.no_show import NoShowModel
from wardlight.models.wait_models import neighbourhood_wait_models
from wardlight.plans import catalog, inputs
from wardlight.plans.modelling import queries
from wardlight.plans.streams.queries import stream_no_show_scoring
from wardlight.session import run_concurrently

SCHEMA = pa.schema(
    {"row_ord": pa.int64()}
    | dict.fromkeys((*NUMERIC_FEATURES, LABEL), pa.float64())
    | dict.fromkeys(CATEGORIES, pa.string())
)

TRAINING_QUERIES = (
    "expected_attendance",
    "no_show_calibration",
    "no_show_cross_validation",
    "no_show_model_drift",
    "no_show_odds_ratios",
    "no_show_report",
    "no_show_roc_curve",
    "no_show_scores",
    "score_open_appointments",
    "stream_no_show_scoring",
)


def appointments(spark, *groups: tuple[dict, int, int]):
    """Create a DataFrame of clean appointments from (features, no-show count, attended count) groups."""
    rows = [
        features | {LABEL: label}
        for features, no_shows, shows in groups
        for label in [1] * no_shows + [0] * shows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [row | {"row_ord": i} for i, row in enumerate(rows)], SCHEMA
        )
    )


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("row_ord").sort_index()


def effects(model: NoShowModel) -> pd.DataFrame:
    return model.odds_ratios().toArrow().to_pandas().set_index("feature")


def filter_labelled_rows(clean_pdf: pd.DataFrame) -> pd.DataFrame:
    return clean_pdf[
        clean_pdf[LABEL].notna() & clean_pdf[list(FEATURES)].notna().any(axis=1)
    ]


def filter_by_min_support(
    pdf: pd.DataFrame, train_pdf: pd.DataFrame, least: int = 20
) -> pd.DataFrame:
    """Keep rows whose category levels all have ``least`` or more training rows per class."""
    for category in CATEGORIES:
        support = pd.crosstab(train_pdf[category].fillna("nan"), train_pdf[LABEL]).min(
            axis=1
        )
        pdf = pdf[pdf[category].fillna("nan").map(support) >= least]
    return pdf


@pytest.fixture(scope="module", params=["given", "odd"])
def data_dir(request, odd_data) -> str:
    return odd_data if request.param == "odd" else get_fixture_tables_dir("sf0.01")


@pytest.fixture(scope="module")
def clean(spark, data_dir) -> pd.DataFrame:
    return to_indexed_pandas(inputs.appointments(spark, data_dir))


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, DataFrame]:
    """Run the no-show training queries concurrently and return their results by name."""
    queries_by_name = catalog.named_queries()
    return run_concurrently(
        spark,
        {
            name: partial(queries_by_name[name], spark, data_dir)
            for name in TRAINING_QUERIES
        },
    )


@pytest.fixture(scope="module")
def holdout(results) -> pd.DataFrame:
    return to_indexed_pandas(results["no_show_scores"])


def test_odds_ratio_matches_closed_form_for_2x2_table(spark):
    actual = effects(
        NoShowModel.fit(
            appointments(spark, ({"gender": "F"}, 20, 80), ({"gender": "M"}, 50, 50))
        )
    )
    margin = 1.959964 * math.sqrt(1 / 20 + 1 / 80 + 1 / 50 + 1 / 50)
    expected = [math.log(4), 4, math.log(4) - margin, math.log(4) + margin, 1]
    assert actual.loc["gender_M"].tolist() == pytest.approx(expected, abs=1e-4)
    constant_features = actual.drop("gender_M").sort_values("position")
    assert constant_features.index.tolist() == sorted(NUMERIC_FEATURES)
    assert constant_features.drop(columns="position").isna().all(axis=None)


def test_confidence_intervals_match_closed_form_for_high_cardinality_category(spark):
    counts = {f"{i:04d}": (1 + i % 3, 1 + i % 5) for i in range(4200)} | {
        "0000": (10, 30)
    }
    actual = effects(
        NoShowModel.fit(
            appointments(
                spark, *(({"neighbourhood": key}, *n) for key, n in counts.items())
            )
        )
    )
    no_shows, shows = np.array(list(counts.values()))[1:].T
    estimates = np.log(3 * no_shows / shows)
    margins = 1.959964 * np.sqrt(1 / no_shows + 1 / shows + 1 / 10 + 1 / 30)
    bounds = actual.loc[
        [f"neighbourhood_{key}" for key in counts][1:], ["ci_low", "ci_high"]
    ]
    np.testing.assert_allclose(
        bounds.T, [estimates - margins, estimates + margins], atol=1e-4
    )


def test_large_sample_weights_preserve_estimate_and_narrow_confidence_interval(spark):
    examples = weighted_examples(
        appointments(spark, ({"gender": "F"}, 20, 80), ({"gender": "M"}, 50, 50))
    )
    actual = effects(
        NoShowModel.fit_examples(examples.withColumn(WEIGHT, col(WEIGHT) * 10**8))
    ).loc["gender_M"]
    assert actual.odds_ratio == pytest.approx(4)
    assert actual.ci_high - actual.coef_logit == pytest.approx(
        1.959964 * 0.320156e-4, rel=1e-3
    )


@pytest.mark.parametrize(
    "outlier",
    [{"age": 1e9}, {"waitingdays": -100_000}, {"waitingdays": 80_000, "age": -1e5}],
)
def test_fit_converges_with_extreme_outliers(spark, outlier):
    inliers = [
        ({"age": age, "waitingdays": days}, age + days, 60)
        for age in (5, 20, 40)
        for days in (0, 7, 30)
    ]
    df = appointments(spark, *inliers, (outlier, 1, 0))
    scored = to_indexed_pandas(NoShowModel.fit(df).score(df))
    min_loss = brute_force.log_loss(
        brute_force.predict_mle_probabilities(scored, scored), scored[LABEL]
    )
    assert brute_force.log_loss(scored.probability, scored[LABEL]) <= min_loss + 1e-4


def test_odds_ratios_and_confidence_intervals_match_numpy(results, clean):
    labelled = filter_labelled_rows(clean)
    train = filter_by_min_support(labelled, labelled, least=1)
    design = brute_force.build_design_matrix(train, labelled)
    estimates, std_errors = brute_force.fit_logistic_regression(
        design.loc[:, design.any()], train[LABEL]
    )

    actual = results["no_show_odds_ratios"].toPandas().sort_values("position")
    assert sorted(actual.feature) == sorted(design.columns.drop("intercept"))
    assert actual.position.tolist() == list(range(1, len(actual) + 1))
    assert actual.odds_ratio.fillna(0).is_monotonic_decreasing
    np.testing.assert_allclose(
        actual.coef_logit, estimates.reindex(actual.feature), atol=1e-5
    )
    np.testing.assert_allclose(
        actual.ci_high,
        (estimates + 1.959964 * std_errors).reindex(actual.feature),
        atol=1e-3,
    )


def test_single_class_level_is_excluded_from_fit_and_scored_as_that_class(spark):
    df = appointments(
        spark,
        ({"gender": "F"}, 20, 80),
        ({"gender": "M"}, 40, 40),
        ({"gender": "U"}, 3, 0),
    )
    model = NoShowModel.fit(df)
    actual = effects(model)
    assert actual.odds_ratio["gender_M"] == pytest.approx(4)
    assert math.isnan(actual.coef_logit["gender_U"])
    probabilities = dict(collect_sorted_rows(model.score(df), "gender", "probability"))
    assert probabilities == pytest.approx({"F": 0.2, "M": 0.5, "U": 1.0})


# Datasets with no unique finite MLE, as (features, no-show count, attended count) groups.
DEGENERATE_CASES = {
    "separated": [({"age": 1}, 0, 30), ({"age": 2}, 10, 10), ({"age": 3}, 30, 0)],
    "collinear": [
        ({"age": 1, "diabetes": 0}, 20, 80),
        ({"age": 2, "diabetes": 1}, 50, 50),
    ],
    "baseline with one outcome": [
        ({"gender": "F"}, 0, 90),
        ({"gender": "M"}, 10, 30),
        ({"gender": "U"}, 10, 10),
    ],
    "one class": [({"age": 1}, 0, 5), ({"age": 2}, 0, 5)],
}


@pytest.mark.parametrize("case", DEGENERATE_CASES)
def test_degenerate_fit_has_null_confidence_intervals_and_predicts_observed_rates(
    spark, case
):
    groups = DEGENERATE_CASES[case]
    df = appointments(spark, *groups)
    model = NoShowModel.fit(df)
    assert effects(model)[["ci_low", "ci_high"]].isna().all(axis=None)
    rates = [
        no_shows / (no_shows + shows)
        for _, no_shows, shows in groups
        for _ in range(no_shows + shows)
    ]
    np.testing.assert_allclose(
        to_indexed_pandas(model.score(df)).probability, rates, atol=1e-3
    )


def test_ridge_penalty_shrinks_coefficients_and_omits_confidence_intervals(spark):
    df = appointments(spark, ({"gender": "F"}, 20, 80), ({"gender": "M"}, 50, 50))
    actual = effects(NoShowModel.fit(df, ridge=0.1)).loc["gender_M"]
    assert 1 < actual.odds_ratio < 3.5
    assert math.isnan(actual.ci_low)


def test_fit_scales_handles_extreme_and_near_constant_values(spark):
    low = {"age": -1e308, "handcap": 1e15, "diabetes": 0.1, "waitingdays": 1}
    high = {"age": 1e308, "handcap": 1e15 + 2, "diabetes": 0.1}
    scales = fit_scales(
        unit_weight_examples(appointments(spark, (low, 1, 2), (high, 2, 1)))
    )
    assert scales["age"] == (0.0, 1e308)
    assert scales["handcap"] == (1e15 + 1, 1.0)
    assert scales["diabetes"] == (0.1, 1.0)
    assert scales["waitingdays"] == (1.0, 1.0)
    assert scales["alcoholism"] == (None, 1.0)


def test_feature_vector_has_scaled_numerics_then_one_hot_categories(spark):
    train_df = appointments(
        spark,
        ({"age": 10, "gender": "M", "neighbourhood": "A"}, 1, 0),
        ({"age": 30}, 0, 1),
    )
    df = train_df.unionByName(
        appointments(spark, ({"gender": "X"}, 1, 0)).withColumn("row_ord", lit(2))
    )
    encoded_df = (
        FeatureEncoder.fit(unit_weight_examples(train_df))
        .transform(df)
        .orderBy("row_ord")
    )
    assert [row.features.toArray().tolist() for row in encoded_df.collect()] == [
        [0, -1, 0, 0, 0, 0, 0, 0, 1, 0, 1, 0],
        [0, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0, 1],
        [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1],
    ]


def test_model_save_and_load_preserves_scores(spark, store, odd_data):
    df = inputs.appointments(spark, odd_data)
    model = NoShowModel.fit(df)
    model.save(store)
    assert_same_rows(NoShowModel.load(store).score(df), model.score(df))
    assert to_indexed_pandas(model.score(df)).probability.between(0, 1).all()


def test_training_loss_reaches_minimum_with_rare_levels(clean, holdout):
    train = clean.loc[holdout.index[holdout.split == "train"]]
    min_loss = brute_force.log_loss(
        brute_force.predict_mle_probabilities(train, train), train[LABEL]
    )
    assert brute_force.log_loss(
        holdout.probability[train.index], train[LABEL]
    ) == pytest.approx(min_loss, abs=1e-4)
    assert (holdout.predicted == (holdout.probability >= 0.5)).all()


def test_holdout_rows_do_not_leak_into_training(spark, data_dir, holdout):
    is_test_row = col("row_ord").isin(holdout.index[holdout.split == "test"].tolist())
    df = model_rows(inputs.appointments(spark, data_dir))
    _, scored_df = no_show.fit_with_holdout(
        df.withColumn("age", when(is_test_row, 500.0).otherwise(col("age")))
    )
    train = holdout[holdout.split == "train"]
    np.testing.assert_allclose(
        to_indexed_pandas(scored_df).probability[train.index],
        train.probability,
        atol=1e-4,
    )


def test_report_roc_curve_and_calibration_are_consistent_with_scores(results, holdout):
    query_names = ("no_show_report", "no_show_roc_curve", "no_show_calibration")
    report, curve, calibration = (results[name].toPandas() for name in query_names)
    test = holdout[holdout.split == "test"]

    for scope, pdf in (("test", test), ("all", holdout)):
        (tn, fp), (fn, tp) = pd.crosstab(pdf[LABEL], pdf.predicted).to_numpy()
        metrics = [
            (tn + tp) / len(pdf),
            tp / (tp + fp),
            tp / (tp + fn),
            brute_force.auc(pdf.probability, pdf[LABEL]),
        ]
        expected = [len(pdf), fn + tp, tn, fp, fn, tp, *metrics]
        assert report.set_index("scope").loc[scope].tolist() == pytest.approx(
            expected, abs=1e-4
        )

    curve = curve.sort_values("threshold", ascending=False)
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
        brute_force.auc(test.probability, test[LABEL]), abs=1e-4
    )

    bins = test.groupby(np.minimum(test.probability // 0.1, 9) + 1)
    expected = bins.agg(
        rows=(LABEL, "size"),
        predicted=("probability", "mean"),
        observed=(LABEL, "mean"),
    )
    np.testing.assert_allclose(
        calibration.sort_values("bin"), expected.reset_index(), atol=1e-4
    )


def test_cross_validation_matches_out_of_fold_mle_predictions(results, clean):
    actual = to_indexed_pandas(results["no_show_cross_validation"])
    labelled = filter_labelled_rows(clean)
    assert actual.index.equals(labelled.index)
    assert np.ptp(pd.crosstab(actual[LABEL], actual.fold).to_numpy(), axis=1).max() <= 1
    for fold in (1, 2, 3, 4):
        scored = actual[actual.fold == fold]
        train = labelled[actual.fold != fold]
        supported = filter_by_min_support(labelled[actual.fold == fold], train)
        expected = brute_force.predict_mle_probabilities(supported, train)
        np.testing.assert_allclose(
            scored.probability[supported.index], expected, atol=1e-4
        )
        np.testing.assert_allclose(
            scored.fold_auc, brute_force.auc(scored.probability, scored[LABEL])
        )


@pytest.mark.parametrize("data_dir", ["given"], indirect=True)
def test_out_of_fold_auc_beats_random_baseline(results):
    assert to_indexed_pandas(results["no_show_cross_validation"]).fold_auc.min() > 0.6


def test_open_appointment_scores_and_daily_totals_match_mle_predictions(results, clean):
    actual = to_indexed_pandas(results["score_open_appointments"])
    unlabelled = clean[clean[LABEL].isna()]
    assert actual.index.equals(unlabelled.index)
    supported = filter_by_min_support(unlabelled, filter_labelled_rows(clean))
    expected = brute_force.predict_mle_probabilities(
        supported, filter_labelled_rows(clean)
    )
    np.testing.assert_allclose(actual.probability[supported.index], expected, atol=1e-4)

    booked = unlabelled[unlabelled.no_show.isna()].join(actual.probability)
    daily_groups = booked.probability.groupby(
        [booked.neighbourhood.fillna("unknown"), booked.appointmentday.dt.date]
    )
    totals = {
        key: (len(p), p.sum(), (1 - p).sum(), math.sqrt((p * (1 - p)).sum()))
        for key, p in daily_groups
    }
    attendance = {
        row[:2]: row[2:] for row in collect_sorted_rows(results["expected_attendance"])
    }
    assert attendance == {
        key: pytest.approx(values, abs=1e-6) for key, values in totals.items()
    }


def test_model_drift_evaluates_each_month_with_models_trained_on_prior_years(
    results, clean
):
    actual = (
        results["no_show_model_drift"]
        .toPandas()
        .set_index(["model_year", "year_month"])
    )
    labelled = filter_labelled_rows(clean).dropna(subset="appointmentday")
    years = labelled.appointmentday.dt.year
    months = labelled.appointmentday.dt.strftime("%Y%m")
    expected_keys = []
    for year in years.unique():
        train = labelled[years < year]
        if train[LABEL].nunique() < 2:
            continue
        test = labelled.assign(
            chance=brute_force.predict_mle_probabilities(labelled, train)
        )[years >= year]
        for month, group in test.groupby(months):
            expected_keys.append((year, month))
            metrics = actual.loc[year, month].tolist()
            assert metrics[:3] == pytest.approx(
                [len(train), len(group), group[LABEL].mean()]
            )
            if len(train) >= 5000:
                error = (group.chance - group[LABEL]).groupby(
                    group.chance // 0.1
                ).sum().abs().sum() / len(group)
                expected = [
                    group.chance.mean(),
                    error,
                    brute_force.auc(group.chance, group[LABEL]),
                ]
                assert metrics[3:] == pytest.approx(expected, abs=0.002)
    assert sorted(actual.index) == sorted(expected_keys)


def test_streaming_scores_match_mle_predictions(spark, data_dir, results, clean):
    records = to_indexed_pandas(inputs.typed_layer(spark, data_dir)["appointments"])
    actual = to_indexed_pandas(results["stream_no_show_scoring"])
    assert actual.index.equals(records.index)
    supported = filter_by_min_support(records, filter_labelled_rows(clean))
    expected = brute_force.predict_mle_probabilities(
        supported, filter_labelled_rows(clean)
    )
    np.testing.assert_allclose(actual.probability[supported.index], expected, atol=1e-4)


def test_wait_models_match_numpy_per_neighbourhood(spark, data_dir, clean):
    actual = (
        queries.neighbourhood_wait_models(spark, data_dir)
        .toPandas()
        .set_index("neighbourhood")
    )
    train = clean.dropna(subset=[LABEL, "waitingdays"])
    by_neighbourhood = train.groupby(train.neighbourhood.fillna("unknown"))
    assert len(actual) == len(by_neighbourhood)
    for neighbourhood, group in by_neighbourhood:
        no_show_waits, attended_waits = (
            group.waitingdays[group[LABEL] == label] for label in (1, 0)
        )
        odds = [math.nan, math.nan]
        if (
            no_show_waits.max() > attended_waits.min()
            and attended_waits.max() > no_show_waits.min()
        ):
            odds = np.exp(
                brute_force.fit_logistic_regression(
                    group.assign(one=1.0)[["one", "waitingdays"]], group[LABEL]
                )[0]
            )
        np.testing.assert_allclose(
            actual.loc[neighbourhood],
            [len(group), len(no_show_waits), *odds],
            rtol=1e-7,
        )


def test_wait_models_require_wait_times_to_overlap_between_classes(spark):
    waits = {
        "touching": [(0, 0, 5), (3, 2, 2), (9, 4, 0)],
        "same day": [(2, 3, 3)],
        "fits": [(0, 1, 4), (2, 1, 1)],
    }
    groups = [
        ({"neighbourhood": name, "waitingdays": days}, *n)
        for name, rows in waits.items()
        for days, *n in rows
    ]
    assert collect_sorted_rows(
        neighbourhood_wait_models(appointments(spark, *groups))
    ) == [
        ("fits", 7, 2, pytest.approx(0.25), pytest.approx(2)),
        ("same day", 6, 3, None, None),
        ("touching", 13, 6, None, None),
    ]


def test_empty_input_returns_only_fixed_rows(spark, empty_data):
    expected = {
        queries.sample_appointments: 0,
        queries.no_show_cross_validation: 0,
        queries.expected_attendance: 0,
        queries.neighbourhood_wait_models: 0,
        stream_no_show_scoring: 0,
        queries.no_show_odds_ratios: len(NUMERIC_FEATURES),
        queries.no_show_report: 2,
    }
    results = run_concurrently(
        spark, {query: partial(query, spark, empty_data) for query in expected}
    )
    assert {
        query: len(result.collect()) for query, result in results.items()
    } == expected
