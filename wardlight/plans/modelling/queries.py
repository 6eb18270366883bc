"""Queries for sampling, feature engineering, and no-show model training, evaluation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlight.analytics import attendance
from wardlight.exports import APPOINTMENTS, ROW_ORDER
from wardlight.jobs import reports
from wardlight.models import drift, features, no_show, wait_models
from wardlight.models.features import (
    CATEGORIES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    FeatureEncoder,
    model_rows,
)
from wardlight.models.no_show import NoShowModel
from wardlight.operators import classification, sampling
from wardlight.plans import inputs
from wardlight.sources.scratch import materialize

SAMPLE_SIZES = (5_000, 20_000, 50_000, 100_000)


def _feature_table(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialize the features and label of every clean appointment for reuse across fit and transform."""
    return materialize(
        inputs.appointments(spark, data_dir).select(
            ROW_ORDER, *extra_columns, *FEATURES, LABEL
        )
    )


def _model_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return materialize(
        model_rows(inputs.appointments(spark, data_dir)).select(
            ROW_ORDER, *columns, LABEL
        )
    )


def sample_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible random samples of exactly 5,000, 20,000, 50,000 and 100,000 clean appointments."""
    df = materialize(
        inputs.appointments(spark, data_dir).select(
            ROW_ORDER, *APPOINTMENTS.ids, "waitingdays"
        )
    )
    return sampling.exact_samples(df, ROW_ORDER, SAMPLE_SIZES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the modelling dataset 75/25 into training and test sets, stratified by the no-show label."""
    return sampling.stratified_split(_model_rows(spark, data_dir), ROW_ORDER, LABEL)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise every appointment's numeric features using statistics fitted on the labelled rows."""
    features_df = _feature_table(spark, data_dir)
    scales = features.fit_scales(features.unit_weight_examples(model_rows(features_df)))
    return features.standardise(features_df, scales).select(
        ROW_ORDER, *NUMERIC_FEATURES
    )


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every appointment's feature vector and return the indices of its two one-hot features."""
    features_df = _feature_table(spark, data_dir)
    encoder = FeatureEncoder.fit(features.unit_weight_examples(model_rows(features_df)))
    one_hot_columns = [
        f"{category}_{suffix}"
        for category in CATEGORIES
        for suffix in ("index", "feature")
    ]
    vectors_df = encoder.transform(features_df).select(
        ROW_ORDER, *one_hot_columns, "features"
    )
    saved_df = inputs.output_store(spark).save("feature_vectors", vectors_df)
    return saved_df.select(
        ROW_ORDER, *one_hot_columns, lit(encoder.width).cast("long").alias("width")
    )


def no_show_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training set and return probabilities and predicted classes for the full modelling dataset."""
    _, scores = no_show.fit_with_holdout(_model_rows(spark, data_dir, *FEATURES))
    return scores


def no_show_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the full modelling dataset and return each feature's coefficient, odds ratio and 95% interval."""
    return NoShowModel.fit(inputs.appointments(spark, data_dir)).odds_ratios()


def no_show_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's exact ROC curve on the test set."""
    return classification.roc_curve(
        no_show_scores(spark, data_dir).where("split = 'test'"), "probability", LABEL
    )


def no_show_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed no-show rates on the test set in ten equal-width probability bins."""
    return classification.calibration(
        no_show_scores(spark, data_dir).where("split = 'test'"), "probability", LABEL
    )


def _scored_open_appointments(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    store = inputs.output_store(spark)
    features_df = _feature_table(spark, data_dir, *extra_columns)
    NoShowModel.fit(features_df).save(store)
    return NoShowModel.load(store).score(features_df.where(col(LABEL).isNull()))


def score_open_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then reload it to score unlabelled appointments."""
    scored_df = _scored_open_appointments(spark, data_dir, *APPOINTMENTS.ids)
    return scored_df.select(ROW_ORDER, *APPOINTMENTS.ids, "probability", "predicted")


def expected_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate attendance at open appointments per department and day."""
    scored_df = _scored_open_appointments(spark, data_dir, "appointmentday", "no_show")
    # Outcomes such as "cancelled" also produce a null label, but those appointments are not open.
    return attendance.expected_attendance(scored_df.where("no_show IS NULL"))


def no_show_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities for the modelling dataset from stratified 4-fold cross-validation."""
    return no_show.cross_validate(_model_rows(spark, data_dir, *FEATURES))


def no_show_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the no-show tables and return the model's metrics on the test set and on all rows."""
    return reports.no_show_report(
        inputs.output_store(spark), _feature_table(spark, data_dir)
    )["no_show_report"]


def neighbourhood_wait_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each additional waiting day on no-show odds, per neighbourhood."""
    return wait_models.neighbourhood_wait_models(inputs.appointments(spark, data_dir))


def no_show_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly AUC and calibration to guide retraining, fitting each year's model on prior years only."""
    return drift.monthly_drift(inputs.appointments(spark, data_dir))
