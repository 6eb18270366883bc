"""Summaries and distributions of length of stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import stays
from wardlight.plans import inputs


def los_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quartiles of length of stay by age band."""
    return stays.los_by_age_band(inputs.admissions(spark, data_dir))


def los_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quartiles of length of stay by admission type."""
    return stays.los_by_admission_type(inputs.admissions(spark, data_dir))


def los_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quartiles of length of stay by outcome."""
    return stays.los_by_outcome(inputs.admissions(spark, data_dir))


def los_capped_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise length of stay capped at the overall 95th percentile, by admission type and by outcome."""
    return stays.capped_summary(
        stays.capped_los_counts(inputs.admissions(spark, data_dir))
    )


def los_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of capped length of stay, by admission type and by outcome."""
    return stays.capped_density(
        stays.capped_los_counts(inputs.admissions(spark, data_dir))
    )


def approx_los_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and 95th percentile of length of stay, per ward and overall."""
    return stays.approximate_los_quantiles(inputs.admissions(spark, data_dir))


def icu_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ICU stays, ICU days and the ICU share of all bed days, per ward and month."""
    return stays.icu_utilisation(inputs.admissions(spark, data_dir))
