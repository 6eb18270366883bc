"""Queries on patient care utilisation over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import journeys
from wardlight.plans import inputs


def patient_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each patient's outpatient and inpatient utilisation, with first and last contact."""
    return journeys.patient_utilisation(**inputs.clean_layer(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patient counts per month, per year and overall, by care type."""
    return journeys.approximate_distinct_patients(**inputs.clean_layer(spark, data_dir))


def patient_no_show_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's attendance history as of each appointment's booking time."""
    return journeys.no_show_history(inputs.appointments(spark, data_dir))


def readmissions_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each discharged patient's next admission and flag 30-day readmissions."""
    return journeys.readmissions(inputs.admissions(spark, data_dir))


def discharge_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments and no-shows in the 30 days after each discharge."""
    return journeys.discharge_follow_up(**inputs.clean_layer(spark, data_dir))


def stay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping stays into episodes to avoid double-counting bed days."""
    return journeys.stay_episodes(inputs.admissions(spark, data_dir))
