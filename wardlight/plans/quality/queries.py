"""Data quality audits for missing, duplicate, unparseable and implausible data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import quality, validation
from wardlight.exports import APPOINTMENTS, ROW_ORDER
from wardlight.jobs import ingest, reports
from wardlight.jobs.validate import validate
from wardlight.plans import inputs


def _layers(spark: SparkSession, data_dir: str) -> tuple[quality.Layer, quality.Layer]:
    return inputs.raw_layer(spark, data_dir), inputs.clean_layer(spark, data_dir)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the quality tables and return row counts, duplicates and missingness before and after cleaning."""
    return reports.quality_report(
        inputs.output_store(spark), *_layers(spark, data_dir)
    )["quality_report"]


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each export before and after cleaning, without saving anything."""
    return ingest.cleaning_counts(*_layers(spark, data_dir))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the raw and clean tables of both exports."""
    return quality.missing_by_column(quality.stage_profiles(*_layers(spark, data_dir)))


def missing_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the percentage of null values in each export before and after cleaning."""
    return quality.missing_before_after(
        quality.stage_profiles(*_layers(spark, data_dir))
    )


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight columns with the most nulls in each clean table."""
    return quality.top_missing_columns(
        quality.null_profiles(inputs.clean_layer(spark, data_dir))
    )


def field_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target warehouse table and completeness of each source field."""
    return quality.field_mapping_coverage(
        quality.null_profiles(inputs.clean_layer(spark, data_dir))
    )


def duplicate_appointment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate appointment keys and flag those with conflicting values."""
    return quality.duplicate_appointment_keys(
        inputs.raw(spark, data_dir, "appointments")
    )


def duplicate_admission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate admission rows, including those that match only after type casting."""
    return quality.duplicate_admission_rows(inputs.raw(spark, data_dir, "admissions"))


def unreadable_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamps, dates and numbers that parse to null, with each column's most frequent invalid value."""
    return quality.count_parse_failures(inputs.raw_layer(spark, data_dir))


def validate_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine appointments that reports would drop or misclassify, and return one row per rule violation."""
    clean_df = inputs.appointments(spark, data_dir)
    quarantined_df = validate(
        inputs.output_store(spark),
        "appointments",
        clean_df,
        validation.appointment_rules(),
    )
    return quarantined_df.selectExpr(
        ROW_ORDER, "explode(broken_rules) AS rule", *APPOINTMENTS.ids
    )


def validate_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine admissions that would distort the census or summaries, and return one row per rule violation."""
    clean_df = inputs.admissions(spark, data_dir)
    quarantined_df = validate(
        inputs.output_store(spark), "admissions", clean_df, validation.admission_rules()
    )
    return quarantined_df.selectExpr(
        ROW_ORDER, "explode(broken_rules) AS rule", "mrd_no"
    )


def repair_swapped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find admissions with month-first dates and return them with the corrected dates."""
    return validation.find_swapped_date_repairs(
        inputs.raw(spark, data_dir, "admissions")
    )
