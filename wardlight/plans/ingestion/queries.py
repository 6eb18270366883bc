"""Queries for file ingestion, cleaning and the end-to-end refresh pipeline."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import cleaning
from wardlight.exports import ADMISSIONS, APPOINTMENTS, ROW_ORDER, ExportSchema
from wardlight.jobs import ingest
from wardlight.jobs.refresh import RefreshRun, run_stage
from wardlight.operators.frames import stack
from wardlight.plans import inputs


def _read_files(spark: SparkSession, data_dir: str, export: ExportSchema) -> DataFrame:
    raw_df, _ = ingest.save_snapshot(
        inputs.output_store(spark), inputs.deliveries(spark, data_dir, export)
    )
    return raw_df.select("file_id", "line_no", *export.columns)


def read_appointment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all appointment files with standardised column names, quarantining malformed records."""
    return _read_files(spark, data_dir, APPOINTMENTS)


def read_admission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all admission files with standardised column names, quarantining malformed records."""
    return _read_files(spark, data_dir, ADMISSIONS)


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each delivered file's header fields to standard columns to show schema drift."""
    return stack(
        {
            d.export.name: d.header_fields()
            for d in inputs.all_deliveries(spark, data_dir)
        },
        "dataset",
    )


def conform_admission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform delivered admissions to one typed analysis schema, regardless of each file's columns."""
    return cleaning.conform_admissions(
        inputs.deliveries(spark, data_dir, ADMISSIONS).accepted()
    ).drop(ROW_ORDER)


def ingest_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw snapshot of both exports and count files, records and rejects."""
    return ingest.extract(
        inputs.output_store(spark), inputs.all_deliveries(spark, data_dir)
    )


def ingest_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save snapshots and clean tables from the delivered files, and count dropped rows and missing values."""
    return ingest.ingest_and_clean(
        inputs.output_store(spark), inputs.all_deliveries(spark, data_dir)
    )


def clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the typed outpatient table, deduplicated to the first record per composite key."""
    return ingest.save_clean(
        inputs.output_store(spark),
        "appointments",
        inputs.raw(spark, data_dir, "appointments"),
    )


def clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the typed, deduplicated inpatient table."""
    return ingest.save_clean(
        inputs.output_store(spark),
        "admissions",
        inputs.raw(spark, data_dir, "admissions"),
    )


def clean_layer_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean admissions as CSV files and read them back."""
    return (
        inputs.output_store(spark)
        .writing("csv")
        .save("published_admissions", inputs.admissions(spark, data_dir))
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run or resume the pipeline from ingestion to reports, and return row counts for its main outputs."""
    return RefreshRun.open(
        inputs.output_store(spark), partial(inputs.all_deliveries, spark, data_dir)
    ).run()


def publish_warehouse_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries, publish the clean tables and star schema as CSV, and profile every column as read back."""
    store = inputs.output_store(spark)
    for stage in ("extract", "clean", "star", "publish"):
        run_stage(store, stage, partial(inputs.all_deliveries, spark, data_dir))
    return store.load("published_columns")
