"""Streaming queries that process all available input and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.exports import ADMISSIONS, APPOINTMENTS
from wardlight.models.no_show import NoShowModel
from wardlight.operators.frames import stack
from wardlight.plans import inputs
from wardlight.sources.deliveries import UNKNOWN_CELLS
from wardlight.sources.store import TableStore
from wardlight.sources.tables import DELIVERY_TABLES, read_table_stream
from wardlight.streaming import files, monitor, records


def _ingest_both(store: TableStore, data_dir: str, **options: bool) -> TableStore:
    streams = [
        files.start_file_ingest(
            read_table_stream(store.spark, data_dir, name), export, store, **options
        )
        for export, name in DELIVERY_TABLES.items()
    ]
    for stream in streams:
        stream.awaitTermination()
    return store


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming CSV files to the raw snapshots exactly once and return the file ingestion log."""
    return files.ledger(_ingest_both(inputs.output_store(spark), data_dir))


def stream_evolving_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update both clean tables from incoming CSV files, preserving values from unknown columns."""
    store = _ingest_both(
        inputs.output_store(spark).within("evolving"),
        data_dir,
        keep_unknown=True,
        keep_clean=True,
    )
    clean_tables = {
        export.name: files.clean_deliveries(store, export).withColumnRenamed(
            patient_id_column, "patient_key"
        )
        for export, patient_id_column in (
            (APPOINTMENTS, "patientid"),
            (ADMISSIONS, "mrd_no"),
        )
    }
    return stack(clean_tables, "dataset").select(
        "dataset", "file_id", "line_no", "patient_key", UNKNOWN_CELLS
    )


def stream_clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the clean appointments table from raw records, which may arrive out of order."""
    store = inputs.output_store(spark)
    records.start_clean_appointments(
        read_table_stream(spark, data_dir, "appointments"), store
    ).awaitTermination()
    return records.clean_appointments(store)


def stream_no_show_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily no-show rates per department from raw records, which may arrive out of order."""
    store = inputs.output_store(spark)
    records.start_no_show_rates(
        read_table_stream(spark, data_dir, "appointments"), store
    ).awaitTermination()
    return records.no_show_rates(store)


def stream_ward_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a bed census per ward, correcting it for late-arriving records."""
    store = inputs.output_store(spark)
    records.start_bed_board(
        read_table_stream(spark, data_dir, "admissions"), store
    ).awaitTermination()
    return records.bed_board(store)


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the volume, completeness and lateness of both input streams by arrival date."""
    store = inputs.output_store(spark)
    input_streams = [
        read_table_stream(spark, data_dir, name)
        for name in ("appointments", "admissions")
    ]
    monitor.start_delivery_monitor(*input_streams, store).awaitTermination()
    return store.load(monitor.DELIVERY_QUALITY)


def stream_no_show_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the no-show model, then score each incoming record with the saved model."""
    store = inputs.output_store(spark)
    NoShowModel.fit(inputs.appointments(spark, data_dir)).save(store)
    records.start_scoring(
        read_table_stream(spark, data_dir, "appointments"), store
    ).awaitTermination()
    return records.scores(store)
