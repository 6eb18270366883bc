"""Schemas and readers for input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.exports import ADMISSIONS, APPOINTMENTS
from wardlight.sources.filesystem import escape_glob


def _build_record_schema(columns: list[str]) -> str:
    return ", ".join(
        [
            "row_ord bigint",
            "received_at timestamp",
            *(f"{name} string" for name in columns),
        ]
    )


_DELIVERY_SCHEMA = "file_id bigint, path string, received_at timestamp, content string"

SCHEMAS = {
    # The outpatient system spells this column "hipertension"; cleaning renames it.
    "appointments": _build_record_schema(
        ["hipertension" if c == "hypertension" else c for c in APPOINTMENTS.columns]
    ),
    "admissions": _build_record_schema(list(ADMISSIONS.columns)),
    "appointment_files": _DELIVERY_SCHEMA,
    "admission_files": _DELIVERY_SCHEMA,
    "report_files": "path string, modified_at timestamp, content binary",
    "ward_beds": "row_ord bigint, ward string, valid_from date, staffed_beds bigint",
}

DELIVERY_TABLES = {APPOINTMENTS: "appointment_files", ADMISSIONS: "admission_files"}

DEFAULT_BATCH_BYTES = 256 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_stream_options(files_per_batch: int | None) -> dict[str, int | str]:
    """Return file source options that limit micro-batches to ``files_per_batch``, or ``DEFAULT_BATCH_BYTES`` if unset.

    By default Spark skips files over a week older than the newest. ``maxFileAge`` is raised so that
    late-arriving deliveries are never dropped.
    """
    batch_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    )
    return {**batch_limit, "maxFileAge": "36500d"}


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **get_stream_options(files_per_batch)
    )
    # The file source requires a plain path to be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
