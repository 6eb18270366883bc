"""Checksums of the archived reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import provenance
from wardlight.jobs import reports
from wardlight.plans import inputs
from wardlight.sources.tables import read_table


def provenance_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the SHA-256, size and modification time of every report figure and table."""
    return reports.save_archive_manifest(
        inputs.output_store(spark), read_table(spark, data_dir, "report_files")
    )


def report_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each archived report differs from the previous version for the same site."""
    return provenance.report_changes(read_table(spark, data_dir, "report_files"))
