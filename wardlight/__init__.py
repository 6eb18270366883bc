"""Wardlight: outpatient and inpatient analytics for a hospital group, on Apache Spark."""

__version__ = "0.1.0"
