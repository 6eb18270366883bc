"""Queries that build, save, audit and report on the star schema tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import warehouse
from wardlight.jobs import reports, star
from wardlight.operators.frames import row_counts
from wardlight.plans import inputs
from wardlight.session import run_concurrently
from wardlight.sources.scratch import materialize
from wardlight.sources.store import TableStore


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient across both sources, with first-seen attributes."""
    return warehouse.dim_patient(**inputs.typed_layer(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per date in the clean records, with its date key and calendar attributes."""
    # Duplicate admissions add no new dates, so skip their deduplication shuffle.
    stays = inputs.typed_layer(spark, data_dir)["admissions"]
    return warehouse.dim_date(inputs.appointments(spark, data_dir), stays)


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outpatient location, with ids assigned in order of first appearance."""
    return warehouse.dim_department(inputs.appointments(spark, data_dir))


def fact_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per appointment, with its patient, date and department keys."""
    required_columns = [
        name
        for name in warehouse.SOURCE_COLUMNS["appointments"]
        if name not in ("age", "gender")
    ]
    appointments = materialize(
        inputs.appointments(spark, data_dir).select(required_columns)
    )
    return warehouse.fact_appointments(
        appointments, warehouse.dim_department(appointments)
    )


def fact_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stay, with its admission date key, length of stay and admission type."""
    return warehouse.fact_admissions(inputs.admissions(spark, data_dir))


def fact_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stay, with its discharge date key and outcome."""
    return warehouse.fact_discharges(inputs.admissions(spark, data_dir))


def fact_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied beds per day, treating the discharge day as unoccupied."""
    return warehouse.fact_daily_census(inputs.admissions(spark, data_dir))


def patient_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient keys present in both sources and report conflicting attributes."""
    return warehouse.patient_key_collisions(**inputs.typed_layer(spark, data_dir))


def _star_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Materialize the required columns of both clean tables, since each feeds several star schema tables."""
    clean_tables = inputs.clean_layer(spark, data_dir)
    projected = {
        dataset: clean_tables[dataset].select(*columns)
        for dataset, columns in warehouse.SOURCE_COLUMNS.items()
    }
    return run_concurrently(
        spark, {dataset: partial(materialize, df) for dataset, df in projected.items()}
    )


def _star(spark: SparkSession, data_dir: str) -> warehouse.StarSchema:
    """Load the star schema from ``data_dir`` if saved; otherwise derive it from the tables there."""
    store = TableStore(spark, data_dir)
    if all(map(store.exists, warehouse.STAR_TABLES)):
        return star.load_star(store)
    return star.derive_star(**_star_sources(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three dimension and four fact tables, register them as views, and return their row counts."""
    return star.count_table_rows(
        star.build_star(inputs.output_store(spark), **_star_sources(spark, data_dir))
    )


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the primary key constraint of each star schema table."""
    return warehouse.audit_primary_keys(_star(spark, data_dir))


def star_join_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all appointment, admission and discharge facts to their dimension attributes."""
    return warehouse.denormalise_care_events(_star(spark, data_dir))


def warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema, save its catalogs, and reconcile its results with the clean admissions table."""
    store = inputs.output_store(spark)
    sources = _star_sources(spark, data_dir)
    return reports.warehouse_report(
        store, star.build_star(store, **sources), sources["admissions"]
    )["warehouse_report"]


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema, save the five KPIs and scorecard derived from it, and return their row counts."""
    store = inputs.output_store(spark)
    return row_counts(
        reports.kpi_report(
            store, star.build_star(store, **_star_sources(spark, data_dir))
        ),
        "table_name",
    )


def patient_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective-dated history of each outpatient's gender, location, social programme and conditions."""
    return warehouse.patient_history(inputs.appointments(spark, data_dir))
