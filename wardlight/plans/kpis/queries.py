"""KPI queries, each computed from only the facts it needs. The ``kpi_report`` query uses a saved star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import kpis, warehouse
from wardlight.exports import ADMISSION_TYPE
from wardlight.plans import inputs
from wardlight.sources.scratch import materialize


def kpi_bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean occupied beds per month and year."""
    return kpis.bed_occupancy(
        warehouse.fact_daily_census(inputs.admissions(spark, data_dir))
    )


def monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean occupied beds per month."""
    return kpis.monthly_occupancy(
        warehouse.fact_daily_census(inputs.admissions(spark, data_dir))
    )


def avg_los_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time mean length of stay for each known admission type."""
    return kpis.average_los_by_type(
        warehouse.fact_admissions(inputs.admissions(spark, data_dir))
    )


def kpi_average_los(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean length of stay per day, month and year, by admission type and patient gender."""
    patients = warehouse.dim_patient(**inputs.typed_layer(spark, data_dir))
    return kpis.average_los(
        warehouse.fact_admissions(inputs.admissions(spark, data_dir)), patients
    )


def kpi_admission_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per day, month and year, by admission type."""
    return kpis.admission_volume(
        warehouse.fact_admissions(inputs.admissions(spark, data_dir))
    )


def kpi_discharge_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discharges per day, month and year."""
    return kpis.discharge_volume(
        warehouse.fact_discharges(inputs.admissions(spark, data_dir))
    )


def kpi_no_show_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the no-show rate per day, month and year, by department."""
    facts = warehouse.appointment_facts(
        inputs.appointments(spark, data_dir), "neighbourhood"
    )
    return kpis.no_show_rate(facts, "neighbourhood")


def monthly_kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five KPIs for each month."""
    required_columns = (
        "mrd_no",
        "d_o_a",
        "d_o_d",
        "final_los",
        ADMISSION_TYPE,
        "outcome_norm",
    )
    stays = materialize(inputs.admissions(spark, data_dir).select(*required_columns))
    return kpis.monthly_scorecard(
        warehouse.fact_daily_census(stays),
        warehouse.fact_admissions(stays),
        warehouse.fact_discharges(stays),
        warehouse.appointment_facts(inputs.appointments(spark, data_dir)),
    )
