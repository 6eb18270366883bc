"""Compute the five key performance indicators from the star schema's fact tables.

Facts are aggregated per day first, then rolled up to months and years, so each fact table is
read and shuffled once regardless of the number of grains. Periods are derived from the date
key, which avoids a join to the date dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from wardlight.functions.clinical import inpatient_label, outpatient_label
from wardlight.functions.dates import period_from_key
from wardlight.operators.frames import constant_table, explode_variants, union_all

ALL_GRAINS = ("day", "month", "year")


class Kpi(NamedTuple):
    kpi: str
    fact_table: str
    dimensions: str
    definition: str


KPIS = (
    Kpi(
        "kpi_bed_occupancy",
        "fact_daily_census",
        "dim_date",
        "Mean of the period's daily occupied beds",
    ),
    Kpi(
        "kpi_average_los",
        "fact_admissions",
        "dim_date, dim_patient",
        "Mean days per stay begun in the period",
    ),
    Kpi(
        "kpi_admission_volume",
        "fact_admissions",
        "dim_date",
        "Stays begun in the period, by admission type",
    ),
    Kpi(
        "kpi_discharge_volume",
        "fact_discharges",
        "dim_date",
        "Stays ended in the period",
    ),
    Kpi(
        "kpi_no_show_rate",
        "fact_appointments",
        "dim_date, dim_department",
        "Missed over all appointments",
    ),
)


def kpi_catalog(spark: SparkSession) -> DataFrame:
    """Return the KPI definitions with their source fact tables and dimensions."""
    return constant_table(spark, Kpi._fields, KPIS)


def _aggregate_daily(
    facts: DataFrame, date_key: str, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute additive measures, given as SQL aggregates, per ``date_key`` and ``keys``. Null dates are excluded."""
    grouped = facts.where(f"{date_key} IS NOT NULL").groupBy(
        col(date_key).alias("date_key"), *keys
    )
    return grouped.agg(
        *[expr(aggregate).alias(name) for name, aggregate in aggregates.items()]
    )


def _roll_up(daily: DataFrame, keys: Sequence[str], grains: Sequence[str]) -> DataFrame:
    """Sum the measures from :func:`_aggregate_daily` per ``grain``, ``period`` and ``keys``."""
    measures = [name for name in daily.columns if name not in ("date_key", *keys)]
    periods = explode_variants(
        *[
            {"grain": grain, "period": period_from_key(col("date_key"), grain)}
            for grain in grains
        ]
    )
    by_period = daily.select(periods, *keys, *measures).groupBy(
        "grain", "period", *keys
    )
    return by_period.agg(*[F.sum(name).alias(name) for name in measures])


_BED_AGGREGATES = {"days": "count(*)", "bed_days": "sum(occupied_beds)"}
_STAY_AGGREGATES = {
    "admissions": "count(*)",
    "measured_stays": "count(los)",
    "total_los": "sum(los)",
}
_ATTENDANCE_AGGREGATES = {
    "appointments": "count(*)",
    "no_shows": "count_if(show_status = 'Yes')",
}


def bed_occupancy(
    census: DataFrame, grains: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Compute mean occupied beds over the census days of each period."""
    period_totals = _roll_up(
        _aggregate_daily(census, "date_key", [], **_BED_AGGREGATES), [], grains
    )
    return period_totals.selectExpr(
        "grain", "period", "days", "bed_days / days AS avg_occupied_beds"
    )


def monthly_occupancy(census: DataFrame) -> DataFrame:
    """Compute mean occupied beds per ``year_month``. Partial months are averaged over the available days."""
    return bed_occupancy(census, ["month"]).selectExpr(
        "period AS year_month", "avg_occupied_beds"
    )


def average_los(
    admissions: DataFrame, patients: DataFrame, grains: Sequence[str] = ALL_GRAINS
) -> DataFrame:
    """Compute mean length of stay per period, admission type and patient gender, including negative values.

    Stays are pre-aggregated per patient, day and type to limit join skew: the shared walk-in key
    contributes one row per day and type rather than one per stay.
    """
    valid_admissions = admissions.where("admission_type IS NOT NULL")
    per_patient = _aggregate_daily(
        valid_admissions,
        "admission_date_key",
        ["patient_key", "admission_type"],
        **_STAY_AGGREGATES,
    )
    daily = (
        per_patient.join(
            patients.select("patient_key", "gender"), "patient_key", "left"
        )
        .withColumn("patient_gender", inpatient_label("gender"))
        .drop("patient_key", "gender")
    )
    keys = ["admission_type", "patient_gender"]
    return _roll_up(daily, keys, grains).selectExpr(
        "grain",
        "period",
        *keys,
        "admissions",
        "try_divide(total_los, measured_stays) AS avg_los",
    )


def average_los_by_type(
    admissions: DataFrame, type_column: str = "admission_type", los_column: str = "los"
) -> DataFrame:
    """Compute the all-time mean length of stay per non-null admission type, including negative values."""
    by_type = admissions.groupBy(col(type_column).alias("admission_type")).agg(
        avg(los_column).alias("avg_los")
    )
    return by_type.where("admission_type IS NOT NULL")


def admission_volume(
    admissions: DataFrame, grains: Sequence[str] = ALL_GRAINS
) -> DataFrame:
    """Count admissions per period and admission type."""
    labelled = admissions.withColumn(
        "admission_type", inpatient_label("admission_type")
    )
    keys = ["admission_type"]
    return _roll_up(
        _aggregate_daily(labelled, "admission_date_key", keys, admissions="count(*)"),
        keys,
        grains,
    )


def discharge_volume(
    discharges: DataFrame, grains: Sequence[str] = ALL_GRAINS
) -> DataFrame:
    """Count discharges per period, regardless of outcome."""
    return _roll_up(
        _aggregate_daily(discharges, "discharge_date_key", [], discharges="count(*)"),
        [],
        grains,
    )


def no_show_rate(
    appointments: DataFrame, department_column: str, grains: Sequence[str] = ALL_GRAINS
) -> DataFrame:
    """Compute the no-show rate per period and department. An unknown outcome counts as attended.

    Args:
        appointments: The appointment fact table, enriched with department names.
        department_column: The column containing the department name.
    """
    keys = ["department_name"]
    labelled = appointments.withColumn(
        "department_name", outpatient_label(department_column)
    )
    period_totals = _roll_up(
        _aggregate_daily(
            labelled, "appointment_date_key", keys, **_ATTENDANCE_AGGREGATES
        ),
        keys,
        grains,
    )
    return period_totals.withColumn("no_show_rate", expr("no_shows / appointments"))


def monthly_scorecard(
    census: DataFrame,
    admissions: DataFrame,
    discharges: DataFrame,
    appointments: DataFrame,
) -> DataFrame:
    """Return all five KPIs in one row for each month that has a census day or an appointment."""
    daily = union_all(
        [
            _aggregate_daily(census, "date_key", [], **_BED_AGGREGATES),
            _aggregate_daily(admissions, "admission_date_key", [], **_STAY_AGGREGATES),
            _aggregate_daily(
                discharges, "discharge_date_key", [], discharges="count(*)"
            ),
            _aggregate_daily(
                appointments, "appointment_date_key", [], **_ATTENDANCE_AGGREGATES
            ),
        ]
    )
    return daily.groupBy(
        period_from_key(col("date_key"), "month").alias("year_month")
    ).agg(
        expr("try_divide(sum(bed_days), sum(days)) AS avg_occupied_beds"),
        expr("coalesce(sum(admissions), 0) AS admissions"),
        expr("try_divide(sum(total_los), sum(measured_stays)) AS avg_los"),
        expr("coalesce(sum(discharges), 0) AS discharges"),
        expr("coalesce(sum(appointments), 0) AS appointments"),
        expr("try_divide(sum(no_shows), sum(appointments)) AS no_show_rate"),
    )
