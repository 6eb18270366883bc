"""Star schema with three dimension tables and four fact tables, built from the two clean tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit

from wardlight.analytics.occupancy import daily_census
from wardlight.exports import ADMISSION_TYPE, ROW_ORDER
from wardlight.functions.cells import strip_and_upper
from wardlight.functions.dates import date_key, date_from_key, to_utc_date, weekday_name
from wardlight.operators.dedup import first_per_key
from wardlight.operators.frames import constant_table, stack, union_all
from wardlight.operators.joins import join_dimension
from wardlight.operators.ordering import with_position
from wardlight.operators.profiling import key_profile
from wardlight.operators.versions import build_scd2_versions

StarSchema = Mapping[str, DataFrame]


class StarTable(NamedTuple):
    table_type: str
    primary_key: tuple[str, ...]
    grain: str


# Primary keys are declared but not enforced; audit_primary_keys reports violations.
STAR_TABLES = {
    "dim_patient": StarTable("Dimension", ("patient_key",), "patient"),
    "dim_date": StarTable("Dimension", ("date_key",), "day"),
    "dim_department": StarTable("Dimension", ("department_id",), "outpatient location"),
    "fact_appointments": StarTable("Fact", ("appointment_id",), "appointment"),
    "fact_admissions": StarTable(
        "Fact", ("patient_key", "admission_date_key"), "admission"
    ),
    "fact_discharges": StarTable(
        "Fact", ("patient_key", "discharge_date_key"), "discharge"
    ),
    "fact_daily_census": StarTable("Fact", ("date_key",), "day, over all wards"),
}

# Columns required from each clean table to build the star schema.
SOURCE_COLUMNS = {
    "appointments": (
        ROW_ORDER,
        "patientid",
        "appointmentid",
        "gender",
        "scheduledday",
        "appointmentday",
        "age",
        "neighbourhood",
        "sms_received",
        "no_show",
        "waitingdays",
    ),
    "admissions": (
        ROW_ORDER,
        "mrd_no",
        "d_o_a",
        "d_o_d",
        "age",
        "gender",
        ADMISSION_TYPE,
        "final_los",
        "outcome_norm",
    ),
}

DEPARTMENT_CATEGORY = "OutpatientLocation"

PATIENT_PRECEDENCE = ("source_rank", ROW_ORDER)
"""Sort order for patient deduplication: appointments before admissions, then lowest row order."""

PATIENT_COLUMNS = ("patient_key", "source", "age", "gender", "neighbourhood")

VERSIONED_ATTRIBUTES = (
    "gender",
    "neighbourhood",
    "scholarship",
    "hypertension",
    "diabetes",
    "alcoholism",
    "handcap",
)


def with_namespaced_patient_keys(
    appointments: DataFrame, admissions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prefix patient ids with their source, for sites whose sources use the same id for different patients."""
    return (
        appointments.withColumn(
            "patientid", expr("concat('appointments:', patientid)")
        ),
        admissions.withColumn("mrd_no", expr("concat('admissions:', mrd_no)")),
    )


def _patient_records(
    appointments: DataFrame, admissions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    common_columns = (ROW_ORDER, "age", "gender")
    outpatient = appointments.selectExpr(
        "patientid AS patient_key",
        "'appointments' AS source",
        "1 AS source_rank",
        *common_columns,
        "neighbourhood",
    )
    inpatient = admissions.selectExpr(
        "mrd_no AS patient_key",
        "'admissions' AS source",
        "2 AS source_rank",
        *common_columns,
    )
    return outpatient.where("patient_key IS NOT NULL"), inpatient.where(
        "patient_key IS NOT NULL"
    )


def deduplicate_patient_records(
    appointments: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Keep each patient's highest-precedence record, with the :func:`dim_patient` and ``PATIENT_PRECEDENCE`` columns."""
    return first_per_key(
        union_all(_patient_records(appointments, admissions)),
        ["patient_key"],
        PATIENT_PRECEDENCE,
    )


def dim_patient(appointments: DataFrame, admissions: DataFrame) -> DataFrame:
    """Build the patient dimension from the highest-precedence record per patient key across both sources.

    Cleaning never drops a patient's first record, so inputs that have only been parsed give the
    same result as clean ones and save a shuffle.
    """
    return deduplicate_patient_records(appointments, admissions).select(
        *PATIENT_COLUMNS
    )


def patient_key_collisions(appointments: DataFrame, admissions: DataFrame) -> DataFrame:
    """Find patient keys present in both sources and compare age and gender between their first records.

    As with :func:`dim_patient`, the inputs may be clean or only parsed.
    """
    outpatient, inpatient = (
        first_per_key(records, ["patient_key"], [ROW_ORDER]).select(
            "patient_key",
            col("age").alias(f"{side}_age"),
            strip_and_upper(col("gender")).alias(f"{side}_gender"),
        )
        for side, records in zip(
            ("outpatient", "inpatient"), _patient_records(appointments, admissions)
        )
    )
    return outpatient.join(inpatient, "patient_key").selectExpr(
        "*",
        "abs(outpatient_age - inpatient_age) AS age_gap",
        "outpatient_gender != inpatient_gender AS gender_differs",
    )


def patient_history(appointments: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each outpatient's attributes, using the first booking per timestamp."""
    bookings = appointments.where("patientid IS NOT NULL AND scheduledday IS NOT NULL")
    versions = build_scd2_versions(
        bookings, "patientid", "scheduledday", VERSIONED_ATTRIBUTES, ties=[ROW_ORDER]
    )
    return versions.withColumnsRenamed(
        {"patientid": "patient_key", "observations": "bookings"}
    )


def summarise_locations_and_dates(appointments: DataFrame) -> DataFrame:
    """Pre-aggregate appointments for :func:`dim_department` and :func:`dim_date` without changing their results.

    A single pass yields one row per location with its minimum ``row_ord``, and one per date with its earliest timestamp.
    """
    dates = {
        "booked_on": to_utc_date(col("scheduledday")),
        "held_on": to_utc_date(col("appointmentday")),
    }
    keys = ["neighbourhood", *dates]
    min_aggs = [
        F.min(name).alias(name)
        for name in (ROW_ORDER, "scheduledday", "appointmentday")
    ]
    return (
        appointments.withColumns(dates)
        .groupingSets([[name] for name in keys], *keys)
        .agg(*min_aggs)
        .drop(*dates)
    )


def dim_date(
    appointments: DataFrame, admissions: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Build the date dimension from all booking, appointment, admission and discharge dates.

    Pass the census fact for these admissions to include the dates between stays, so that every census
    row has a matching date key. The census covers all stay dates, so the admissions are then not scanned.
    """
    outpatient_dates = array(
        to_utc_date(col("scheduledday")), to_utc_date(col("appointmentday"))
    )
    date_dfs = [appointments.select(explode(outpatient_dates).alias("date"))]
    if census is None:
        date_dfs.append(admissions.selectExpr("explode(array(d_o_a, d_o_d)) AS date"))
    else:
        date_dfs.append(census.select(date_from_key(col("date_key")).alias("date")))
    return build_date_attributes(union_all(date_dfs).dropna().distinct())


def build_date_attributes(dates: DataFrame) -> DataFrame:
    """Derive the date dimension columns for each ``date``."""
    return dates.select(
        date_key(col("date")).alias("date_key"),
        "date",
        *[
            expr(f"bigint({part}(date))").alias(part)
            for part in ("year", "month", "day")
        ],
        weekday_name(col("date")).alias("weekday"),
    )


def dim_department(
    appointments: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build the department dimension, assigning consecutive surrogate keys to locations in first-seen order.

    If the ``existing`` dimension is given, return only new locations, with ids continuing from its maximum.
    """
    departments = (
        appointments.where("neighbourhood IS NOT NULL")
        .groupBy(col("neighbourhood").alias("department_name"))
        .agg(F.min(ROW_ORDER).alias("first_seen"))
    )
    max_id = 0
    if existing is not None:
        departments = departments.join(existing, "department_name", "left_anti")
        max_id = existing.agg(F.max("department_id")).first()[0] or 0
    with_ids = with_position(
        departments, ["first_seen"], "department_id", start=max_id + 1
    )
    return with_ids.select(
        "department_name", "department_id", lit(DEPARTMENT_CATEGORY).alias("category")
    )


def appointment_facts(appointments: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the appointment fact columns that need no dimension lookup, plus ``extra_columns``."""
    return appointments.select(
        col("patientid").alias("patient_key"),
        col("appointmentid").alias("appointment_id"),
        date_key(to_utc_date(col("appointmentday"))).alias("appointment_date_key"),
        date_key(to_utc_date(col("scheduledday"))).alias("scheduled_date_key"),
        "sms_received",
        col("no_show").alias("show_status"),
        col("waitingdays").alias("waiting_days"),
        *extra_columns,
    )


def fact_appointments(
    appointments: DataFrame, departments: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one fact row per appointment. ``show_status`` is the source ``no_show`` value, so ``Yes`` means absent."""
    department_lookup = departments.selectExpr(
        "department_name AS neighbourhood", "department_id"
    )
    facts = appointment_facts(appointments, "neighbourhood", *extra_columns)
    return join_dimension(facts, department_lookup, "neighbourhood").drop(
        "neighbourhood"
    )


def fact_admissions(admissions: DataFrame) -> DataFrame:
    """Build one admission fact row per stay, regardless of its length."""
    return admissions.select(
        col("mrd_no").alias("patient_key"),
        date_key(col("d_o_a")).alias("admission_date_key"),
        col("final_los").alias("los"),
        col(ADMISSION_TYPE).alias("admission_type"),
    )


def fact_discharges(admissions: DataFrame) -> DataFrame:
    """Build one discharge fact row per stay, including stays with no discharge date yet."""
    return admissions.select(
        col("mrd_no").alias("patient_key"),
        date_key(col("d_o_d")).alias("discharge_date_key"),
        col("outcome_norm").alias("outcome"),
    )


def census_fact(census: DataFrame) -> DataFrame:
    """Convert a daily census to fact rows keyed by ``date_key``."""
    return census.select(date_key(col("date")).alias("date_key"), "occupied_beds")


def fact_daily_census(admissions: DataFrame) -> DataFrame:
    """Count occupied beds for every day from the earliest to the latest stay date."""
    return census_fact(daily_census(admissions))


def denormalise_care_events(star: StarSchema) -> DataFrame:
    """Union the three event fact tables and join their patient, date and department attributes."""
    events = {
        "appointment": star["fact_appointments"].selectExpr(
            "patient_key", "appointment_date_key AS date_key", "department_id"
        ),
        "admission": star["fact_admissions"].selectExpr(
            "patient_key", "admission_date_key AS date_key"
        ),
        "discharge": star["fact_discharges"].selectExpr(
            "patient_key", "discharge_date_key AS date_key"
        ),
    }
    patient_aliases = {name: f"patient_{name}" for name in ("source", "age", "gender")}
    patients = (
        star["dim_patient"]
        .select("patient_key", *patient_aliases)
        .withColumnsRenamed(patient_aliases)
    )
    departments = star["dim_department"].select("department_id", "department_name")
    # Safe to broadcast: the date dimension is bounded by the supported date range.
    weekdays = broadcast(star["dim_date"].select("date_key", "weekday"))
    # Join patients first: that join may scan the events twice and shuffle them, so add department names afterwards.
    with_patients = join_dimension(stack(events, "event"), patients, "patient_key")
    return (
        join_dimension(with_patients, departments, "department_id")
        .join(weekdays, "date_key", "left")
        .select(
            "event",
            "patient_key",
            "date_key",
            "weekday",
            *patient_aliases.values(),
            "department_name",
        )
    )


def audit_primary_keys(star: StarSchema) -> DataFrame:
    """Profile each table for violations of its declared primary key."""
    profiles = {
        name: key_profile(star[name], table.primary_key)
        for name, table in STAR_TABLES.items()
    }
    return stack(profiles, "table_name")


def schema_catalog(star: StarSchema) -> DataFrame:
    """List each table's type, primary key, grain and stored schema."""
    rows = [
        (
            name,
            table.table_type,
            ", ".join(table.primary_key),
            table.grain,
            ", ".join(f"{column} {dtype}" for column, dtype in star[name].dtypes),
        )
        for name, table in STAR_TABLES.items()
    ]
    spark = star["dim_date"].sparkSession
    return constant_table(
        spark, ["table_name", "table_type", "primary_key", "grain", "columns"], rows
    )
