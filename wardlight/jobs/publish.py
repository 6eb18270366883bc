"""Publish the clean tables and the star schema as CSV files, along with a data dictionary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlight.analytics.quality import FIELD_TARGETS
from wardlight.analytics.warehouse import STAR_TABLES
from wardlight.exports import ADMISSION_TYPE, get_data_columns
from wardlight.operators.frames import (
    constant_table,
    explode_variants,
    stack,
    union_all,
)
from wardlight.sources.store import TableStore

PUBLISHED_TABLES = ("clean_appointments", "clean_admissions", *STAR_TABLES)

# Maps each source field to (warehouse column, description).
_FIELDS = {
    "patientid": ("patient_key", "The outpatient's id, as text; walk-ins share one"),
    "gender": ("gender", "Gender as recorded"),
    "age": ("age", "Age in years"),
    "scholarship": (
        "scholarship",
        "1 if in the social programme; versioned in the patient history",
    ),
    "hypertension": (
        "hypertension",
        "1 if the patient has high blood pressure; versioned in the patient history",
    ),
    "diabetes": (
        "diabetes",
        "1 if the patient has diabetes; versioned in the patient history",
    ),
    "alcoholism": (
        "alcoholism",
        "1 if the patient depends on alcohol; versioned in the patient history",
    ),
    "handcap": (
        "handcap",
        "Degree of disability from 0 to 4; versioned in the patient history",
    ),
    "neighbourhood": ("department_name", "Location of the clinic"),
    "appointmentid": ("appointment_id", "The booking's id, as text"),
    "scheduledday": ("scheduled_date_key", "When the booking was made"),
    "appointmentday": ("appointment_date_key", "When the patient was due"),
    "sms_received": ("sms_received", "1 if a reminder reached the patient"),
    "no_show": ("show_status", "Yes if the patient stayed away, No if they came"),
    "waitingdays": (
        "waiting_days",
        "Whole days from booking to appointment, rounded down",
    ),
    "mrd_no": ("patient_key", "The inpatient's record number, as text"),
    "d_o_a": ("admission_date_key", "First day of the stay"),
    ADMISSION_TYPE: ("admission_type", "E for an emergency, O for a planned stay"),
    "duration_of_stay": ("los", "Days of the stay as the site reported them"),
    "final_los": ("los", "The reported days, or else the days between the two dates"),
    "d_o_d": ("discharge_date_key", "Last day of the stay; empty while it lasts"),
    "outcome": ("outcome", "How the stay ended, in the site's words"),
    "outcome_norm": ("outcome", "How the stay ended, in standard terms"),
}


def field_dictionary(spark: SparkSession) -> DataFrame:
    """Build a data dictionary with the warehouse table, column and description of each mapped field."""
    entries = [
        (dataset, field, table, *_FIELDS[field])
        for dataset, tables in FIELD_TARGETS.items()
        for table, fields in tables.items()
        for field in fields
    ]
    return constant_table(
        spark, ["dataset", "field", "target_table", "target_column", "meaning"], entries
    )


def get_published_store(store: TableStore) -> TableStore:
    """Return the store for published CSV files. Jobs continue to read the Parquet tables."""
    return store.within("published").writing("csv")


def _to_canonical_string(name: str, dtype: str) -> Column:
    """Cast a column to strings that are equal if and only if the values are. Adding 0 normalises -0.0 to 0.0."""
    exprs_by_type = {"double": f"{name} + 0D", "timestamp": f"unix_micros({name})"}
    return expr(f"string({exprs_by_type.get(dtype, name)})")


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, distinct values and characters for every data column, scanning each table once."""
    dtypes = {
        name: dict(df.select(get_data_columns(df)).dtypes)
        for name, df in tables.items()
    }
    unpivoted = {
        name: tables[name].select(
            explode_variants(
                *[
                    {"column_name": c, "value": _to_canonical_string(c, t)}
                    for c, t in columns.items()
                ]
            )
        )
        for name, columns in dtypes.items()
    }
    keys = ["table_name", "column_name"]
    schema_rows = [
        (name, column, dtype == "string")
        for name, columns in dtypes.items()
        for column, dtype in columns.items()
    ]
    value_counts = stack(unpivoted, "table_name").groupBy(*keys, "value").count()
    return (
        union_all(
            [
                value_counts,
                constant_table(
                    value_counts.sparkSession, [*keys, "is_text"], schema_rows
                ),
            ]
        )
        .groupBy(*keys)
        .agg(
            expr("coalesce(sum(count), 0) AS row_count"),
            expr("coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_cells"),
            expr("count(value) AS distinct_values"),
            expr(
                "if(bool_or(is_text), coalesce(sum(count * length(value)), 0), NULL) AS text_length"
            ),
        )
    )


def publish_csv(store: TableStore) -> DataFrame:
    """Publish the saved clean and star schema tables, then read the files back and save and return their profile."""
    published_store = get_published_store(store)
    tables = {name: store.load(name) for name in PUBLISHED_TABLES}
    reloaded = published_store.save_all(
        tables | {"field_dictionary": field_dictionary(store.spark)}
    )
    return store.save(
        "published_columns", column_profiles({name: reloaded[name] for name in tables})
    )
