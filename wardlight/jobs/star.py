"""Build and save the star schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from wardlight.analytics import warehouse
from wardlight.analytics.warehouse import STAR_TABLES, StarSchema
from wardlight.operators.frames import stack
from wardlight.session import run_concurrently
from wardlight.sources.scratch import materialize
from wardlight.sources.store import TableStore

# Date key used to derive the optional year partition of each event fact table.
_EVENT_DATE_KEYS = {
    "fact_appointments": "appointment_date_key",
    "fact_admissions": "admission_date_key",
    "fact_discharges": "discharge_date_key",
}


def build_star(
    store: TableStore,
    appointments: DataFrame,
    admissions: DataFrame,
    *,
    partition_by_year: bool = False,
) -> StarSchema:
    """Build the seven star schema tables from the two saved clean tables, save them and register temp views.

    Args:
        partition_by_year: Partition the event fact tables by a ``year`` column, so that queries
            filtering on year benefit from partition pruning.
    """

    def save_and_register(name: str, df: DataFrame) -> DataFrame:
        is_partitioned = partition_by_year and name in _EVENT_DATE_KEYS
        if is_partitioned:
            df = df.withColumn("year", expr(f"{_EVENT_DATE_KEYS[name]} div 10000"))
        saved_df = store.save(name, df, partition_by=["year"] if is_partitioned else [])
        saved_df.createOrReplaceTempView(name)
        return saved_df

    return _assemble_star(appointments, admissions, save_and_register)


def derive_star(appointments: DataFrame, admissions: DataFrame) -> StarSchema:
    """Build the star schema for ad hoc use without publishing it. Event fact tables remain lazy projections."""
    return _assemble_star(
        appointments,
        admissions,
        lambda name, df: df if name in _EVENT_DATE_KEYS else materialize(df),
    )


def _assemble_star(
    appointments: DataFrame,
    admissions: DataFrame,
    persist: Callable[[str, DataFrame], DataFrame],
) -> StarSchema:
    """Build the tables concurrently, passing each through ``persist``.

    The department and date dimensions share one summary of the appointments, and the date dimension
    also depends on the daily census. The appointments fact table depends on the department ids.
    """
    star = {}

    def add_table(name: str, df: DataFrame) -> DataFrame:
        star[name] = persist(name, df)
        return star[name]

    def run_in_parallel(*actions: Callable) -> Iterable:
        return run_concurrently(
            appointments.sparkSession, dict(enumerate(actions))
        ).values()

    def build_departments_and_appointments(appointment_summary: DataFrame) -> None:
        departments = add_table(
            "dim_department", warehouse.dim_department(appointment_summary)
        )
        add_table(
            "fact_appointments", warehouse.fact_appointments(appointments, departments)
        )

    def build_summaries_and_dependents() -> None:
        appointment_summary, census = run_in_parallel(
            partial(materialize, warehouse.summarise_locations_and_dates(appointments)),
            partial(
                add_table, "fact_daily_census", warehouse.fact_daily_census(admissions)
            ),
        )
        run_in_parallel(
            partial(build_departments_and_appointments, appointment_summary),
            partial(
                add_table,
                "dim_date",
                warehouse.dim_date(appointment_summary, admissions, census),
            ),
        )

    run_in_parallel(
        build_summaries_and_dependents,
        partial(
            add_table, "dim_patient", warehouse.dim_patient(appointments, admissions)
        ),
        partial(add_table, "fact_admissions", warehouse.fact_admissions(admissions)),
        partial(add_table, "fact_discharges", warehouse.fact_discharges(admissions)),
    )
    return {name: star[name] for name in STAR_TABLES}


def load_star(store: TableStore) -> StarSchema:
    """Load the saved star schema tables, keyed by table name."""
    return {name: store.load(name) for name in STAR_TABLES}


def count_table_rows(star: StarSchema) -> DataFrame:
    """Return ``table_name``, ``table_type`` and ``row_count`` for each star schema table."""
    row_counts = {
        name: star[name].agg(
            lit(table.table_type).alias("table_type"), count("*").alias("row_count")
        )
        for name, table in STAR_TABLES.items()
    }
    return stack(row_counts, "table_name")
