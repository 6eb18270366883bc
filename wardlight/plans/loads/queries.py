"""Replay the input tables as an initial and an incremental load, split by arrival time at a cut-over.

Single-table queries return the stored table with an ``action`` column showing how the incremental load affected each row.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.analytics.warehouse import PATIENT_COLUMNS
from wardlight.jobs import loads
from wardlight.plans import inputs
from wardlight.sources.store import TableStore
from wardlight.sources.tables import read_table

CUT_OVER = datetime(2024, 7, 1, tzinfo=UTC)

_FIRST_LOAD = "before-cut-over"
_SECOND_LOAD = "after-cut-over"


def _replay_loads(
    spark: SparkSession, data_dir: str, merge_fn: Callable[..., None], *table_names: str
) -> TableStore:
    """Apply both loads and return the store. It is keyed by merge function and input files, so new inputs start empty."""
    tables = [read_table(spark, data_dir, name) for name in table_names]
    store = inputs.output_store_for(tables, merge_fn.__name__)
    before_cut_over = col("received_at") < CUT_OVER
    for load_id, load_filter in (
        (_FIRST_LOAD, before_cut_over),
        (_SECOND_LOAD, ~before_cut_over),
    ):
        merge_fn(store, *[table.where(load_filter) for table in tables], load_id)
    return store


def _replay_with_actions(
    spark: SparkSession,
    data_dir: str,
    merge_fn: Callable[..., None],
    target: str,
    *sources: str,
) -> DataFrame:
    return loads.with_actions(
        _replay_loads(spark, data_dir, merge_fn, *sources).load(target), _SECOND_LOAD
    )


def merge_fact_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge appointment facts, keeping the first record per key even if it arrives late."""
    return _replay_with_actions(
        spark,
        data_dir,
        loads.merge_appointment_facts,
        loads.APPOINTMENT_FACTS,
        "appointments",
    )


def upsert_dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the patient dimension, giving outpatient records precedence over inpatient records."""
    patients = _replay_with_actions(
        spark,
        data_dir,
        loads.merge_patients,
        loads.PATIENTS,
        "appointments",
        "admissions",
    )
    return patients.select(*PATIENT_COLUMNS, "action")


def extend_dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally extend the department dimension, preserving existing ids."""
    return _replay_with_actions(
        spark, data_dir, loads.merge_departments, loads.DEPARTMENTS, "appointments"
    )


def restate_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily census after an incremental load, with each day's previous value."""
    return _replay_with_actions(
        spark, data_dir, loads.merge_daily_census, loads.DAILY_CENSUS, "admissions"
    )


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an incremental load to all seven star schema tables and count the rows added and removed."""
    store = _replay_loads(
        spark, data_dir, loads.merge_warehouse, "appointments", "admissions"
    )
    return loads.warehouse_changes(store, _SECOND_LOAD)
