"""Tests for batch job outputs and pipeline recovery after failures."""

from __future__ import annotations

import logging
from functools import partial
from hashlib import sha256
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    failing_commit,
    get_fixture_tables_dir,
    read_input_rows,
    collect_sorted_rows,
    write_inputs,
)
from wardlight.analytics import validation
from wardlight.analytics.warehouse import STAR_TABLES
from wardlight.exports import ADMISSIONS, APPOINTMENTS
from wardlight.jobs import ingest, reports, star
from wardlight.jobs.refresh import REPORT_STAGES, STAGES, RefreshRun
from wardlight.jobs.validate import validate
from wardlight.plans import catalog, inputs
from wardlight.plans.ingestion.queries import full_refresh
from wardlight.sources.scratch import materialize
from wardlight.sources.store import TableStore


@pytest.fixture(scope="module")
def clean(spark, odd_data):
    return {
        dataset: materialize(df)
        for dataset, df in inputs.clean_layer(spark, odd_data).items()
    }


def test_cleaning_logs_retained_and_duplicate_row_counts(
    spark, store, odd_data, clean, caplog
):
    raw_df = inputs.raw_layer(spark, odd_data)["admissions"]
    clean_count = clean["admissions"].count()
    with caplog.at_level(logging.INFO, "wardlight"):
        ingest.save_clean(store, "admissions", raw_df)
    assert (
        f"kept {clean_count} rows, dropped {raw_df.count() - clean_count} repeats"
        in caplog.text
    )
    assert_same_rows(store.load("clean_admissions"), clean["admissions"])


@pytest.mark.parametrize(
    ("dataset", "rules"),
    [
        ("appointments", validation.appointment_rules),
        ("admissions", validation.admission_rules),
    ],
)
def test_every_clean_row_is_either_valid_or_quarantined(store, clean, dataset, rules):
    quarantined_df = validate(store, dataset, clean[dataset], rules())
    valid_df = store.load(f"valid_{dataset}")
    assert not valid_df.isEmpty()
    assert_same_rows(
        valid_df.unionByName(quarantined_df.drop("broken_rules")), clean[dataset]
    )


def test_star_schema_views_have_referential_integrity(spark, store, clean):
    star.build_star(store, **clean)
    relationships = [
        *[
            (f"fact_{event_type}", "patient_key", "dim_patient")
            for event_type in ("appointments", "admissions", "discharges")
        ],
        ("fact_appointments", "department_id", "dim_department"),
        ("fact_appointments", "appointment_date_key", "dim_date"),
        ("fact_appointments", "scheduled_date_key", "dim_date"),
        ("fact_admissions", "admission_date_key", "dim_date"),
        ("fact_discharges", "discharge_date_key", "dim_date"),
        ("fact_daily_census", "date_key", "dim_date"),
    ]
    for fact, foreign_key, dimension in relationships:
        [primary_key] = STAR_TABLES[dimension].primary_key
        assert (
            spark.sql(
                f"SELECT {foreign_key} FROM {fact} EXCEPT SELECT {primary_key} FROM {dimension}"
            )
            .dropna()
            .isEmpty()
        )


def test_skips_backtest_table_when_series_is_too_short(store, clean):
    reports.los_occupancy_report(store, clean["admissions"].where("ward = 'ONE-DAY'"))
    assert store.exists("los_occupancy_report") and not store.exists(
        "occupancy_backtest"
    )


def build_inputs_from_files(data_dir: str, output_dir: Path) -> str:
    """Parse the source files with the reference parser and write the records as input tables, in file order."""
    appointments, _ = brute_force.parse_source_files(
        read_input_rows(data_dir, "appointment_files"), APPOINTMENTS
    )
    admissions, _ = brute_force.parse_source_files(
        read_input_rows(data_dir, "admission_files"), ADMISSIONS
    )
    for record in appointments:
        record["hipertension"] = record["hypertension"]
        if not record["has_ids"]:
            record["appointmentid"] = str(brute_force.typed_appointment(record)[0])
    return write_inputs(output_dir, appointments=appointments, admissions=admissions)


@pytest.fixture(scope="module")
def deliveries(spark):
    return partial(inputs.all_deliveries, spark, get_fixture_tables_dir("sf0.001"))


@pytest.fixture(scope="module")
def unbroken(spark, deliveries, tmp_path_factory):
    run = RefreshRun.open(
        TableStore(spark, str(tmp_path_factory.mktemp("unbroken"))),
        deliveries,
        report_format="csv",
    )
    run.run()
    return run


def test_manifest_covers_all_reports_with_matching_checksums(unbroken):
    manifest = collect_sorted_rows(
        unbroken.store.load("report_manifest"), "path", "run_id", "sha256"
    )
    tables = {name for stage in REPORT_STAGES for name in reports.REPORT_TABLES[stage]}
    assert {path.partition("/")[0] for path, _, _ in manifest} == tables
    for path, run_id, digest in manifest:
        assert (run_id, digest) == (
            unbroken.run_id,
            sha256(Path(unbroken.store.root, path).read_bytes()).hexdigest(),
        )


@pytest.mark.parametrize(
    "name", ["quality_report", "dim_patient", "no_show_by_cohort", "los_by_outcome"]
)
def test_named_queries_run_on_refresh_output(spark, unbroken, name):
    assert_same_rows(
        catalog.named_queries()[name](spark, unbroken.store.root),
        unbroken.store.load(name),
    )


def test_saved_star_schema_can_be_audited_and_queried_through_views(spark, unbroken):
    audit = catalog.named_queries()["star_key_audit"](spark, unbroken.store.root)
    assert all(unbroken.store.root in file for file in audit.inputFiles())
    unbroken.store.create_views(STAR_TABLES)
    assert dict(collect_sorted_rows(audit, "table_name", "row_count")) == {
        name: spark.table(name).count() for name in STAR_TABLES
    }


def test_finished_run_is_not_resumed(unbroken, deliveries):
    assert RefreshRun.open(unbroken.store, deliveries).run_id != unbroken.run_id


def test_run_resumed_after_failure_in_each_phase_matches_uninterrupted_run(
    store, deliveries, unbroken
):
    # Map the table whose commit fails to the stages still pending after that attempt.
    failure_points = {
        "rejected_admissions": STAGES,
        "clean_admissions": STAGES[1:],
        "dim_date": STAGES[2:],
        "los_by_outcome": ("los_occupancy_report", "manifest"),
        "report_manifest": ("manifest",),
    }
    for failing_table, pending_stages in failure_points.items():
        run = RefreshRun.open(store, deliveries)
        with failing_commit(failing_table), pytest.raises(OSError, match="stopped"):
            run.run()
        assert (
            tuple(stage for stage in STAGES if not run.is_finished(stage))
            == pending_stages
        )
        assert not store.exists(failing_table)

    committed_dirs = {name: store.folders(name) for name in store.names()}
    assert_same_rows(RefreshRun.open(store, deliveries).run(), unbroken.output_sizes())
    assert {name: store.folders(name) for name in committed_dirs} == committed_dirs
