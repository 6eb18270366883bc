"""End-to-end CLI tests, from files on disk to saved tables."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tests.support import (
    get_fixture_tables_dir,
    read_input_rows,
    collect_sorted_rows,
    settings,
)
from wardlight import cli
from wardlight.exports import ADMISSIONS
from wardlight.jobs import loads, refresh
from wardlight.plans import catalog, inputs
from wardlight.sources.tables import DELIVERY_TABLES
from wardlight.streaming import files, records


@pytest.fixture
def run(spark, store):
    with settings(spark, {inputs.OUTPUT_SETTING: ""}):
        yield lambda *args: cli.main([*map(str, args), "--store", store.root])


@pytest.fixture
def landing(tmp_path):
    for export, table in DELIVERY_TABLES.items():
        export_dir = tmp_path / "landing" / export.name
        export_dir.mkdir(parents=True)
        for file in read_input_rows(get_fixture_tables_dir("sf0.001"), table):
            (export_dir / f"{file['file_id']:06d}.csv").write_bytes(
                file["content"].encode()
            )
    return tmp_path / "landing"


def test_every_query_is_listed_with_a_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.named_queries().keys()
    assert all(text.endswith(".") for text in descriptions.values())


def test_stages_run_individually_from_csv_files_to_scoring_stream(
    spark, store, run, landing
):
    data_dir = get_fixture_tables_dir("sf0.001")
    run(
        "stage",
        "extract",
        "--appointments",
        landing / "appointments",
        "--admissions",
        landing / "admissions",
    )
    run("stage", "clean")
    expected_summary = catalog.named_queries()["ingest_and_clean"](spark, data_dir)
    assert collect_sorted_rows(store.load("cleaning_summary")) == collect_sorted_rows(
        expected_summary
    )

    run("stage", "los_occupancy_report", "--horizon", 3, "--folds", 2)
    assert store.load("los_occupancy_report").where("forecast IS NOT NULL").count() == 3
    assert collect_sorted_rows(store.load("occupancy_backtest"), "horizon_days") == [
        (3,),
        (3,),
    ]

    roster_path = f"{data_dir}/ward_beds.parquet"
    run(
        "outlook",
        "--data",
        store.root,
        "--roster",
        roster_path,
        "--planning-day",
        "2024-06-30",
        "--horizon",
        2,
    )
    assert {
        str(day)
        for (day,) in collect_sorted_rows(store.load("bed_shortage_outlook"), "date")
    } == {"2024-07-01", "2024-07-02"}

    run("train", "--ridge", 0.1)
    run("stream", "scoring", "--data", data_dir)
    assert records.scores(store).count() == len(
        read_input_rows(data_dir, "appointments")
    )


def test_refresh_accepts_publish_csv_and_forecast_options(run):
    with patch.object(refresh, "run_stage") as mock_run_stage:
        run("refresh", "--publish-csv", "--window", 5)
    stages = [call.args[1] for call in mock_run_stage.call_args_list]
    assert stages.index("star") < stages.index("publish") < stages.index("manifest")
    assert {call.args[-1].window for call in mock_run_stage.call_args_list} == {5}


def test_watch_preserves_columns_added_in_later_files(store, run, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, content in (
        ("a", "MRD No.\n1\n"),
        ("b", "Blood Group,MRD No.\nA,1\nNA,1\nA,1\n"),
    ):
        (tmp_path / "landing" / f"{name}.csv").write_text(content)
        run(
            "watch",
            "admissions",
            "--folder",
            tmp_path / "landing",
            "--keep-unknown",
            "--keep-clean",
        )
    clean_df = files.clean_deliveries(store, ADMISSIONS)
    assert collect_sorted_rows(clean_df, "file_id", "line_no", "unknown_cells") == [
        (1, 2, None),
        (2, 2, "blood_group=A"),
    ]


def test_extract_stage_fails_without_input_files(run, store, tmp_path):
    with pytest.raises(SystemExit, match="--appointments"):
        run("stage", "extract")
    with pytest.raises(SystemExit, match="No CSV file"):
        run("refresh", "--appointments", tmp_path, "--admissions", tmp_path)
    assert store.names() == []


def test_saves_manifest_and_change_audit_for_archive(run, store, tmp_path):
    figures_dir = tmp_path / "archive" / "north" / "figures"
    figures_dir.mkdir(parents=True)
    (figures_dir / "RQ1_Fig1.pdf").write_bytes(b"chart")
    run("manifest", "--archive", tmp_path / "archive")
    assert collect_sorted_rows(
        store.load("provenance_manifest"), "path", "size_bytes"
    ) == [("north/figures/RQ1_Fig1.pdf", 5)]
    assert collect_sorted_rows(store.load("report_change_audit"), "site", "status") == [
        ("north", "first")
    ]


def test_show_displays_tables_saved_by_load_watch_and_query(
    store, run, landing, capsys
):
    run("load", "--data", get_fixture_tables_dir("sf0.001"), "--load-id", "first")
    run("watch", "admissions", "--folder", landing / "admissions")
    run(
        "query",
        "row_counts",
        "--data",
        get_fixture_tables_dir("sf0.001"),
        "--report-format",
        "csv",
    )
    capsys.readouterr()
    run("show")
    assert {loads.PATIENTS, "ledger_admissions", "result_row_counts"} <= set(
        capsys.readouterr().out.split()
    )
    run("show", "result_row_counts")
    assert "rows_removed" in capsys.readouterr().out
