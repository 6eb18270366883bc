"""Tests for reading source CSV files. The malformed files are synthetic."""

from __future__ import annotations

import random

import pytest

from tests import brute_force, odd_inputs
from tests.support import (
    assert_same_rows,
    create_input_df,
    read_input_rows,
    collect_sorted_rows,
    settings,
    write_inputs,
)
from wardlight.exports import ADMISSION_TYPE, ADMISSIONS, APPOINTMENTS
from wardlight.jobs import ingest, publish
from wardlight.plans import inputs
from wardlight.plans.ingestion import queries
from wardlight.plans.streams.queries import stream_evolving_deliveries
from wardlight.sources.deliveries import Deliveries
from wardlight.sources.tables import DELIVERY_TABLES


def make_source_files(spark, contents, export=APPOINTMENTS) -> Deliveries:
    files_df = create_input_df(
        spark, "appointment_files", [{"content": content} for content in contents]
    )
    return Deliveries.from_table(files_df, export)


def test_parsing_random_text_matches_reference_parser(spark):
    rng = random.Random(3)
    tokens = ["a", "é", " ", "NA", "\\", ",", ",", '"', '""', '","', "\n", "\r\n", "\r"]
    contents = [
        "Age,Gender,No-show\n" + "".join(rng.choices(tokens, k=30)) for _ in range(600)
    ]
    files = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents, 1)
    ]
    accepted, rejected = brute_force.parse_source_files(files, APPOINTMENTS)

    source_files = make_source_files(spark, contents)
    columns = ("file_id", "line_no", "age", "gender", "no_show")
    assert collect_sorted_rows(source_files.accepted(), *columns) == [
        tuple(record[name] for name in columns) for record in accepted
    ]
    assert (
        collect_sorted_rows(source_files.rejected(), "file_id", "line_no", "line")
        == rejected
    )


def test_rejected_records_include_reason(spark):
    source_files = make_source_files(
        spark, ['Age\n"1\n1,2\n', '"Age\n1\n', "Age,AGE\n1,2\n"]
    )
    assert collect_sorted_rows(
        source_files.rejected(), "file_id", "line_no", "reason"
    ) == [
        (1, 2, "malformed_record"),
        (1, 3, "too_many_fields"),
        (2, 2, "malformed_header"),
        (3, 2, "repeated_header_name"),
    ]


@pytest.mark.parametrize("block_bytes", ["4096", "134217728"])
def test_from_files_matches_from_table(spark, tmp_path, block_bytes):
    multi_block_csv = (
        "\n" * 5000
        + "PatientId,Age\r\n"
        + "".join(f"{n},{n % 90}\r\n\n" for n in range(3000))
    )
    contents = [
        *odd_inputs.APPOINTMENT_FILES,
        multi_block_csv,
        multi_block_csv + "1,2\r",
    ]
    contents += ["\ufeffNo-show\r\nYes\r", "\ufeffNo-show\r\nYes\r\n"]
    for index, content in enumerate(contents):
        path = tmp_path / f"site {index // 5}" / f"{index:02d} é%20+#.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode())
    (tmp_path / "notes.txt").write_text("Age\n1\n")

    expected = make_source_files(spark, contents)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        actual = Deliveries.from_files(spark, str(tmp_path), APPOINTMENTS)
    assert actual.files.count() == len(contents)
    assert_same_rows(actual.parsed(), expected.parsed())
    assert_same_rows(actual.header_fields(), expected.header_fields())


def test_single_file_preserves_unknown_columns_for_deduplication(
    spark, store, tmp_path
):
    path = tmp_path / "export.csv"
    path.write_text(
        ",MRD No.,Blood Group,Reason\n0,1,A,fall\n1,1,NA,fall\n2,1,A,fall\n"
    )
    raw_df, _ = ingest.save_snapshot(
        store, Deliveries.from_files(spark, str(path), ADMISSIONS, keep_unknown=True)
    )
    clean_df = ingest.save_clean(store, "admissions", raw_df)
    assert collect_sorted_rows(
        clean_df, "line_no", "blood_group", "delivered_reason"
    ) == [(2, "A", "fall"), (3, None, "fall")]


def test_oversized_header_falls_back_to_unknown_cells(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Age,Desk\n1,x\n")
    (tmp_path / "b.csv").write_text(
        ",".join(f"n{index}" for index in range(1500)) + "\n7,NA,9\n"
    )
    raw_df = Deliveries.from_files(
        spark, str(tmp_path), APPOINTMENTS, keep_unknown=True
    ).accepted()
    assert collect_sorted_rows(raw_df, "file_id", "desk", "unknown_cells") == [
        (1, "x", None),
        (2, None, "n0=7\nn2=9"),
    ]


def test_every_file_is_read_or_reported_as_skipped(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    for name in ("a.csv", "b.Csv", "_c.csv", ".d.csv", "_staging/e.csv", "f.txt"):
        (landing_dir / name).parent.mkdir(exist_ok=True)
        (landing_dir / name).write_text("Age\n1\n")
    counts = ingest.extract(
        store, [Deliveries.from_files(spark, str(landing_dir), APPOINTMENTS)]
    )
    assert collect_sorted_rows(counts) == [("appointments", 2, 2, 0, 2)]
    skipped = {
        path.partition("landing/")[2]: reason
        for path, reason in collect_sorted_rows(store.load("skipped_appointments"))
    }
    assert skipped == {"f.txt": "not_csv"} | dict.fromkeys(
        ("_c.csv", ".d.csv", "_staging/e.csv"), "hidden_name"
    )


def test_streaming_deduplication_with_unknown_cells_matches_reference(spark, data_dir):
    expected = []
    datasets = (ADMISSIONS, brute_force.typed_admission), (
        APPOINTMENTS,
        brute_force.typed_appointment,
    )
    for (export, parse_record), patient_column in zip(
        datasets, ("mrd_no", "patientid")
    ):
        records, _ = brute_force.parse_source_files(
            read_input_rows(data_dir, DELIVERY_TABLES[export]), export
        )
        deduplicated = {
            (parse_record(row)[0], row["has_ids"] or row["unknown_cells"]): row
            for row in reversed(records)
        }.values()
        columns = ("file_id", "line_no", patient_column, "unknown_cells")
        expected += sorted(
            (export.name, *map(row.get, columns)) for row in deduplicated
        )
    assert collect_sorted_rows(stream_evolving_deliveries(spark, data_dir)) == expected


def test_published_csv_files_round_trip_and_are_profiled(spark, store, odd_data):
    with settings(spark, {inputs.OUTPUT_SETTING: store.root}):
        profile = collect_sorted_rows(queries.publish_warehouse_csv(spark, odd_data))
    published_store = publish.get_published_store(store)
    expected = []
    for name in publish.PUBLISHED_TABLES:
        saved_table = store.load(name).toArrow()
        assert_same_rows(published_store.load(name), saved_table)
        assert all(
            uri.endswith(".csv") for uri in published_store.load(name).inputFiles()
        )
        for column in set(saved_table.column_names) - {"row_ord", "file_id", "line_no"}:
            values = saved_table[column].drop_null().to_pylist()
            total_length = (
                sum(map(len, values)) if saved_table[column].type == "string" else None
            )
            expected.append(
                (
                    name,
                    column,
                    len(saved_table),
                    saved_table[column].null_count,
                    len(set(values)),
                    total_length,
                )
            )
    assert profile == sorted(expected) and len(profile) == 62
    assert published_store.load("field_dictionary").dropna().count() == 25


def test_large_file_without_line_feeds_parses_as_header_only(spark):
    source_files = make_source_files(
        spark, ["".join(f"{n},F,{n}\r" for n in range(100_000))]
    )
    assert source_files.parsed().isEmpty()
    assert collect_sorted_rows(
        source_files.header_fields().groupBy("collides").count()
    ) == [(False, 100_001), (True, 100_000)]


def test_empty_directory_returns_no_records(spark, tmp_path):
    assert Deliveries.from_files(spark, str(tmp_path), ADMISSIONS).parsed().count() == 0


def test_conformed_admissions_match_reference(spark, data_dir):
    records, _ = brute_force.parse_source_files(
        read_input_rows(data_dir, "admission_files"), ADMISSIONS
    )
    expected = [
        (
            record["file_id"],
            record["line_no"],
            brute_force.day(record["d_o_a"]),
            brute_force.day(record["d_o_d"]),
            brute_force.number(record["age"]),
            record[ADMISSION_TYPE],
            *brute_force.compute_stay_measures(record),
        )
        for record in records
    ]
    assert (
        collect_sorted_rows(queries.conform_admission_files(spark, data_dir))
        == expected
    )


def test_ingest_and_clean_keeps_first_occurrence_across_files(spark, store, data_dir):
    summary = collect_sorted_rows(
        ingest.ingest_and_clean(store, inputs.all_deliveries(spark, data_dir))
    )
    datasets = (
        (ADMISSIONS, brute_force.typed_admission),
        (APPOINTMENTS, brute_force.typed_appointment),
    )
    for (export, parse_record), counts in zip(datasets, summary, strict=True):
        records, _ = brute_force.parse_source_files(
            read_input_rows(data_dir, DELIVERY_TABLES[export]), export
        )
        deduplicated = {
            parse_record(record)[0]: record for record in reversed(records)
        }.values()
        null_cells = sum(parse_record(record)[1].count(None) for record in deduplicated)
        assert counts == (
            export.name,
            len(records),
            len(deduplicated),
            len(records) - len(deduplicated),
            null_cells,
        )
        source_positions = sorted(
            (record["file_id"], record["line_no"]) for record in deduplicated
        )
        assert (
            collect_sorted_rows(
                store.load(f"clean_{export.name}"), "file_id", "line_no"
            )
            == source_positions
        )
    assert store.load("top_missing_columns").count() == 8 * sum(
        counts[2] > 0 for counts in summary
    )


def test_duplicate_files_change_only_raw_count(spark, tmp_path):
    results = []
    for copies in (1, 2):
        files = {
            "appointment_files": odd_inputs.APPOINTMENT_FILES,
            "admission_files": odd_inputs.ADMISSION_FILES,
        }
        tables = {
            name: [{"content": content} for content in contents * copies]
            for name, contents in files.items()
        }
        summary = queries.ingest_and_clean(
            spark, write_inputs(tmp_path / str(copies), **tables)
        )
        results.append(
            collect_sorted_rows(
                summary.selectExpr(
                    "dataset", f"rows_raw div {copies}", "rows_clean", "null_cells"
                )
            )
        )
    assert results[0] == results[1]
