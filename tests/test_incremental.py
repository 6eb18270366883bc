"""Tests that incremental loads and streams match batch results regardless of batching, replays and failures."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_inputs
from tests.support import (
    assert_same_rows,
    failing_commit,
    create_input_table,
    collect_sorted_rows,
    run_sql,
    settings,
)
from wardlight.analytics.cleaning import parse_appointments
from wardlight.exports import APPOINTMENTS
from wardlight.jobs import loads
from wardlight.models.no_show import NoShowModel
from wardlight.plans import catalog, inputs
from wardlight.sources.store import TableStore
from wardlight.sources.tables import read_table_stream
from wardlight.streaming import files, monitor, records

NUM_PARTS = 4


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"), max_folders=2)


def write_landing_files(landing_dir: Path, table: str, parts: range) -> None:
    """Shuffle a table's edge-case rows, split them into parts and write the requested parts as Parquet files."""
    rows = odd_inputs.tables()[table]
    rows = [
        {"path": f"landing/{index}.csv", **row} for index, row in enumerate(rows, 1)
    ]
    random.Random(9).shuffle(rows)
    table_dir = landing_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for part in parts:
        pq.write_table(
            create_input_table(table, rows[part::NUM_PARTS]),
            table_dir / f"{part}.parquet",
        )


def assert_matches_sql(
    df, query_name: str, data_dir: str, exclude_columns: tuple[str, ...] = ()
) -> None:
    expected = run_sql(catalog.sql_for(query_name), data_dir).drop_columns(
        exclude_columns
    )
    assert_same_rows(df.select(*expected.column_names), expected)


def test_each_load_saves_change_counts_when_retried_after_failure(
    spark, store, odd_data
):
    raw, before, expected = (
        inputs.raw_layer(spark, odd_data),
        dict.fromkeys(loads.MERGED_STAR, Counter()),
        {},
    )
    for part, failing_table in enumerate((loads.DAILY_CENSUS, loads.ROW_COUNTS)):
        batch = {
            dataset: df.where(f"pmod(hash(row_ord), 2) = {part}")
            for dataset, df in raw.items()
        }
        load_id = f"part-{part}"
        with failing_commit(failing_table), pytest.raises(OSError, match="stopped"):
            loads.merge_warehouse(store, **batch, load_id=load_id)
        with pytest.raises(KeyError, match=load_id):
            loads.warehouse_changes(store, load_id)
        loads.merge_warehouse(store, **batch, load_id=load_id)
        after = {
            name: Counter(collect_sorted_rows(df))
            for name, df in loads.load_merged_star(store).items()
        }
        expected[load_id] = {
            (
                name,
                old.total(),
                (after[name] - old).total(),
                (old - after[name]).total(),
                after[name].total(),
            )
            for name, old in before.items()
        }
        before = after

    for load_id, counts in expected.items():
        changes = loads.warehouse_changes(store, load_id)
        assert set(collect_sorted_rows(changes)) == counts
        assert {Path(file).parts[-3] for file in changes.inputFiles()} == {
            loads.ROW_CHANGES,
            loads.ROW_COUNTS,
        }


def test_incomplete_load_blocks_later_loads(spark, store, odd_data):
    admissions = inputs.raw(spark, odd_data, "admissions")
    with failing_commit(f"{loads.DAILY_CENSUS}_records"), pytest.raises(
        OSError, match="stopped"
    ):
        loads.merge_daily_census(store, admissions, "monday")
    with pytest.raises(RuntimeError, match="monday"):
        loads.merge_daily_census(store, admissions, "tuesday")


# Reference SQL name -> (stream start function, input tables, result reader, table whose commit fails once).
STREAMS = {
    "stream_clean_appointments": (
        records.start_clean_appointments,
        ["appointments"],
        records.clean_appointments,
        loads.CLEAN_APPOINTMENTS,
    ),
    "stream_no_show_rate": (
        records.start_no_show_rates,
        ["appointments"],
        records.no_show_rates,
        f"{loads.NO_SHOW_RATES}_records",
    ),
    "stream_ward_census": (
        records.start_bed_board,
        ["admissions"],
        records.bed_board,
        f"{loads.BED_BOARD}_records",
    ),
    "stream_delivery_quality": (
        monitor.start_delivery_monitor,
        ["appointments", "admissions"],
        lambda store: store.load(monitor.DELIVERY_QUALITY),
        monitor.DELIVERY_QUALITY,
    ),
    "read_appointment_files": (
        partial(files.start_file_ingest, export=APPOINTMENTS),
        ["appointment_files"],
        lambda store: store.load("raw_appointments"),
        "rejected_appointments",
    ),
}


def test_records_are_scored_exactly_once_across_restarts(
    spark, store, tmp_path, odd_data
):
    model = NoShowModel.fit(inputs.appointments(spark, odd_data))
    model.save(store)
    for parts in (range(2), range(2, NUM_PARTS), range(0)):
        write_landing_files(tmp_path, "appointments", parts)
        records.start_scoring(
            read_table_stream(spark, str(tmp_path), "appointments", 1), store
        ).awaitTermination()
    stream_scores = records.scores(store)
    batch_scores = model.score(
        parse_appointments(inputs.raw_layer(spark, odd_data)["appointments"])
    )
    assert_same_rows(stream_scores, batch_scores.select(*stream_scores.columns))


def test_file_ingest_assigns_sequential_ids_exactly_once(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_ingest(**contents: str) -> None:
        for name, content in contents.items():
            (landing_dir / f"{name}.csv").write_text(content)
        files.start_file_ingest(
            str(landing_dir), APPOINTMENTS, store
        ).awaitTermination()

    write_and_ingest(m="Age\n1\n2,3\n", n="Age\n", empty="")
    with failing_commit("ledger_appointments"), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        write_and_ingest(a="Gender,Age\nF,4\n")
    write_and_ingest()
    write_and_ingest(alone_and_empty="")
    ledger = collect_sorted_rows(
        store.load("ledger_appointments"), "file_id", "records", "loaded", "rejected"
    )
    assert ledger == [
        (1, 2, 1, 1),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 1, 1, 0),
        (5, 0, 0, 0),
    ]
    assert collect_sorted_rows(store.load("raw_appointments"), "file_id", "age") == [
        (1, "1"),
        (4, "4"),
    ]
