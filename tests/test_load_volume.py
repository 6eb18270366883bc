"""Tests that loads avoid unnecessary writes and shuffles. The patient and appointment data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    failing_commit,
    create_df,
    create_input_df,
    collect_sorted_rows,
    settings,
)
from tests.test_plans import plan_of
from wardlight.analytics.warehouse import build_date_attributes
from wardlight.jobs import loads
from wardlight.operators.dedup import row_hash
from wardlight.sources.buckets import BUCKET_KEY, write_buckets
from wardlight.sources.store import TableStore


def list_data_files(store: TableStore, name: str) -> list[Path]:
    return [
        file
        for folder in store.folders(name)
        for file in Path(folder).glob("*.parquet")
    ]


def merge(
    store: TableStore,
    load_id: str,
    appointments: Sequence[dict],
    admissions: Sequence[dict] = (),
) -> None:
    raw_dfs = create_input_df(
        store.spark, "appointments", appointments
    ), create_input_df(store.spark, "admissions", admissions)
    loads.merge_warehouse(store, *raw_dfs, load_id)


def test_keyed_table_is_no_larger_than_unkeyed_table(spark, store):
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id % 7 AS visits", "string(xxhash64(id)) AS patient"
    )
    store.save("plain", df)
    store.upsert("keyed", df, ["patient"], "first")
    unkeyed_bytes, keyed_bytes = (
        sum(file.stat().st_size for file in list_data_files(store, name))
        for name in ("plain", "keyed")
    )
    assert keyed_bytes <= unkeyed_bytes
    assert_same_rows(store.load("keyed"), df)


def test_initial_load_writes_facts_once_without_extra_shuffle(spark, store):
    rows = [
        {"patientid": str(n // 2), "appointmentid": str(n), "neighbourhood": "N"}
        for n in range(400)
    ]
    with (
        settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}),
        patch.object(
            DataFrameWriter,
            "__init__",
            autospec=True,
            side_effect=DataFrameWriter.__init__,
        ) as writer_spy,
    ):
        merge(store, "first", rows)
    [facts_df] = [
        call.args[1]
        for call in writer_spy.call_args_list
        if "appointment_id" in call.args[1].schema.json()
    ]
    assert "Exchange hashpartitioning" not in plan_of(facts_df)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [
        len(list_data_files(store, name))
        for name in (loads.APPOINTMENT_FACTS, loads.PATIENTS)
    ] == [num_buckets, num_buckets]


def test_initial_load_avoids_extra_scans_for_row_counts_and_dates(spark, store):
    appointments = [
        {
            "patientid": "1",
            "appointmentid": "1",
            "neighbourhood": "N",
            "appointmentday": "2024-01-05",
        }
    ]
    with patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as writer_spy:
        merge(
            store,
            "first",
            appointments,
            [{"mrd_no": "2", "d_o_a": "2024-01-01", "d_o_d": "2024-01-03"}],
        )

    def get_write_plans(column: str) -> list[str]:
        return [
            plan_of(call.args[1])
            for call in writer_spy.call_args_list
            if column in call.args[1].columns
        ]

    assert ["Aggregate" in plan for plan in get_write_plans("rows_added")] == [False]
    assert ["neighbourhood" in plan for plan in get_write_plans("weekday")] == [
        False,
        False,
    ]


def test_rows_saved_without_load_id_are_not_counted_as_added_by_initial_load(
    spark, store
):
    store.save(
        loads.DATES, build_date_attributes(create_df(spark, date=[date(2024, 1, 1)]))
    )
    merge(
        store, "first", [{"scheduledday": "2024-01-01", "appointmentday": "2024-01-02"}]
    )
    assert ("dim_date", 1, 1, 0, 2) in collect_sorted_rows(
        loads.warehouse_changes(store, "first")
    )


def test_change_counts_and_dim_date_handle_duplicates_and_empty_inputs(spark, store):
    appointment = {
        "patientid": "1",
        "appointmentid": "1",
        "scheduledday": "2024-01-05T23:30:00-02:00",
    }
    stay = {"mrd_no": "2", "d_o_a": "2024-01-01", "d_o_d": "2024-01-03"}
    duplicate_appointment = {
        **appointment,
        "row_ord": 9,
        "appointmentday": "2024-03-01",
        "neighbourhood": "N",
    }
    with failing_commit(loads.ROW_CHANGES), pytest.raises(OSError, match="stopped"):
        merge(store, "first", [appointment, appointment, {}], [stay, stay, {}])
    merge(store, "first", [appointment, appointment, {}], [stay, stay, {}])
    merge(
        store,
        "second",
        [duplicate_appointment],
        [stay, {}, {"d_o_a": "2024-01-03", "d_o_d": "2024-01-04"}],
    )
    merge(store, "empty", [])
    assert collect_sorted_rows(loads.warehouse_changes(store, "second")) == [
        ("dim_date", 4, 1, 0, 5),
        ("dim_department", 0, 1, 0, 1),
        ("dim_patient", 2, 0, 0, 2),
        ("fact_admissions", 2, 1, 0, 3),
        ("fact_appointments", 2, 0, 0, 2),
        ("fact_daily_census", 3, 2, 1, 4),
        ("fact_discharges", 2, 1, 0, 3),
    ]
    assert set(
        collect_sorted_rows(
            loads.warehouse_changes(store, "first"), "rows_before", "rows_removed"
        )
    ) == {(0, 0)}
    assert set(
        collect_sorted_rows(
            loads.warehouse_changes(store, "empty"), "rows_added", "rows_removed"
        )
    ) == {(0, 0)}
    assert collect_sorted_rows(store.load(loads.DATES), "date_key") == [
        (20240100 + day,) for day in (1, 2, 3, 4, 6)
    ]


def test_lookup_and_upsert_handle_rows_incorrectly_marked_as_grouped(spark, store):
    store.upsert(
        "table",
        spark.range(0, 50, 1, 3).withColumn("load", lit(1)),
        ["id"],
        "first",
        grouped=True,
    )
    store.upsert("table", spark.range(25).withColumn("load", lit(2)), ["id"], "second")
    assert collect_sorted_rows(store.matching("table", spark.range(60))) == [
        (n, 2 if n < 25 else 1) for n in range(50)
    ]


@pytest.mark.parametrize("overrides", [{}, LARGE_TABLE_CONF], ids=["small", "large"])
def test_late_arriving_record_is_counted_only_if_row_changes(spark, store, overrides):
    columns = ("row_ord", "patientid", "appointmentid", "age", "no_show")
    initial_rows = [
        (11, "1", "1", "0", None),
        (12, "2", None, None, "No"),
        (13, None, None, None, None),
    ]
    late_rows = [
        (1, "1", "1", "-0", None),
        (2, "2", None, "5", None),
        (3, None, None, None, "No"),
        (4, None, "2", "", ""),
    ]
    with settings(spark, overrides):
        for load_id, rows in (("first", initial_rows), ("late", late_rows)):
            merge(store, load_id, [dict(zip(columns, row)) for row in rows])
    counts = {
        name: tuple(metrics)
        for name, *metrics in collect_sorted_rows(
            loads.warehouse_changes(store, "late")
        )
    }
    assert (counts["fact_appointments"], counts["dim_patient"]) == (
        (3, 3, 2, 4),
        (2, 1, 1, 2),
    )
    assert collect_sorted_rows(store.load(loads.APPOINTMENT_FACTS), "row_ord") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_table_bucketed_by_row_hash_supports_upserts(spark, tmp_path):
    df = create_df(spark, key=["a", "b", None], load=[0, 0, 0])
    df = df.withColumns({BUCKET_KEY: row_hash(df, ["key"]), "_version": lit(0)})
    write_buckets(df, str(tmp_path / "table" / "first"), 4)
    layout = {"keys": ["key"], "lookup": ["key"], "sort_by": [], "buckets": 4}
    commit = {
        "folders": ["table/first"],
        "file_format": "parquet",
        "schema": df.schema.jsonValue(),
        **layout,
    }
    (tmp_path / "table" / "_commits").mkdir()
    (tmp_path / "table" / "_commits" / "00000001_0.json").write_text(json.dumps(commit))

    store = TableStore(spark, str(tmp_path), max_folders=2)
    for load in (1, 2, 3):
        store.upsert(
            "table",
            create_df(spark, key=["a", None], load=[load, load]),
            ["key"],
            str(load),
        )
        assert collect_sorted_rows(store.load("table")) == [
            (None, load),
            ("a", load),
            ("b", 0),
        ]
        assert collect_sorted_rows(
            store.matching("table", create_df(spark, key=[None, "b", "z"]))
        ) == [(None, load), ("b", 0)]
