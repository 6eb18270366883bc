"""Tests for the table store and scratch storage. The edge-case strings are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, create_df, collect_sorted_rows
from wardlight.session import run_concurrently
from wardlight.sources import scratch
from wardlight.sources.filesystem import Location
from wardlight.sources.formats import FORMATS
from wardlight.sources.store import TableStore


def list_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_special_characters_and_data_types(
    spark, store, file_format
):
    rng = random.Random(4)
    tokens = [
        "a",
        "é",
        "𝐀",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "NA",
        "\0",
        "\N{BYTE ORDER MARK}",
    ]
    strings = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2999)),
    ]
    df = create_df(
        spark,
        id=range(3000),
        first=strings,
        number=[None, 0.1, -1e300] * 1000,
        day=[None, date(1678, 1, 2), date(2023, 4, 5)] * 1000,
        time=[
            None,
            datetime(1700, 1, 1, tzinfo=UTC),
            datetime(2023, 11, 5, 4, 0, 0, 7, tzinfo=UTC),
        ]
        * 1000,
        last=strings[::-1],
    )
    assert_same_rows(store.writing(file_format).save("table", df.repartition(3)), df)


def test_failed_write_preserves_previous_version(spark, store):
    store.save("table", spark.range(3))
    with pytest.raises(PySparkException):
        store.save(
            "table",
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id"),
        )
    assert collect_sorted_rows(store.load("table")) == [(0,), (1,), (2,)]


def test_self_overwrite_succeeds_and_lists_superseded_folders(spark, store):
    store.save("table", spark.range(3))
    old_folders = store.folders("table")
    store.save("table", store.load("table").where("id > 0"))
    assert collect_sorted_rows(store.load("table")) == [(1,), (2,)]
    assert store.superseded("table") == old_folders
    assert store.names() == ["table"]


def test_append_is_idempotent_per_load_id(spark, store):
    for load_id in ("a", "b", "a"):
        store.append("table", spark.range(2), load_id)
    assert store.load("table").count() == 4


def test_load_reads_one_commit_and_append_stays_idempotent_after_compaction(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path), max_folders=3)
    for load_id in (*range(9), 0, 5):
        store.append("table", spark.range(load_id, load_id + 1, 1, 1), str(load_id))
        assert len(store.folders("table")) <= 3
    with patch.object(
        Location, "read_text", autospec=True, side_effect=Location.read_text
    ) as read_spy:
        assert collect_sorted_rows(store.load("table")) == [
            (load_id,) for load_id in range(9)
        ]
    assert read_spy.call_count == 1


def test_compaction_leaves_single_folder(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), max_folders=2)
    folder_counts = []
    for load_id in range(5):
        store.append("table", spark.range(load_id, load_id + 1, 1, 1), str(load_id))
        folder_counts.append(len(store.folders("table")))
    assert folder_counts == [1, 2, 1, 2, 1]
    assert collect_sorted_rows(store.load("table")) == [
        (load_id,) for load_id in range(5)
    ]


def test_unknown_commit_fields_are_ignored(spark, store):
    store.save("table", spark.range(1))
    (commit,) = Path(store.root, "table", "_commits").glob("*.json")
    commit.with_name("00000002_.json").write_text(
        commit.read_text().replace("{", '{"compacted": 1, ', 1)
    )
    assert collect_sorted_rows(store.load("table")) == [(0,)]


def test_upsert_replaces_rows_by_key_before_and_after_compaction(spark, tmp_path):
    store, rng, expected = (
        TableStore(spark, str(tmp_path / "it's a store"), max_folders=2),
        random.Random(1),
        {},
    )
    for load_id in range(6):
        keys = rng.sample([None, "a", "b", "c", "d"], 2)
        store.upsert(
            "table",
            create_df(spark, key=keys, load=[load_id, load_id]),
            ["key"],
            str(load_id),
        )
        expected |= dict.fromkeys(keys, load_id)
        assert collect_sorted_rows(store.load("table")) == collect_sorted_rows(
            create_df(spark, key=[*expected], load=[*expected.values()])
        )
        assert len(store.folders("table")) <= 3
        lookup_keys_df = create_df(spark, key=[None, "a", "z"])
        matched = dict(collect_sorted_rows(store.matching("table", lookup_keys_df)))
        assert matched == {
            key: value for key, value in expected.items() if key in (None, "a")
        }


@pytest.mark.parametrize("name", ["", "..", "a/b", "_commits"])
def test_save_rejects_unsafe_table_names(spark, store, name):
    with pytest.raises(ValueError, match="must start with"):
        store.save(name, spark.range(1))


def test_loading_missing_table_raises_file_not_found(store):
    with pytest.raises(FileNotFoundError, match="absent"):
        store.load("absent")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_files = list_input_files(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_files = list_input_files(
            run_concurrently(
                spark, {"threaded": partial(scratch.materialize, spark.range(1))}
            )["threaded"]
        )
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in outer_files + scoped_files
    )
    assert all(path.exists() for path in outer_files)
    assert scoped_files and not any(path.exists() for path in scoped_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
