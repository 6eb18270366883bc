"""Manifests of the report archive, from its table and from a folder of real files."""

from __future__ import annotations

import os
import re
from fnmatch import fnmatchcase
from hashlib import sha256

from tests import odd_inputs
from tests.support import (
    assert_same_rows,
    create_input_df,
    read_input_rows,
    collect_sorted_rows,
)
from wardlight.analytics import provenance
from wardlight.jobs import reports
from wardlight.plans.provenance.queries import provenance_manifest
from wardlight.sources.folders import read_archive
from wardlight.sources.store import TableStore

COLUMNS = ("position", "path", "file", "sha256", "size_bytes", "modified_at")


def expected_manifest(files: list[dict]) -> list[tuple]:
    entries = []
    for patterns in (
        ["figures/RQ*_Fig*.pdf"],
        ["tables/RQ*_Table*.xlsx", "tables/RQ*_Table*.csv"],
    ):
        for file in sorted(files, key=lambda file: file["path"]):
            path_tail, content = file["path"].split("/")[-2:], file["content"]
            if any(fnmatchcase("/".join(path_tail), pattern) for pattern in patterns):
                metadata = (
                    sha256(content).hexdigest(),
                    len(content),
                    f"{file['modified_at']:%Y-%m-%d %H:%M:%S}",
                )
                entries.append(
                    (len(entries) + 1, file["path"], path_tail[-1], *metadata)
                )
    return entries


def test_manifest_lists_figures_then_tables_with_single_run_id(spark, data_dir):
    manifest = provenance_manifest(spark, data_dir)
    assert collect_sorted_rows(manifest, *COLUMNS) == expected_manifest(
        read_input_rows(data_dir, "report_files")
    )
    run_ids = {run_id for (run_id,) in collect_sorted_rows(manifest, "run_id")}
    assert len(run_ids) <= 1 and all(
        re.fullmatch(r"run_[0-9a-f]{8}_\d{8}_\d{6}", run_id) for run_id in run_ids
    )


def test_directory_manifest_is_unaffected_by_store_inside_archive(spark, tmp_path):
    archive = tmp_path / "report archive"
    files = odd_inputs.report_files()
    for file in files:
        path = archive / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        os.utime(path, (0, int(file["modified_at"].timestamp())))

    store = TableStore(spark, str(archive / "tables"), "csv")
    for _ in range(2):
        manifest = reports.save_archive_manifest(
            store, read_archive(spark, str(archive))
        )
        assert collect_sorted_rows(manifest, *COLUMNS) == expected_manifest(files)
    sources = read_archive(spark, str(archive)), create_input_df(
        spark, "report_files", files
    )
    assert_same_rows(*map(provenance.report_changes, sources))
