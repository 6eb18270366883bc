"""Compute checksums of report files. Inputs have one row per file: ``path``, ``modified_at``, ``content``.

Contents are hashed during the scan, so only file metadata and digests are shuffled.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    substring_index,
    when,
)

from wardlight.functions.dates import format_utc_timestamp
from wardlight.operators.ordering import with_position, with_previous
from wardlight.sources.scratch import materialize

FilePatternGroups = Sequence[Sequence[str]]
"""Groups of glob patterns matching path suffixes, in manifest order. ``*`` matches any characters except ``/``."""

# Glob patterns for the figures and tables in the report archive.
REPORT_FILE_PATTERNS: FilePatternGroups = (
    ("figures/RQ*_Fig*.pdf",),
    ("tables/RQ*_Table*.xlsx", "tables/RQ*_Table*.csv"),
)

ALL_FILE_PATTERNS: FilePatternGroups = (("*",),)


def new_run_id() -> str:
    """Generate a unique run ID that includes the current UTC timestamp."""
    return f"run_{uuid.uuid4().time_low:08x}_{datetime.now(UTC):%Y%m%d_%H%M%S}"


def _path_matches_globs(patterns: Sequence[str]) -> Column:
    regexes = ["[^/]*".join(map(re.escape, pattern.split("*"))) for pattern in patterns]
    return col("path").rlike(rf"(?:\A|/)(?:{'|'.join(regexes)})\z")


def compute_checksums(
    files: DataFrame, groups: FilePatternGroups = REPORT_FILE_PATTERNS
) -> DataFrame:
    """Return the ``file`` name, ``sha256``, ``size_bytes`` and pattern ``group`` of each matching file."""
    group_index = coalesce(
        *[
            when(_path_matches_globs(patterns), index)
            for index, patterns in enumerate(groups)
        ]
    )
    return files.where(group_index.isNotNull()).select(
        group_index.alias("group"),
        "path",
        "modified_at",
        substring_index("path", "/", -1).alias("file"),
        sha2("content", 256).alias("sha256"),
        octet_length("content").cast("long").alias("size_bytes"),
    )


def manifest(
    files: DataFrame, run_id: str, groups: FilePatternGroups = REPORT_FILE_PATTERNS
) -> DataFrame:
    """Build a manifest of the matching files for ``run_id``, numbered by group and then by path."""
    # Sorting samples its input first, so materialize the checksums to avoid reading and hashing every file twice.
    return with_position(
        materialize(compute_checksums(files, groups)), ["group", "path"]
    ).select(
        "path",
        lit(run_id).alias("run_id"),
        "file",
        "sha256",
        "size_bytes",
        format_utc_timestamp(col("modified_at")).alias("modified_at"),
        "position",
    )


def report_changes(
    files: DataFrame, groups: FilePatternGroups = REPORT_FILE_PATTERNS
) -> DataFrame:
    """Label each report ``first``, ``same`` or ``changed`` by comparing its checksum with the site's previous version."""
    versions = materialize(
        compute_checksums(files, groups).select("path", "file", "modified_at", "sha256")
    )
    versions = versions.withColumn("site", substring_index("path", "/", 1))
    return with_previous(
        versions, ["site", "file"], ["modified_at", "path"], ["path", "sha256"]
    ).selectExpr(
        "path",
        "site",
        "file",
        "previous_path",
        "sha256",
        "CASE WHEN previous_path IS NULL THEN 'first' WHEN previous_sha256 = sha256 THEN 'same' ELSE 'changed' END"
        " AS status",
    )
