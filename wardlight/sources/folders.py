"""Read directories of files as numbered lines or as one row per file.

Spark's file sources skip empty files and names that start with ``_`` or ``.``. To avoid dropping
files silently, directories are also walked, with one listing call each, and only those skipped
entries are collected. A file read as a single value is limited to 2 GB.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substr, when

from wardlight.operators.frames import union_all
from wardlight.operators.joins import broadcast_if_small
from wardlight.operators.ordering import with_position
from wardlight.sources.filesystem import Entry, Location, escape_glob
from wardlight.sources.scratch import materialize
from wardlight.sources.tables import get_stream_options

_CSV_FILES = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _is_hidden(entry: Entry) -> bool:
    """Return whether Spark's file sources skip this entry because of its name."""
    name = entry.path.rpartition("/")[2]
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _walk(spark: SparkSession, roots: Iterable[str]) -> Iterator[tuple[Entry, bool]]:
    """Recursively yield each entry under ``roots`` and whether it or an ancestor below the root is hidden."""
    stack = [(root, False) for root in roots]
    while stack:
        directory, is_parent_hidden = stack.pop()
        for entry in Location(spark, directory).entries():
            is_hidden = is_parent_hidden or _is_hidden(entry)
            yield entry, is_hidden
            if entry.is_folder:
                stack.append((entry.path, is_hidden))


def _as_empty_files(spark: SparkSession, entries: Sequence[Entry]) -> DataFrame:
    columns = {
        "path": pa.array([entry.path for entry in entries], pa.string()),
        "modified_at": pa.array(
            [entry.modified_millis for entry in entries], pa.timestamp("ms", "UTC")
        ),
        "content": pa.array([b""] * len(entries), pa.binary()),
    }
    return spark.createDataFrame(pa.table(columns))


def find_empty_and_skipped_files(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the empty CSV files at or under ``path``, and the ``path`` and ``reason`` of each skipped file."""
    empty_files, skip_reasons = [], {}
    for entry, is_hidden in _walk(spark, [path]):
        if entry.is_folder:
            continue
        if is_hidden or not entry.path.lower().endswith(".csv"):
            skip_reasons[entry.path] = "hidden_name" if is_hidden else "not_csv"
        elif not entry.size:
            empty_files.append(entry)
    columns = {
        "path": pa.array(list(skip_reasons), pa.string()),
        "reason": pa.array(skip_reasons.values(), pa.string()),
    }
    return _as_empty_files(spark, empty_files), spark.createDataFrame(pa.table(columns))


def read_lines(
    spark: SparkSession, path: str, empty_files_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the CSV files (``file_id``, ``path``) and their lines (``file_id``, ``line_no``, ``line``).

    The files include those in ``empty_files_df``. Large files are read in parallel splits, and line
    numbers are derived from per-split line counts to avoid sorting the lines. The scan is materialized
    first, because a rescan could use different split boundaries after the cluster scales up or down.
    """
    lines_df = materialize(
        spark.read.text(path, lineSep="\n", **_CSV_FILES).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS counter",
            "value",
        )
    )
    listing_df = spark.read.load(path, "binaryFile", _BINARY_FILE_SCHEMA, **_CSV_FILES)
    listing_df = listing_df.selectExpr("path", "length", "_metadata.file_path AS uri")
    files_df = with_position(
        union_all([listing_df, empty_files_df.select("path")]), ["path"], "file_id"
    )

    file_window = Window.partitionBy("uri")
    preceding_line_count = F.sum("lines").over(file_window.orderBy("block")) - col(
        "lines"
    )
    # Counting one LF per line overestimates a file with no trailing newline by one byte, minus the length of any BOM.
    lacks_trailing_newline = (F.sum("bytes").over(file_window) - col("length")).isin(
        1, 1 - len(codecs.BOM_UTF8)
    )
    offsets_df = materialize(
        lines_df.groupBy("uri", "block")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS lines",
                    "min(counter) AS first",
                    "sum(octet_length(value) + 1L) AS bytes",
                ],
            )
        )
        .join(files_df, "uri")
        .select(
            "uri",
            "block",
            "file_id",
            (preceding_line_count + 1 - col("first")).alias("shift"),
            when(lacks_trailing_newline, F.sum("lines").over(file_window)).alias(
                "open_line_no"
            ),
        )
    )
    ends_in_crlf = r"endswith(value, '\r') AND NOT counter + shift <=> open_line_no"
    numbered_df = lines_df.join(
        broadcast_if_small(offsets_df), ["uri", "block"]
    ).selectExpr(
        "file_id",
        "counter + shift AS line_no",
        f"if({ends_in_crlf}, left(value, length(value) - 1), value) AS line",
    )
    return files_df.select("file_id", "path"), numbered_df


def read_archive(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read all files under ``root``, or only ``folders``, as root-relative ``path``, ``modified_at`` and ``content``.

    Hidden directories are included. Hidden files, such as ``_SUCCESS``, are skipped because they are
    not reports. Files are read on the executors, and only if the query needs their content.
    """
    input_paths = [root] if folders is None else list(folders)
    hidden_dirs, empty_files = [], []
    for entry, _ in _walk(spark, input_paths):
        if entry.is_folder and _is_hidden(entry):
            hidden_dirs.append(escape_glob(entry.path))
        elif not (entry.is_folder or entry.size or _is_hidden(entry)):
            empty_files.append(entry)
    scan_df = spark.read.load(
        input_paths + hidden_dirs,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )
    files_df = scan_df.selectExpr(
        "path", "modificationTime AS modified_at", "content"
    ).union(_as_empty_files(spark, empty_files))
    return files_df.withColumn(
        "path", substr("path", lit(len(Location(spark, root).qualified_name()) + 2))
    )


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path``, ``received_at`` and UTF-8 ``content`` of non-empty CSV files arriving under ``folder``."""
    options = {**_CSV_FILES, **get_stream_options(files_per_batch)}
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
        .load(folder)
    )
    return files_df.selectExpr(
        "path", "modificationTime AS received_at", "string(content) AS content"
    )
