"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.joins import BROADCAST_LIMIT_SETTING
from wardlight.sources.filesystem import Location
from wardlight.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EARLY = datetime(2024, 1, 1, tzinfo=UTC)
LATE = datetime(2024, 12, 1, tzinfo=UTC)

# Disable broadcast joins and partition coalescing so that small tables exercise the large-table code paths.
LARGE_TABLE_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_fixture_tables_dir(scale: str) -> str:
    """Return the fixture table directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows, filling in sequential IDs, paths and timestamps. Other columns default to null."""
    fields = map(str.split, SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    default_timestamps = {"received_at": EARLY, "modified_at": EARLY}
    rows_with_defaults = [
        {
            "row_ord": ordinal,
            "file_id": ordinal,
            "path": f"landing/{ordinal}.csv",
            **default_timestamps,
            **row,
        }
        for ordinal, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def create_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_input_table(name, rows))


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_input_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_commit(table: str) -> Iterator[None]:
    """Simulate a commit failure after a table's data files are written but before they become visible."""
    original_publish = Location.publish_text

    def publish_or_fail(location: Location, text: str) -> None:
        if f"/{table}/_commits/" in location.qualified_name():
            raise OSError("stopped for the test")
        original_publish(location, text)

    with patch.object(Location, "publish_text", publish_or_fail):
        yield


def create_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from a sequence of values for each column."""
    return spark.createDataFrame(pa.table(columns))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in an in-memory DuckDB database with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    )


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    table = table.select(columns or table.column_names)
    values = [
        (c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c).to_pylist()
        for c in table.columns
    ]
    return sorted(zip(*values), key=_sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"columns {actual.schema.names} != {expected.schema.names}"
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)}"
