"""Helpers and small test corpora for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_fixture_tables_dir, read_input_rows
from wardlight.llm.batches import OutputSchema
from wardlight.llm.tables import SCHEMAS

# Column names that collide with those the operators create.
CONFLICTING_COLUMN_NAMES = (
    *"id row key member fingerprint root leader score size count place shard norm vector block section part".split(),
    *"spans masked notices n_words lang_pred words epoch word_offset tokens target weight".split(),
    "odd.name",
)

# Covers null and blank text, unusual whitespace, non-ASCII text, one very long word, and text spanning several slices.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS \x1c\x85 here\x00now",
    "ÀÉÎ İß 𝒳😀 漢字かな",
    "x" * 30_000,
    " ".join(f"Word{i % 1009} of many" for i in range(150_000)),
]


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling missing trailing values with null."""
    schema = OutputSchema(SCHEMAS[name]).arrow
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, name: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    return spark.createDataFrame(table(name, rows), SCHEMAS[name]).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None] = ()) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with IDs starting at 0 and all other columns null."""
    return create_df(spark, "documents", enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows for the edge-case texts, plus a duplicate row and a row with a null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "a text without an id")]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def get_fixture_dir() -> str:
    return get_fixture_tables_dir("sf0.01")


def read_fixture_rows(name: str) -> list[dict]:
    return read_input_rows(get_fixture_dir(), name)


def read_fixture_texts() -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_fixture_rows("documents")}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in collect_rows(df)}


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate synthetic sentences that differ for each seed."""
    rng = random.Random(seed)
    syllables = ["ta", "ro", "mi", "sel", "un", "ka", "dor"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )
