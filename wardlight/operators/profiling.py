"""Single-pass profiling of nulls, duplicates and unparseable values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardlight.functions.cells import null_if_missing
from wardlight.operators.frames import explode_variants


def _null_counts(count_exprs: Mapping[str, str]) -> str:
    return (
        "map("
        + ", ".join(f"'{name}', {expr}" for name, expr in count_exprs.items())
        + ") AS null_counts"
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count`` and ``null_counts``, a map from column name to null count."""
    return df.selectExpr(
        "count(*) AS row_count",
        _null_counts({c: f"count(*) - count(`{c}`)" for c in columns}),
    )


def null_and_duplicate_profile(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return :func:`null_profile` plus ``duplicates``, the count of rows beyond the first per key (null-safe)."""
    non_key_cols = [name for name in columns if name not in keys]
    per_key = df.groupBy(*keys).agg(
        count("*").alias("_rows"),
        *[F.expr(f"count_if(`{name}` IS NULL) AS `{name}`") for name in non_key_cols],
    )
    null_exprs = {
        name: f"`{name}`" if name in non_key_cols else f"if(`{name}` IS NULL, _rows, 0)"
        for name in columns
    }
    return per_key.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        _null_counts(
            {name: f"coalesce(sum({expr}), 0)" for name, expr in null_exprs.items()}
        ),
        "coalesce(sum(_rows - 1), 0) AS duplicates",
    )


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row reporting whether ``keys`` form a valid primary key. Nulls compare equal to each other."""
    has_null = " OR ".join(f"`{name}` IS NULL" for name in keys)
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .selectExpr(
            "coalesce(sum(_rows), 0) AS row_count",
            "count(*) AS distinct_keys",
            f"coalesce(sum(if({has_null}, _rows, 0)), 0) AS null_key_rows",
            "coalesce(sum(_rows - 1), 0) AS duplicate_rows",
        )
        .withColumn("key_holds", F.expr("null_key_rows = 0 AND duplicate_rows = 0"))
    )


def readability_profile(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Count ``missing``, ``readable`` (parseable) and ``unreadable`` values per ``column_name``.

    ``top_unreadable`` is the most frequent unparseable value, with ties going to the first in code point order.
    Parseable values are nulled before the shuffle, so only parse failures are counted per distinct value.
    """
    flagged = df.select(
        *parsers,
        *[
            parse(col(c)).isNotNull().alias(f"_reads_{c}")
            for c, parse in parsers.items()
        ],
    )
    cells = explode_variants(
        *[
            {"column_name": c, "reads": col(f"_reads_{c}"), "text": col(c)}
            for c in parsers
        ]
    )
    return (
        flagged.select(cells)
        .groupBy("column_name", "reads", F.expr("if(reads, NULL, text) AS text"))
        .count()
        .withColumn("offender", null_if_missing(col("text")))
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(NOT reads AND offender IS NULL, count, 0)) AS missing"),
            F.expr("sum(if(reads, count, 0)) AS readable"),
            F.expr("sum(if(offender IS NOT NULL, count, 0)) AS unreadable"),
            F.expr(
                "min(if(offender IS NOT NULL, struct(-count, offender), NULL)).offender AS top_unreadable"
            ),
        )
    )
