"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, tagging each row with its source name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_variants(*variants: Mapping[str, Column | str | int | None]) -> Column:
    """Build a generator column that explodes each row into one row per variant, in a single scan.

    Variants map the same output names, in the same order, to columns or constants.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return inline(array(*structs))


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown for later filters on them.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot inline the output of a generator, so the columns are wrapped in one.
    """
    return df.select(
        *[name for name in df.columns if name not in columns], explode_variants(columns)
    )


def constant_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literal rows without starting Python workers."""
    arrays = [
        lit(list(values)).alias(name)
        for name, values in zip(columns, zip(*rows), strict=True)
    ]
    return spark.range(0, 1, 1, 1).select(inline(arrays_zip(*arrays)))


def row_counts(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return each table's name (in ``label_col``) and ``row_count``, including empty tables."""
    return stack(
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()},
        label_col,
    )
