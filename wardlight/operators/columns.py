"""Conform a table with arbitrary headers to a standard set of columns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlight.exports import ExportSchema
from wardlight.functions.csv_text import normalise_column_name


def normalise_headers(df: DataFrame) -> DataFrame:
    """Normalise all column names. Raise ``ValueError`` if this produces duplicate names."""
    names = [normalise_column_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns normalise to the same name: {duplicates}")
    return df if names == df.columns else df.toDF(*names)


def with_standard_columns(df: DataFrame, export: ExportSchema) -> DataFrame:
    """Ensure a DataFrame with normalised headers has every standard column of ``export``.

    Each column is resolved from its highest-priority name in ``df``, or added as null if none is
    present. Other columns, including unused aliases, pass through unchanged.
    """
    input_cols = set(df.columns)
    for column in export.columns:
        source = next(
            (name for name in export.names_of(column) if name in input_cols), None
        )
        if source is None:
            df = df.withColumn(column, lit(None).cast("string"))
        elif source != column:
            df = df.withColumnRenamed(source, column)
    return df
