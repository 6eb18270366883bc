"""File formats for saved tables: Parquet, and a CSV dialect that round-trips losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("parquet", "csv")

HIGH_COMPRESSION_CODEC = "zstd"
"""Codec for Parquet tables that consist mostly of string ids, which Snappy compresses poorly."""

# RFC 4180 quoting. Null is an empty field and the empty string is "". With the default lineSep and
# charToEscapeQuoteEscaping, the reader would alter CR and NUL characters inside quoted fields.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def write_files(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new directory, one file per task and partition."""
    if file_format not in FORMATS:
        raise ValueError(f"Unknown format {file_format!r}; choose from {FORMATS}")
    options = _CSV_DIALECT if file_format == "csv" else {}
    df.write.save(
        path, format=file_format, partitionBy=list(partition_by) or None, **options
    )


def read_files(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read files written by :func:`write_files` with an explicit schema."""
    reader = spark.read.schema(schema).format(file_format)
    if file_format == "csv":
        # Spark reads any field equal to nullValue as null, even if quoted. With a sentinel that never
        # occurs in the data, only unquoted empty fields become null and "" stays an empty string.
        reader = reader.options(
            **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
        )
    return reader.load(list(paths))
