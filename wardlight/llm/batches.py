"""Run Arrow and NumPy code on text inside Spark tasks, in batches of a few megabytes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 1024 * 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitise_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    total_bytes = end_offsets.max(initial=1)
    split_points = (
        np.flatnonzero(
            np.diff(
                (end_offsets - 1) * round(total_bytes / target_bytes) // total_bytes
            )
        )
        + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
        if stop > start
    )


class OutputSchema:
    """A task's output schema in both Spark and Arrow form. Construction requires an active SparkSession."""

    def __init__(self, fields: str):
        self.spark = StructType.fromDDL(fields)
        self.arrow = to_arrow_schema(self.spark)

    def batch(self, *columns: Sequence) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, self.arrow, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=self.arrow)

    def table(self, *columns: Sequence) -> pa.Table:
        return pa.Table.from_batches([self.batch(*columns)])


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's type as a DDL string, for use in an :class:`OutputSchema`."""
    return df.select(column).dtypes[0][1]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as each batch has several copies in off-heap memory."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: OutputSchema,
) -> DataFrame:
    """Apply ``mapInArrow`` with a capped batch size, for DataFrames that may have large rows."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema.spark)


def annotate(
    docs: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Iterable[Sequence]],
    fields: str,
) -> DataFrame:
    """Add the columns in ``fields`` without a shuffle, replacing existing columns with the same names.

    ``func`` receives a batch of non-null texts and returns one sequence per field. Only the text
    column is sent to Python, and only once, even if downstream steps filter on the new columns.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    schema = OutputSchema(fields)

    @arrow_udf(schema.spark)
    def compute_annotations(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                schema.batch(*func(texts[rows])).to_struct_array()
                for rows in slices(texts)
            ]
        )

    temp_col = f"_{uuid.uuid4().hex}"
    annotated_df = docs.withColumn(
        temp_col, explode(array(compute_annotations(sanitise_text(text_col))))
    )
    return annotated_df.withColumns(
        {name: col(temp_col)[name] for name in schema.spark.names}
    ).drop(temp_col)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack ``values`` into one binary value per pair of consecutive ``bounds``, so Spark need not parse them."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def squeeze(values: np.ndarray) -> bytes:
    """Compress an array of mostly small numbers with zstd, after grouping bytes by significance (byte shuffle)."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress_array(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decompress one or more blobs produced by :func:`squeeze` into a single array."""
    itemsize = np.dtype(dtype).itemsize
    planes = [
        np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(itemsize, -1)
        for blob in blobs.to_pylist()
    ]
    return np.frombuffer(np.hstack(planes).T.tobytes(), dtype)


def with_compressed_text(df: DataFrame, text_col: str) -> DataFrame:
    """Compress each text before a shuffle, as the default codec compresses prose poorly. Nulls become empty text."""

    def compress(texts: pa.Array) -> list[list[bytes]]:
        return [
            list(
                map(
                    zstandard.ZstdCompressor(1).compress,
                    texts.cast(pa.binary()).to_pylist(),
                )
            )
        ]

    return annotate(df, text_col, compress, f"`{text_col}` binary")


def decompressed_texts(blobs: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Decompress blobs produced by :func:`with_compressed_text` into strings."""
    return pa.array(
        list(map(zstandard.ZstdDecompressor().decompress, blobs.to_pylist())),
        pa.string(),
    )
