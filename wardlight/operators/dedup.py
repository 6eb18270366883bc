"""Deduplication operators that keep the first occurrence. All treat nulls as equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, sha2, struct, to_json, unhex, when

from wardlight.operators.joins import join_null_safe


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, using one shuffle.

    Spark plans this filter as a partial ``WindowGroupLimit`` before the exchange: each task
    emits one row per key, so a hot key is reduced before it is shuffled. Unlike ``min_by``
    over a struct, this still lets Spark prune unused columns from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def deduplicate_rows(
    df: DataFrame,
    columns: Sequence[str],
    order_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the minimum ``order_col`` and that row's ``extra_cols``."""
    agg_exprs = [
        F.min(order_col).alias(order_col),
        *[min_by(name, order_col).alias(name) for name in extra_cols],
    ]
    return df.groupBy(*columns).agg(*agg_exprs).select(order_col, *extra_cols, *columns)


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a non-null, 32-byte SHA-256 hash of ``columns`` for testing row equality."""
    # Adding 0 turns -0.0 into 0.0.
    values = [
        (col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in df[list(columns)].dtypes
    ]
    json_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return unhex(sha2(to_json(struct(*values), json_options), 256))


def first_record_changes(
    existing: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the incoming rows to upsert: those with a new key or that sort before the existing row.

    Both sides must be unique on ``keys``, which rules out key skew. The added struct ``previous``
    holds the ``order_by`` and ``extra_cols`` values of the row being replaced, and is null for
    a new key.
    """
    previous = struct(*order_by, *extra_cols).alias("previous")
    if existing is None:
        return incoming.withColumn("previous", when(lit(False), previous))
    precedes_existing = struct(*order_by) < struct(
        *[col("previous")[name].alias(name) for name in order_by]
    )
    joined = join_null_safe(incoming, existing.select(*keys, previous), keys, "left")
    return joined.where(col("previous").isNull() | precedes_existing)
