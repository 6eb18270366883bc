"""Null-safe equi-joins and lookups against dimension tables of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from wardlight.operators.skew import SALT, Salting

BROADCAST_LIMIT_SETTING = "spark.wardlight.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
_STREAM_SLICES = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"`{key}` <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a table to estimate its size and return whether it is within the broadcast limit.

    The planner relies on file sizes, which underestimate tables that compress well.
    """
    varlen = [f"`{name}`" for name, dtype in df.dtypes if dtype in ("string", "binary")]
    varlen += [
        f"to_json(`{name}`)"
        for name, dtype in df.dtypes
        if dtype.startswith(("struct", "array", "map"))
    ]
    row_bytes = " + ".join(
        [
            f"{8 * (len(df.columns) + 1)}L",
            *[f"coalesce(octet_length({col}), 0)" for col in varlen],
        ]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[
        0
    ] <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table :func:`fits_broadcast`, and a sort-merge join otherwise."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def join_dimension(
    facts: DataFrame, dimension: DataFrame, join_key: str, *, small: bool | None = None
) -> DataFrame:
    """Left-join facts to a dimension that is unique on ``join_key``, keeping every fact exactly once.

    A dimension that :func:`fits_broadcast` is broadcast. A larger one uses a sort-merge join, with
    the facts' hot keys salted. A stream cannot be sampled, so all of its keys are salted.
    Both sides are read more than once, so pass materialized tables.

    Args:
        small: The result of :func:`fits_broadcast`, if the caller has already computed it.
    """
    if fits_broadcast(dimension) if small is None else small:
        return facts.join(broadcast(dimension), join_key, "left")
    salting = (
        Salting(lit(_STREAM_SLICES))
        if facts.isStreaming
        else Salting.measure(facts, join_key)
    )
    salted_dimension = salting.replicate(dimension).hint("merge")
    return (
        salting.scatter(facts)
        .join(salted_dimension, [join_key, SALT], "left")
        .drop(SALT)
    )
