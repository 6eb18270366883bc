"""Running totals, row numbers and lagged values for data too large to sort in one task.

A window over a whole table, or over a hot key, sorts all of its rows in a single task. These
operators split the sort order into blocks, process the blocks in parallel, and compute offsets
from a single summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from wardlight.functions.numeric import magnitude_bin
from wardlight.operators.joins import join_null_safe
from wardlight.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def with_running_totals(
    df: DataFrame, keys: Sequence[str], value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_below`` and ``<column>_total`` for each column in ``sum_cols``.

    ``df`` must have one row per key and non-null numeric ``value_col``. ``_below`` sums the column
    over the key's rows with lower values, and ``_total`` over all of the key's rows.
    """
    with_blocks = df.withColumn("_block", magnitude_bin(col(value_col)))
    block_keys = [*keys, "_block"]

    key_window = Window.partitionBy(*keys)
    block_window = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets = (
        with_blocks.groupBy(*block_keys)
        .agg(*[F.sum(c).alias(c) for c in sum_cols])
        .select(
            *block_keys,
            *[
                (F.sum(c).over(block_window) - col(c)).alias(f"{c}_below")
                for c in sum_cols
            ],
            *[F.sum(c).over(key_window).alias(f"{c}_total") for c in sum_cols],
        )
    )

    row_window = (
        Window.partitionBy(*block_keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        f"{c}_below": col(f"{c}_below") + F.sum(c).over(row_window) - col(c)
        for c in sum_cols
    }
    return (
        join_null_safe(with_blocks, offsets, block_keys)
        .withColumns(prefix_sums)
        .drop("_block")
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order_by``, which must have no ties.

    The rows are range-partitioned, numbered within each partition and materialized, which pins the
    sampled range bounds. Only the partition sizes are collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_row": monotonically_increasing_id().bitwiseAND(
                    _ROW_IN_PARTITION_MASK
                ),
            }
        )
    )
    offset_expr = f"{start}L"
    if len(partitioned.inputFiles()) > 1:
        sizes = dict(partitioned.groupBy("_range").count().collect())
        offsets = accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))),
            initial=start,
        )
        offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return partitioned.withColumn(name, expr(f"{offset_expr} + _row")).drop(
        "_range", "_row"
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` for each column, equivalent to ``lag`` per key but safe for skewed keys."""
    numbered = with_position(df, [*keys, *order_by], "_position")
    lagged = numbered.select(
        *keys,
        (col("_position") + 1).alias("_position"),
        *[col(name).alias(f"previous_{name}") for name in columns],
    )
    return join_null_safe(numbered, lagged, ["_position", *keys], "left").drop(
        "_position"
    )
