"""Exact quantiles, densities and histograms, computed from counts per distinct value.

Counting first greatly reduces day-valued data through map-side aggregation. Unlike ``percentile``,
no step buffers all of a group's values in one task, so this also scales to continuous data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, percentile_approx, when

from wardlight.operators.frames import named
from wardlight.operators.joins import join_null_safe
from wardlight.operators.ordering import with_running_totals

# Densities below this are shown as 0; they are rounding noise from the kernel's far tail.
_NEGLIGIBLE_DENSITY = 1e-100


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return one row per key and value, with the row count (or the sum of ``weight``) as ``n``."""
    return df.groupBy(*keys, value_col).agg(
        (F.sum(weight) if weight else count("*")).alias("n")
    )


def _moments(value_col: str) -> list[Column]:
    return [
        F.sum("n").alias("count"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
        expr(f"sum(`{value_col}` * n) / sum(n)").alias("mean"),
    ]


def describe(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``count``, ``min``, ``max``, ``mean`` and the named quantiles per key from :func:`value_counts`.

    Quantile p of n sorted values lies at zero-based position p(n - 1) and is interpolated
    linearly between its two neighbours. Values must not be null.
    """

    def quantile(p: float) -> Column:
        position = f"{float(p)}D * (n_total - 1)"
        lower = f"max(if(n_below <= floor({position}), `{value_col}`, NULL))"
        upper = f"max(if(n_below <= ceil({position}), `{value_col}`, NULL))"
        return expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")

    ranked = with_running_totals(counts, keys, value_col, ["n"])
    return ranked.groupBy(*keys).agg(
        *_moments(value_col),
        *[quantile(p).alias(name) for name, p in quantiles.items()],
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the exact ``count`` and approximate quantiles per key, each within ``rank_error`` of its true rank."""
    sketch = percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    estimates = [
        col("_sketch")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    summary = df.groupBy(*keys).agg(
        count(value_col).alias("count"), sketch.alias("_sketch")
    )
    return summary.select(*keys, "count", *estimates)


def gaussian_density(
    counts: DataFrame, keys: Sequence[str], value_col: str, points: int = 100
) -> DataFrame:
    """Estimate the kernel density of each key's :func:`value_counts` at evenly spaced points across its range.

    The bandwidth follows Scott's rule. Returns the keys, ``point`` (from 1) and ``x``, plus
    ``density``, which is null for a key whose values are all equal. ``counts`` is read three times.
    """
    with_stats = join_null_safe(
        counts, counts.groupBy(*keys).agg(*_moments(value_col)), keys
    )
    stddev = f"sqrt(try_divide(sum(n * pow(`{value_col}` - mean, 2)), count - 1))"
    bandwidths = with_stats.groupBy(*keys, "count", "min", "max").agg(
        expr(f"if(min < max, nullif({stddev} * pow(count, -0.2D), 0), NULL)").alias(
            "bandwidth"
        )
    )
    kernel = f"exp(-0.5D * pow((x - `{value_col}`) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))"
    density = expr(f"sum({kernel} * n / count)")
    return (
        join_null_safe(counts, bandwidths, keys)
        .withColumn("point", expr(f"explode(sequence(1L, {points}L))"))
        .withColumn(
            "x",
            expr(
                f"if(point = {points}, max, min + (max - min) / {points - 1} * (point - 1))"
            ),
        )
        .groupBy(*keys, "point", "x")
        .agg(
            when(density < _NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density")
        )
    )


def day_histogram(
    df: DataFrame, days_col: str, classes: Mapping[str, Column], bins: int
) -> DataFrame:
    """Count each class of rows in equal-width bins between the minimum and maximum of ``days_col``.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are kept.
    Bins are assigned with integer arithmetic to avoid rounding errors at the edges. The range is
    computed after aggregation, so the global window sees at most one row per distinct value.

    Args:
        days_col: Column holding a whole number of days; rows where it is null are excluded.
        classes: Maps each output count column to the condition it counts.
    """
    global_window = Window.partitionBy()
    per_day = (
        df.where(col(days_col).isNotNull())
        .groupBy(col(days_col).cast("long").alias("days"))
        .agg(*named({name: count_if(condition) for name, condition in classes.items()}))
        .withColumns(
            {
                "low": F.min("days").over(global_window),
                "high": F.max("days").over(global_window),
            }
        )
        .withColumn(
            "own_bin",
            expr(
                f"if(days = high, {bins}, (days - low) * {bins} div (high - low) + 1)"
            ),
        )
    )
    # Explode the minimum value's row across all bins so that empty bins appear in the output.
    exploded_bins = expr(
        f"explode(if(days = low, sequence(1L, {bins}L), array(own_bin)))"
    )
    return (
        per_day.withColumn("bin", exploded_bins)
        .groupBy(
            "bin",
            expr(f"low + (high - low) * (bin - 1) / {bins}").alias("bin_low"),
            expr(f"low + (high - low) * bin / {bins}").alias("bin_high"),
        )
        .agg(
            *[
                expr(f"sum(if(bin = own_bin, `{name}`, 0))").alias(name)
                for name in classes
            ]
        )
    )
