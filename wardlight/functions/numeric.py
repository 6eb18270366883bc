"""Ratio and rounding functions that follow the reporting rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, log1p, rint, signum, try_divide


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a computed double to ``decimals`` places using half-even rounding.

    Accumulated floating-point error is removed first so that it cannot affect tie-breaking.
    """
    return rint(F.round(value * 10**decimals, 8)) / 10**decimals


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the ratio of two counts, rounded half to even, or null if the denominator is 0.

    Scaling the integer before dividing keeps a tie such as 0.0005 exact, whereas scaling the
    quotient would introduce floating-point error.
    """
    return rint(try_divide(numerator * 10**decimals, denominator)) / 10**decimals


def magnitude_bin(value: Column, resolution: int = 1024) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in ``value``.

    Bins are about ``(1 + |value|) / resolution`` wide, so a bounded number of bins covers any
    range of values without scanning the data first.
    """
    return floor(signum(value) * log1p(F.abs(value)) * resolution)
