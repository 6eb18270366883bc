"""Random samples, splits and folds of exact sizes, without sorting or shuffling the rows.

Each row's random draw is a hash of its unique id and the seed, so results are independent of storage
layout and stable across task retries. Sampling k rows then means finding the k-th smallest draw with
progressively finer histograms. The input is read twice, so pass a materialized table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    when,
    xxhash64,
)

from wardlight.sources.scratch import cached

DEFAULT_SEED = 42

# Each histogram resolves 12 more bits of a 64-bit draw, so it returns at most 4,096 counts per cutoff.
_SHIFTS = (52, 40, 28, 16, 4, 0)

_Quotas = Callable[[Mapping[bool, int]], Mapping[bool, Sequence[int]]]
_Histogram = Sequence[tuple[bool, int, int]]


@dataclass
class _CutoffSearch:
    """Search state for a stratum's cutoff: ``needed`` draws remain to be selected between ``low`` and ``high``."""

    stratum: bool
    needed: int
    low: int = -(2**63)
    high: int = 2**63 - 1
    found: bool = False

    def narrow(self, histogram: _Histogram, shift: int) -> None:
        """Narrow the search range to the bucket that contains the cutoff. ``histogram`` must be sorted."""
        for stratum, bucket, count in histogram:
            if stratum != self.stratum or not self.low <= bucket << shift <= self.high:
                continue
            if count >= self.needed:
                self.low, self.high = bucket << shift, ((bucket + 1) << shift) - 1
                self.found = count == self.needed
                return
            self.needed -= count

    def includes(self, draw: Column) -> Column:
        return draw <= self.high if self.needed else lit(False)


def _histogram(draws: DataFrame, shift: int) -> _Histogram:
    return sorted(draws.groupBy("stratum", shiftright("draw", shift)).count().collect())


def _filter_unresolved_draws(
    draws: DataFrame, cutoffs: Sequence[_CutoffSearch]
) -> DataFrame:
    return draws.where(
        " OR ".join(
            f"draw BETWEEN {cutoff.low} AND {cutoff.high}" for cutoff in cutoffs
        )
    )


def _narrow_cutoffs(
    cutoffs: Sequence[_CutoffSearch], histogram: _Histogram, shift: int
) -> list[_CutoffSearch]:
    """Narrow each unresolved cutoff in place and return those that remain unresolved."""
    for cutoff in cutoffs:
        if not cutoff.found:
            cutoff.narrow(histogram, shift)
    return [cutoff for cutoff in cutoffs if not cutoff.found]


def _build_quota_conditions(
    df: DataFrame, id_col: str, seed: int, stratum: Column, quota_fn: _Quotas
) -> list[Column]:
    """Build predicates that each select an exact number of rows from both strata of a boolean column.

    ``quota_fn`` maps the stratum sizes to a list of target row counts per stratum.
    """
    draw = xxhash64(lit(seed), id_col)
    draws = df.select(stratum.alias("stratum"), draw.alias("draw"))
    coarsest_shift, *finer_shifts = _SHIFTS
    histogram = _histogram(draws, coarsest_shift)
    sizes = {
        s: sum(count for bucket_stratum, _, count in histogram if bucket_stratum == s)
        for s in (False, True)
    }
    cutoffs = {
        s: [_CutoffSearch(s, n, found=n == 0) for n in quotas]
        for s, quotas in quota_fn(sizes).items()
    }

    if pending := _narrow_cutoffs(
        cutoffs[False] + cutoffs[True], histogram, coarsest_shift
    ):
        with cached(_filter_unresolved_draws(draws, pending)) as candidates:
            for shift in finer_shifts:
                pending = _narrow_cutoffs(
                    pending,
                    _histogram(_filter_unresolved_draws(candidates, pending), shift),
                    shift,
                )
                if not pending:
                    break
            else:
                raise ValueError(
                    f"Cannot draw an exact number of rows: {id_col!r} is not unique"
                )
    return [
        when(stratum, positive.includes(draw)).otherwise(negative.includes(draw))
        for negative, positive in zip(cutoffs[False], cutoffs[True], strict=True)
    ]


def exact_samples(
    df: DataFrame, id_col: str, sizes: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement for each size, or all rows if there are fewer.

    The samples are nested: each contains the smaller ones.
    """

    def compute_quotas(stratum_sizes: Mapping[bool, int]) -> dict[bool, list[int]]:
        return {
            stratum: [min(size, n) for size in sizes]
            for stratum, n in stratum_sizes.items()
        }

    conditions = dict(
        zip(
            sizes,
            _build_quota_conditions(df, id_col, seed, lit(True), compute_quotas),
            strict=True,
        )
    )
    memberships = array(
        *[
            when(in_sample, lit(size).cast("long"))
            for size, in_sample in conditions.items()
        ]
    )
    exploded = df.where(conditions[max(sizes)]).select(
        explode(memberships).alias("sample_size"), "*"
    )
    return exploded.where("sample_size IS NOT NULL")


def stratified_split(
    df: DataFrame,
    id_col: str,
    label_col: str,
    test_share: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for ``test_share`` of the rows, rounded up, and ``train`` for the rest.

    Test rows are allocated to classes 0 and 1 of ``label_col`` in proportion to class size. Any
    remaining row goes to the class with the larger remainder, or to class 0 on a tie.
    """
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")

    def compute_quotas(stratum_sizes: Mapping[bool, int]) -> dict[bool, list[int]]:
        total = sum(stratum_sizes.values())
        test_size = math.ceil(total * Fraction(str(test_share)))
        positives, remainder = divmod(test_size * stratum_sizes[True], max(total, 1))
        positives += 2 * remainder > total
        return {False: [test_size - positives], True: [positives]}

    [is_test] = _build_quota_conditions(
        df, id_col, seed, col(label_col).eqNullSafe(1), compute_quotas
    )
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def stratified_folds(
    df: DataFrame, id_col: str, label_col: str, folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 1 to ``folds``. Within each class of ``label_col``, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError("There must be at least two folds")

    def compute_quotas(stratum_sizes: Mapping[bool, int]) -> dict[bool, list[int]]:
        return {
            stratum: [n * fold // folds for fold in range(1, folds)]
            for stratum, n in stratum_sizes.items()
        }

    conditions = _build_quota_conditions(
        df, id_col, seed, col(label_col).eqNullSafe(1), compute_quotas
    )
    fold_number = coalesce(
        *[when(condition, fold) for fold, condition in enumerate(conditions, 1)],
        lit(folds),
    )
    return df.withColumn("fold", fold_number.cast("long"))
