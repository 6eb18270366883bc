"""Logistic regression with standard errors, for numeric features and two categorical features of any cardinality.

Each Newton step is one Spark aggregation that sums the gradient and Fisher information per pair of
levels. A category's levels are mutually exclusive, so their block of the information matrix is
diagonal. Eliminating the higher-cardinality category leaves a small dense system (the Schur
complement), whose inverse also gives every variance. MLlib only provides standard errors for up to
4,096 features.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, lit

from wardlight.operators.frames import with_pushdown_barrier
from wardlight.sources.scratch import cached

CERTAIN_LOGIT = 30.0
"""Finite substitute for infinite log-odds. Gives a probability within about 1e-13 of 0 or 1."""

_MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 1e-8
_MAX_LEVEL_STEP = 4.0
_SINGULARITY_TOLERANCE = 1e-11
_TINY = 1e-300


@dataclass(frozen=True)
class LogisticFit:
    """Estimates by vector index. NaN marks a constant feature or an undefined standard error."""

    intercept: float
    coefficients: np.ndarray
    standard_errors: np.ndarray


class _NewtonStep(NamedTuple):
    """Loss, Newton direction, expected gain and variances, evaluated at one set of coefficients."""

    loss: float
    direction: np.ndarray
    gain: float
    variances: np.ndarray
    centres: np.ndarray


@dataclass(frozen=True)
class _DesignMatrix:
    """Cached examples. ``numbers`` maps vector indexes to numeric columns; the intercept is the last coefficient."""

    examples: DataFrame
    numbers: dict[int, str]
    levels: Sequence[str]
    penalty: float

    def _sums(
        self, coefficients: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the level index pairs (-1 for null) and each pair's summed loss, residuals and information."""
        # Pass the values as columns rather than literals so that every iteration reuses the same compiled code.
        arrays = {"effects": coefficients, "centres": centres}
        param_cols = {
            name: from_json(lit(json.dumps(list(array))), "array<double>")
            for name, array in arrays.items()
        }
        terms = [
            f"{name} * effects[{index}]"
            for index, name in {**self.numbers, len(coefficients) - 1: "1"}.items()
        ]
        terms += [f"coalesce(effects[int({level})], 0D)" for level in self.levels]
        margins = with_pushdown_barrier(self.examples, **param_cols).selectExpr(
            *self.levels,
            *[
                f"{name} - centres[{position}] AS {name}"
                for position, name in enumerate(self.numbers.values())
            ],
            "weight",
            "2 * label - 1 AS sign",
            f"sign * ({' + '.join(terms)}) AS margin",
            "1 / (1 + exp(margin)) AS miss",
        )
        contributions = with_pushdown_barrier(
            margins,
            loss=expr("weight * (greatest(-margin, 0) + log1p(exp(-abs(margin))))"),
            residual=expr("weight * sign * miss"),
            spread=expr("weight * miss * (1 - miss)"),
        )
        columns = [*self.numbers.values(), "1"]
        products = ["loss", *(f"residual * {column}" for column in columns)]
        products += [
            f"spread * {columns[i]} * {columns[j]}"
            for i, j in zip(*np.tril_indices(len(columns)))
        ]
        sums = expr(f"array({', '.join(f'sum({product})' for product in products)})")
        *pairs, totals = contributions.groupBy(*self.levels).agg(sums).toArrow().columns
        return np.array([level.fill_null(-1).to_numpy() for level in pairs]), np.vstack(
            totals.to_numpy()
        )

    def step(self, coefficients: np.ndarray, centres: np.ndarray) -> _NewtonStep:
        """Compute a Newton step in one pass over the examples.

        Numeric features are centred on their information-weighted means to keep the sums precise despite outliers.
        """
        pairs, sums = self._sums(coefficients, centres)
        fixed = [*self.numbers, len(coefficients) - 1]
        size = len(self.numbers) + 1
        residuals = sums[:, 1 : size + 1]
        intercept_info = sums[:, -size:]

        # Each level's row holds its residual, then its information entries for each numeric feature and the intercept.
        by_level = np.zeros((len(coefficients), size + 1))
        for indexes in pairs:
            np.add.at(
                by_level,
                indexes[indexes >= 0],
                np.column_stack([residuals[:, -1], intercept_info])[indexes >= 0],
            )
        penalties = np.append(np.full(len(coefficients) - 1, self.penalty), 0)
        gradient = by_level[:, 0] - penalties * coefficients
        gradient[fixed] += residuals.sum(axis=0)

        pair_narrow, pair_wide = sorted(
            pairs, key=lambda indexes: len(np.unique(indexes))
        )
        narrow, wide = (
            np.unique(indexes[indexes >= 0]) for indexes in (pair_narrow, pair_wide)
        )
        dense = np.append(fixed, narrow)
        both = (pairs >= 0).all(axis=0)
        lower = np.diag(np.append(np.zeros(size), by_level[narrow, -1]))
        lower[np.tril_indices(size)], lower[size:, :size] = (
            sums[:, size + 1 :].sum(axis=0),
            by_level[narrow, 1:],
        )
        dense_block = lower + np.tril(lower, -1).T + np.diag(penalties[dense])
        cross_block = np.pad(by_level[wide, 1:], ((0, 0), (0, len(narrow))))
        cross_block[
            np.searchsorted(wide, pair_wide[both]),
            size + np.searchsorted(narrow, pair_narrow[both]),
        ] = sums[both, -1]
        diagonal = by_level[wide, -1] + self.penalty + _TINY

        multipliers = cross_block / diagonal[:, None]
        inverse, is_full_rank = _invert(
            dense_block - cross_block.T @ multipliers,
            np.sqrt(np.diag(dense_block) + _TINY),
        )
        direction = np.zeros(len(coefficients))
        variances = np.full(len(coefficients), np.nan)
        direction[dense] = inverse @ (gradient[dense] - multipliers.T @ gradient[wide])
        direction[wide] = gradient[wide] / diagonal - multipliers @ direction[dense]
        if is_full_rank:
            variances[dense], variances[wide] = np.diag(inverse), 1 / diagonal + (
                multipliers @ inverse * multipliers
            ).sum(axis=1)
        gain = gradient @ direction
        loss = sums[:, 0].sum() + penalties @ coefficients**2 / 2
        direction[-1] -= centres @ direction[fixed[:-1]]
        info_totals = intercept_info.sum(axis=0)
        return _NewtonStep(
            loss,
            direction,
            gain,
            variances[:-1],
            centres + info_totals[:-1] / (info_totals[-1] + _TINY),
        )


def _invert(matrix: np.ndarray, scales: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the pseudo-inverse of an information matrix and whether the matrix has full rank."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix / scales / scales[:, None])
    is_nonzero = eigenvalues > _SINGULARITY_TOLERANCE
    eigenvectors = eigenvectors[:, is_nonzero] / scales[:, None]
    return eigenvectors / eigenvalues[is_nonzero] @ eigenvectors.T, is_nonzero.all()


def fit_logistic(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    level_cols: Sequence[str],
    num_features: int,
    ridge: float = 0.0,
) -> LogisticFit:
    """Fit by maximum likelihood, with an intercept, on examples with a ``label`` and a frequency ``weight``.

    Standard errors are defined only if the estimate is unpenalised, unique and finite. Under class
    separation, the loss plateaus while the variances keep growing with each iteration.

    Args:
        numeric_cols: Standardised columns, which come first among the ``num_features`` vector indexes.
        level_cols: Two columns with the vector index of an example's level, or null for a baseline.
        ridge: L2 strength. Adds this times half the sum of squared coefficients to the mean loss.
    """
    all_nan = np.full(num_features, np.nan)
    with cached(examples.select(*numeric_cols, *level_cols, "label", "weight")) as df:
        varies_exprs = [f"min({name}) < max({name})" for name in numeric_cols]
        seen_expr = (
            f"concat({', '.join(f'collect_set({level})' for level in level_cols)})"
        )
        positives, total, seen, *varies = df.selectExpr(
            "sum(weight * label)", "sum(weight)", seen_expr, *varies_exprs
        ).first()
        if not total:
            return LogisticFit(0.0, all_nan, all_nan)
        if positives in (0, total):
            return LogisticFit(
                CERTAIN_LOGIT if positives else -CERTAIN_LOGIT, all_nan, all_nan
            )

        design = _DesignMatrix(
            df,
            {i: name for i, name in enumerate(numeric_cols) if varies[i]},
            level_cols,
            ridge * total,
        )
        coefficients = np.append(
            np.zeros(num_features), math.log(positives / (total - positives))
        )
        previous = step = design.step(coefficients, np.zeros(len(design.numbers)))
        step_size = 1.0
        for _ in range(_MAX_PASSES):
            if step.gain * step_size < _CONVERGENCE_TOLERANCE:
                break
            step_size = min(
                step_size,
                _MAX_LEVEL_STEP
                / np.abs(step.direction[len(numeric_cols) : -1]).max(initial=_TINY),
            )
            candidate = design.step(
                coefficients + step_size * step.direction, step.centres
            )
            if candidate.loss <= step.loss * (1 + 1e-12):
                coefficients, previous, step, step_size = (
                    coefficients + step_size * step.direction,
                    step,
                    candidate,
                    1.0,
                )
            else:
                step_size /= 4

    converged = step.gain < _CONVERGENCE_TOLERANCE and np.allclose(
        step.variances, previous.variances, 0.2, 0, equal_nan=True
    )
    coefficients = coefficients + step.direction if converged else coefficients
    estimates = np.where(
        np.isin(np.arange(num_features), [*design.numbers, *seen]),
        coefficients[:-1],
        np.nan,
    )
    return LogisticFit(
        float(coefficients[-1]),
        estimates,
        np.sqrt(step.variances) if converged and not ridge else all_nan,
    )
