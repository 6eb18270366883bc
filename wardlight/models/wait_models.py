"""Per-neighbourhood logistic regression of no-shows on waiting days."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from wardlight.functions.clinical import outpatient_label

_SCHEMA = "neighbourhood string, appointments bigint, no_shows bigint, intercept double, slope double"


def neighbourhood_wait_models(appointments: DataFrame) -> DataFrame:
    """Estimate each neighbourhood's no-show odds at zero waiting days and its odds ratio per day.

    Both are null if there is no finite fit, which happens when the waiting times of missed and
    attended appointments do not overlap. Appointments are pre-aggregated by waiting days. The
    counts are sufficient statistics and the date range bounds their number, so even the largest
    neighbourhood fits in a small array.
    """
    counts = (
        appointments.where("no_show_flag IS NOT NULL AND waitingdays IS NOT NULL")
        .groupBy(
            outpatient_label("neighbourhood").alias("neighbourhood"), "waitingdays"
        )
        .agg(
            count("*").alias("appointments"),
            expr("count_if(no_show_flag = 1) AS no_shows"),
        )
    )
    fits = counts.groupBy("neighbourhood").applyInArrow(_make_group_fitter(), _SCHEMA)
    return fits.selectExpr(
        "neighbourhood",
        "appointments",
        "no_shows",
        "exp(intercept) AS base_odds",
        "exp(slope) AS odds_ratio_per_day",
    )


def _make_group_fitter(
    max_iterations: int = 200, tolerance: float = 1e-20
) -> Callable[[pa.Table], pa.Table]:
    """Build the per-group fit function. Closures are pickled by value, so executors do not need this package."""

    def solve_newton(
        days: np.ndarray, trials: np.ndarray, no_shows: np.ndarray
    ) -> tuple[float, float]:
        def loss(logit: np.ndarray) -> float:
            return no_shows @ np.logaddexp(0, -logit) + (
                trials - no_shows
            ) @ np.logaddexp(0, logit)

        intercept = np.log(no_shows.sum() / (trials - no_shows).sum())
        slope = 0.0
        for _ in range(max_iterations):
            logit = intercept + slope * days
            probability = np.exp(-np.logaddexp(0, -logit))
            complement = np.exp(-np.logaddexp(0, logit))
            weight = trials * probability * complement
            residual = no_shows * complement - (trials - no_shows) * probability
            # Centring on the weighted mean wait decouples the intercept and slope equations.
            centre = np.average(days, weights=weight)
            slope_step = residual @ (days - centre) / (weight @ (days - centre) ** 2)
            intercept_step = residual.sum() / weight.sum() - slope_step * centre
            logit_step = intercept_step + slope_step * days
            step_size = 1.0
            while loss(logit + step_size * logit_step) > loss(logit) * (1 + 1e-12):
                step_size /= 2
            intercept = intercept + step_size * intercept_step
            slope = slope + step_size * slope_step
            if np.average(logit_step**2, weights=weight) < tolerance:
                break
        return intercept, slope

    def fit_group(group):
        group = group.sort_by("waitingdays")
        days, trials, no_shows = (
            group[name].to_numpy()
            for name in ("waitingdays", "appointments", "no_shows")
        )
        missed = days[no_shows > 0]
        attended = days[no_shows < trials]
        has_overlap = (
            missed.size
            and attended.size
            and missed[-1] > attended[0]
            and attended[-1] > missed[0]
        )
        intercept, slope = (
            solve_newton(days.astype(float), trials, no_shows)
            if has_overlap
            else (None, None)
        )
        return pa.table(
            {
                "neighbourhood": group["neighbourhood"][:1],
                "appointments": [trials.sum()],
                "no_shows": [no_shows.sum()],
                "intercept": pa.array([intercept], pa.float64()),
                "slope": pa.array([slope], pa.float64()),
            }
        )

    return fit_group
