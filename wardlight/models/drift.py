"""No-show model drift: backtest each year's model on every month from that year onward."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlight.functions.dates import to_utc_date, year_month
from wardlight.models.features import FEATURES, LABEL, model_rows, unit_weight_examples
from wardlight.models.no_show import NoShowModel
from wardlight.operators.classification import calibration, roc_auc
from wardlight.operators.frames import union_all
from wardlight.session import run_concurrently
from wardlight.sources.scratch import materialize

_KEYS = ["model_year", "year_month", "training_rows"]


def _training_sizes(df: DataFrame) -> dict[int, int]:
    """Map each year to the row count of all prior years, skipping years whose history lacks either class.

    The collect is safe because it returns only one row per calendar year.
    """
    sizes, prior_counts = {}, Counter()
    for year, n_missed, n_attended in sorted(
        df.groupBy("year").agg(F.sum(LABEL), F.sum(1 - col(LABEL))).collect()
    ):
        if prior_counts["missed"] and prior_counts["kept"]:
            sizes[year] = int(prior_counts.total())
        prior_counts.update(missed=n_missed, kept=n_attended)
    return sizes


def monthly_drift(appointments: DataFrame) -> DataFrame:
    """Compute AUC and calibration per ``model_year`` and month, training each model on all prior years.

    ``calibration_error`` is the expected calibration error: the absolute difference between predicted and
    observed rates in ten equal-width probability bins, weighted by each bin's appointment count that month.
    """
    day = to_utc_date(col("appointmentday"))
    dated_df = model_rows(appointments).where("appointmentday IS NOT NULL")
    df = materialize(
        dated_df.select(
            F.year(day).alias("year"),
            year_month(day).alias("year_month"),
            *FEATURES,
            LABEL,
        )
    )

    def format_scores(scored: DataFrame, year: int, n_train: int) -> DataFrame:
        return scored.selectExpr(
            f"{year}L", "year_month", f"{n_train}L", LABEL, "probability"
        ).toDF(*_KEYS, LABEL, "p")

    def fit_and_score(year: int, n_train: int) -> DataFrame:
        model = NoShowModel.fit_examples(
            unit_weight_examples(df.where(f"year < {year}"))
        )
        return format_scores(model.score(df.where(f"year >= {year}")), year, n_train)

    jobs = {
        year: partial(fit_and_score, year, n_train)
        for year, n_train in _training_sizes(df).items()
    }
    empty_scores = format_scores(df.limit(0).withColumn("probability", lit(0.0)), 0, 0)
    scores = materialize(
        union_all([empty_scores, *run_concurrently(df.sparkSession, jobs).values()])
    )

    def weighted_mean_sql(expr: str) -> str:
        return f"sum(row_count * {expr}) / sum(row_count)"

    monthly_metrics = (
        calibration(scores, "p", LABEL, keys=_KEYS)
        .groupBy(*_KEYS)
        .agg(
            F.sum("row_count").alias("appointments"),
            F.expr(weighted_mean_sql("observed_rate")).alias("no_show_rate"),
            F.expr(weighted_mean_sql("mean_probability")).alias("mean_probability"),
            F.expr(weighted_mean_sql("abs(mean_probability - observed_rate)")).alias(
                "calibration_error"
            ),
        )
    )
    return monthly_metrics.join(
        roc_auc(scores, "p", LABEL, _KEYS).select(*_KEYS, "auc"), _KEYS
    )
