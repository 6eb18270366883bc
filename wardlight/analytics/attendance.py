"""Analyse no-shows and their relationship to waiting time and reminders. Inputs are cleaned appointments.

Descriptive rates count an unknown outcome as attended. Classification metrics exclude
appointments with an unknown outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, count, desc, expr

from wardlight.functions.clinical import age_band, outpatient_label
from wardlight.functions.dates import seconds_between, to_utc_date, year_month
from wardlight.functions.numeric import rounded_ratio
from wardlight.operators import classification
from wardlight.operators.distributions import approximate_quantiles, day_histogram
from wardlight.operators.frames import explode_variants
from wardlight.operators.ordering import with_position

_CLASS_NAMES = {"positives": "no_shows", "negatives": "attenders"}


def no_show_by_cohort(appointments: DataFrame) -> DataFrame:
    """Compute the no-show rate per neighbourhood and age band, ranked by descending rate, then cohort size."""
    cohorts = (
        appointments.groupBy(
            outpatient_label("neighbourhood").alias("neighbourhood"),
            outpatient_label(age_band(col("age"))).alias("age_band"),
        )
        .agg(
            count("*").alias("appointments"),
            expr("count_if(no_show_flag = 1) AS no_shows"),
        )
        .withColumns(
            {
                "no_show_rate": expr("no_shows / appointments"),
                "no_show_rate_pct": rounded_ratio(
                    expr("100 * no_shows"), col("appointments"), 2
                ),
            }
        )
        .drop("no_shows")
    )
    return with_position(
        cohorts,
        [desc("no_show_rate"), desc("appointments"), "neighbourhood", "age_band"],
    )


def waiting_histogram(appointments: DataFrame, bins: int = 49) -> DataFrame:
    """Build histograms of waiting days for attended and no-show appointments, using the same bins."""
    is_no_show = col("no_show_flag").eqNullSafe(1)
    return day_histogram(
        appointments,
        "waitingdays",
        {"attended": ~is_no_show, "no_shows": is_no_show},
        bins,
    )


def sms_reminder_effect(appointments: DataFrame) -> DataFrame:
    """Compare no-show rates with and without an SMS reminder, stratified by waiting days.

    Waiting time is a confounder: reminders are mostly sent for long waits, which already have higher
    no-show rates, so the overall rates would make reminders look harmful.
    """
    sms_conditions = {"with_sms": "sms_received = 1", "without_sms": "sms_received = 0"}
    return (
        appointments.where(
            "waitingdays IS NOT NULL AND (sms_received = 0 OR sms_received = 1)"
        )
        .groupBy("waitingdays")
        .agg(
            *[
                expr(f"count_if({condition})").alias(name)
                for name, condition in sms_conditions.items()
            ],
            *[
                expr(
                    f"avg(if({condition}, int(no_show_flag <=> 1), NULL)) AS rate_{name}"
                )
                for name, condition in sms_conditions.items()
            ],
        )
        .withColumn("rate_difference", expr("rate_with_sms - rate_without_sms"))
    )


def _group_by_department_and_day(appointments: DataFrame) -> GroupedData:
    return appointments.where("appointmentday IS NOT NULL").groupBy(
        outpatient_label("neighbourhood").alias("department_name"),
        to_utc_date(col("appointmentday")).alias("date"),
    )


def daily_attendance(appointments: DataFrame) -> DataFrame:
    """Count appointments known to be ``attended`` per ``department_name`` and UTC ``date``, omitting days with none."""
    return _group_by_department_and_day(appointments.where("no_show_flag = 0")).agg(
        count("*").alias("attended")
    )


def _lead_times(appointments: DataFrame) -> DataFrame:
    return appointments.where(
        "scheduledday IS NOT NULL AND appointmentday IS NOT NULL"
    ).select(
        outpatient_label("neighbourhood").alias("neighbourhood"),
        year_month(to_utc_date(col("appointmentday"))).alias("year_month"),
        seconds_between(col("scheduledday"), col("appointmentday")).alias(
            "lead_seconds"
        ),
        "no_show_flag",
    )


def _labelled_lead_times(appointments: DataFrame) -> DataFrame:
    return _lead_times(appointments).where("no_show_flag IS NOT NULL")


def lead_time_roc_curve(appointments: DataFrame) -> DataFrame:
    """Compute the exact ROC curve for lead time (seconds from booking to appointment) as a no-show predictor."""
    return classification.roc_curve(
        _labelled_lead_times(appointments), "lead_seconds", "no_show_flag"
    )


def lead_time_auc(appointments: DataFrame) -> DataFrame:
    """Compute the exact lead-time ROC AUC, overall and per neighbourhood, as a baseline for models."""
    scopes = explode_variants(
        {"scope": "all", "label": "all"},
        {"scope": "neighbourhood", "label": col("neighbourhood")},
    )
    scored = _labelled_lead_times(appointments).select(
        scopes, "lead_seconds", "no_show_flag"
    )
    # A row with a null no_show_flag affects no counts, but keeps the overall scope in the output for empty input.
    placeholder = appointments.sparkSession.sql(
        "SELECT 'all' AS scope, 'all' AS label, 0L AS lead_seconds"
    )
    scored = scored.unionByName(placeholder, allowMissingColumns=True)
    auc_by_scope = classification.roc_auc(
        scored, "lead_seconds", "no_show_flag", ["scope", "label"]
    )
    return auc_by_scope.withColumnsRenamed(_CLASS_NAMES)


def approximate_monthly_auc(
    appointments: DataFrame, tolerance: float = 0.004
) -> DataFrame:
    """Estimate the lead-time ROC AUC per appointment month from a histogram, to within ``tolerance``."""
    scored = _labelled_lead_times(appointments)
    auc_by_month = classification.approximate_auc(
        scored, "lead_seconds", "no_show_flag", ["year_month"], tolerance
    )
    return auc_by_month.withColumnsRenamed(_CLASS_NAMES)


def approximate_lead_time_quantiles(appointments: DataFrame) -> DataFrame:
    """Estimate the median and 95th percentile of lead time per neighbourhood and month."""
    keys = ["neighbourhood", "year_month"]
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95}
    summary = approximate_quantiles(
        _lead_times(appointments), keys, "lead_seconds", quantiles
    )
    return summary.withColumnRenamed("count", "appointments")


def waiting_threshold_metrics(appointments: DataFrame) -> DataFrame:
    """Compute classification metrics for ``waitingdays >= threshold`` as a no-show predictor at every threshold."""
    labelled = appointments.where(
        "waitingdays IS NOT NULL AND no_show_flag IS NOT NULL"
    )
    confusion_counts = classification.confusion_by_threshold(
        labelled, "waitingdays", "no_show_flag"
    )
    return classification.with_threshold_metrics(confusion_counts)


def expected_attendance(predictions: DataFrame) -> DataFrame:
    """Compute ``booked`` and expected attendance per department and UTC day from the no-show ``probability``.

    ``deviation`` is the standard deviation, assuming independent patients. It indicates the safe overbooking margin.
    """
    return _group_by_department_and_day(predictions).agg(
        count("*").alias("booked"),
        expr("sum(probability) AS expected_no_shows"),
        expr("sum(1 - probability) AS expected_attended"),
        expr("sqrt(sum(probability * (1 - probability))) AS deviation"),
    )
