"""No-show queries by cohort, waiting time and SMS reminder, and evaluation of lead time as a predictor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import attendance
from wardlight.operators import timeseries
from wardlight.plans import inputs


def no_show_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhood and age cohorts by no-show rate."""
    return attendance.no_show_by_cohort(inputs.appointments(spark, data_dir))


def waiting_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of waiting days for attended and missed appointments, using 49 shared bins."""
    return attendance.waiting_histogram(inputs.appointments(spark, data_dir))


def sms_reminder_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare no-show rates with and without an SMS reminder, by waiting time."""
    return attendance.sms_reminder_effect(inputs.appointments(spark, data_dir))


def lead_time_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of booking lead time as a predictor of no-shows."""
    return attendance.lead_time_roc_curve(inputs.appointments(spark, data_dir))


def lead_time_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact lead-time ROC AUC, overall and per neighbourhood."""
    return attendance.lead_time_auc(inputs.appointments(spark, data_dir))


def waiting_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and classification metrics at each waiting-time threshold."""
    return attendance.waiting_threshold_metrics(inputs.appointments(spark, data_dir))


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the monthly lead-time AUC, with an error of at most 0.004."""
    return attendance.approximate_monthly_auc(inputs.appointments(spark, data_dir))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and 95th percentile of lead time per neighbourhood and month."""
    return attendance.approximate_lead_time_quantiles(
        inputs.appointments(spark, data_dir)
    )


def department_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily attendance per department, with its moving average and a 14-day forecast."""
    keys = ["department_name"]
    series = timeseries.fill_calendar(
        attendance.daily_attendance(inputs.appointments(spark, data_dir)), keys
    )
    return timeseries.actual_and_forecast(series, "attended", keys)
