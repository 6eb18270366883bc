"""Hospital- and ward-level bed occupancy, forecasts and backtests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import capacity, discharges, occupancy
from wardlight.analytics.occupancy import WARD_KEYS
from wardlight.exports import ADMISSION_TYPE
from wardlight.jobs import reports
from wardlight.operators import timeseries
from wardlight.plans import inputs
from wardlight.sources.scratch import materialize
from wardlight.sources.tables import read_table

CANDIDATE_WINDOWS = (3, 7, 14, 28)
PLANNING_DAY = date(2024, 12, 31)


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily admissions, discharges and occupied beds, treating the discharge day as occupied."""
    return occupancy.daily_occupancy(inputs.admissions(spark, data_dir))


def occupancy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest errors for the 14-day occupancy forecast from up to four forecast origins."""
    return timeseries.backtest(daily_occupancy(spark, data_dir), "occupied_beds")


def los_occupancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the length-of-stay and occupancy tables and return daily occupancy, its moving average and forecast."""
    required_columns = (
        "d_o_a",
        "d_o_d",
        "age",
        ADMISSION_TYPE,
        "final_los",
        "outcome_norm",
    )
    stays = materialize(inputs.admissions(spark, data_dir).select(*required_columns))
    return reports.los_occupancy_report(inputs.output_store(spark), stays)[
        "los_occupancy_report"
    ]


def census_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily census into contributions from complete stays and from invalid dates."""
    return occupancy.census_drift(inputs.admissions(spark, data_dir))


def _ward_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.ward_occupancy(inputs.admissions(spark, data_dir))


def ward_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily occupied beds per ward with a 7-day moving average."""
    moving_average = timeseries.moving_average("occupied_beds", WARD_KEYS)
    return _ward_series(spark, data_dir).withColumn("moving_average", moving_average)


def ward_occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flat 14-day forecast from the end of each ward's occupancy series."""
    return timeseries.flat_forecast(
        _ward_series(spark, data_dir), "occupied_beds", WARD_KEYS
    )


def ward_forecast_from_last_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days from each ward's last admission, excluding the artificial drop in occupancy after it."""
    series = occupancy.daily_occupancy(
        occupancy.with_ward_label(inputs.admissions(spark, data_dir)), WARD_KEYS
    )
    return timeseries.flat_forecast(
        occupancy.trim_to_last_admission(series, WARD_KEYS), "occupied_beds", WARD_KEYS
    )


def ward_occupancy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the occupancy forecast per ward, using fewer folds for short histories."""
    return timeseries.backtest(
        _ward_series(spark, data_dir), "occupied_beds", WARD_KEYS
    )


def forecast_window_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ward's best moving-average window by backtesting over every possible forecast origin."""
    return timeseries.compare_windows(
        _ward_series(spark, data_dir), "occupied_beds", WARD_KEYS, CANDIDATE_WINDOWS
    )


def ward_occupancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of occupied to staffed beds per ward and day, with a running count of days over capacity."""
    return capacity.occupancy_rates(
        _ward_series(spark, data_dir), read_table(spark, data_dir, "ward_beds")
    )


def bed_shortage_outlook(
    spark: SparkSession,
    data_dir: str,
    planning_day: date = PLANNING_DAY,
    settings: timeseries.ForecastSettings = timeseries.DEFAULT_FORECAST,
) -> DataFrame:
    """Forecast each ward's required staffed beds and shortage risk for the days after ``planning_day``."""
    ward_beds = read_table(spark, data_dir, "ward_beds")
    return capacity.forecast_bed_shortage(
        _ward_series(spark, data_dir), ward_beds, planning_day, settings
    )


def discharge_outlook(
    spark: SparkSession, data_dir: str, planning_day: date = PLANNING_DAY
) -> DataFrame:
    """Forecast daily discharges over the next 14 days for the patients in each ward on ``planning_day``."""
    return discharges.forecast_discharges(
        inputs.admissions(spark, data_dir), planning_day
    )
