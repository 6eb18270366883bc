"""Daily time series: building them from intervals, smoothing, forecasting and backtesting.

A series has one row per key and ``date``. Rows are always aggregated per day before windowing,
so a window partition is bounded by the supported date range (see ``functions.cells``) regardless
of the key's record count. With no keys, the same plan handles a single series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    sqrt,
    when,
)

from wardlight.functions.numeric import ratio_or_zero, round_half_even
from wardlight.operators.frames import explode_variants


@dataclass(frozen=True)
class ForecastSettings:
    """Parameters of the moving-average forecast and its backtest.

    Attributes:
        window: Days in the moving average.
        horizon: Days to forecast.
        folds: Maximum number of backtest origins; a short series gets fewer.
        step: Days between consecutive origins.
    """

    window: int = 7
    horizon: int = 14
    folds: int = 4
    step: int = 14

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"All forecast settings must be at least 1: {self}")


DEFAULT_FORECAST = ForecastSettings()


def _date_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def _trailing_window(keys: Sequence[str], days: int) -> WindowSpec:
    return _date_window(keys).rowsBetween(1 - days, 0)


def _forecast_level(value_col: str, keys: Sequence[str], window: int) -> Column:
    """Return the forecast as of each day: the trailing mean, floored at 0."""
    return greatest(avg(value_col).over(_trailing_window(keys, window)), lit(0.0))


def _next_values(value_col: str, keys: Sequence[str], days: int) -> Column:
    return collect_list(value_col).over(_date_window(keys).rowsBetween(1, days))


def daily_flow(
    intervals: DataFrame, start: Column, end: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``arrivals`` and ``departures`` on each date where an interval starts or ends.

    Each endpoint is counted independently, even if the other is null. Cost scales with the number
    of intervals, not with their lengths.
    """
    events = explode_variants(
        {"date": start, "arrives": True}, {"date": end, "arrives": False}
    )
    return (
        intervals.select(*keys, events)
        .where("date IS NOT NULL")
        .groupBy(*keys, "date")
        .agg(
            expr("count_if(arrives) AS arrivals"),
            expr("count_if(NOT arrives) AS departures"),
        )
    )


def fill_calendar(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the missing days between each key's first and last date, with 0 in all other columns."""
    measures = [name for name in counts.columns if name not in (*keys, "date")]
    last_day = coalesce(date_sub(lead("date").over(_date_window(keys)), 1), col("date"))
    return (
        counts.withColumn("_last_day", last_day)
        .select(
            *keys,
            *measures,
            posexplode(sequence("date", "_last_day")).alias("_gap", "date"),
        )
        .select(
            *keys,
            "date",
            *[expr(f"if(_gap = 0, `{name}`, 0)").alias(name) for name in measures],
        )
    )


def running_total(amount: Column, keys: Sequence[str] = ()) -> Column:
    """Return the cumulative sum of ``amount`` up to and including each day."""
    return F.sum(amount).over(
        _date_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    )


def moving_average(
    value_col: str, keys: Sequence[str] = (), window: int = DEFAULT_FORECAST.window
) -> Column:
    """Return the trailing ``window``-day mean of a gap-free series, or null with fewer than ``window // 2`` values."""
    window_spec = _trailing_window(keys, window)
    return when(
        count(value_col).over(window_spec) >= window // 2,
        avg(value_col).over(window_spec),
    )


def _extend_to_horizon(
    df: DataFrame, value_col: str, keys: Sequence[str], settings: ForecastSettings
) -> DataFrame:
    """Append a copy of each series' last row for each day of the horizon. Existing rows get ``days_ahead`` 0."""
    is_last = lead("date").over(_date_window(keys)).isNull()
    return (
        df.withColumns(
            {
                "forecast": _forecast_level(value_col, keys, settings.window),
                "_is_last": is_last,
            }
        )
        .withColumn(
            "days_ahead",
            expr(f"explode(sequence(0L, if(_is_last, {settings.horizon}L, 0L)))"),
        )
        .withColumn("date", expr("date_add(date, int(days_ahead))"))
    )


def flat_forecast(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Forecast a gap-free series by repeating its last moving average for each day of the horizon."""
    future = _extend_to_horizon(df, value_col, keys, settings).where("days_ahead > 0")
    return future.select(*keys, "days_ahead", "date", "forecast")


def actual_and_forecast(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Return ``actual`` and ``moving_average`` for historical dates, and ``forecast`` for future dates."""
    smoothed = df.withColumn(
        "moving_average", moving_average(value_col, keys, settings.window)
    )
    return _extend_to_horizon(smoothed, value_col, keys, settings).selectExpr(
        *keys,
        "date",
        f"if(days_ahead = 0, `{value_col}`, NULL) AS actual",
        "if(days_ahead = 0, moving_average, NULL) AS moving_average",
        "if(days_ahead > 0, forecast, NULL) AS forecast",
    )


def forecast_errors(forecast: Column, actual: Column) -> list[Column]:
    """Return ``mae``, ``rmse`` and ``smape`` (in percent) aggregates. A day with both values 0 has zero error."""
    abs_error = F.abs(forecast - actual)
    relative_error = ratio_or_zero(2 * abs_error, F.abs(forecast) + F.abs(actual))
    return [
        round_half_even(avg(abs_error), 3).alias("mae"),
        round_half_even(sqrt(avg(abs_error * abs_error)), 3).alias("rmse"),
        round_half_even(100 * avg(relative_error), 2).alias("smape"),
    ]


def backtest(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Compute rolling-origin forecast errors, stepping back from the end of each gap-free series.

    A series gets as many folds as fit after reserving one window and one horizon, but at least one.
    An origin without a full window of history is skipped. Since the moving average at an origin is
    that fold's forecast, all folds are computed in one pass.
    """
    window, horizon, folds, step = astuple(settings)
    series_window = Window.partitionBy(*keys)
    fold_count = (
        f"greatest(1, least({folds}, (length - {window + horizon}) div {step}))"
    )
    is_origin = f"to_end % {step} = 0 AND to_end div {step} BETWEEN 1 AND {fold_count}"
    return (
        df.withColumns(
            {
                "length": count("*").over(series_window),
                "to_end": datediff(F.max("date").over(series_window), "date"),
            }
        )
        .where(f"to_end < {folds * step + window}")
        .withColumns(
            {
                "forecast": _forecast_level(value_col, keys, window),
                "future": _next_values(value_col, keys, horizon),
            }
        )
        .where(f"{is_origin} AND length - to_end >= {window}")
        .select(
            *keys,
            col("date").alias("fold_origin"),
            "forecast",
            explode("future").alias("actual"),
        )
        .groupBy(*keys, "fold_origin")
        .agg(
            count("*").alias("horizon_days"),
            *forecast_errors(col("forecast"), col("actual")),
        )
    )


def compare_windows(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    windows: Sequence[int],
    horizon: int = DEFAULT_FORECAST.horizon,
) -> DataFrame:
    """Compute the mean absolute error of each moving-average window over the origins common to all windows.

    ``value_col`` must hold whole numbers. Errors are summed as integers over a common denominator, so
    that ``is_best`` can break exact ties in favour of the shorter window.
    """
    denominator = math.lcm(*windows)
    scaled_means = {
        f"_mean_{days}": F.sum(value_col).over(_trailing_window(keys, days))
        * (denominator // days)
        for days in windows
    }
    origins = df.withColumns(
        {
            "history": row_number().over(_date_window(keys)),
            "future": _next_values(value_col, keys, horizon),
            **scaled_means,
        }
    ).where(f"history >= {max(windows)} AND size(future) = {horizon}")
    totals = (
        origins.select(*keys, *scaled_means, explode("future").alias("actual"))
        .groupBy(*keys)
        .agg(
            count("*").alias("compared"),
            *[
                expr(f"sum(abs(_mean_{days} - actual * {denominator})) AS _miss_{days}")
                for days in windows
            ],
        )
        .where("compared > 0")
    )
    per_window = explode_variants(
        *[{"window_days": days, "miss": col(f"_miss_{days}")} for days in windows]
    )
    return totals.select(*keys, "compared", per_window).select(
        *keys,
        col("window_days").cast("long"),
        expr(f"compared div {horizon} AS origins"),
        expr(f"miss / (compared * {denominator}) AS mae"),
        (
            row_number().over(Window.partitionBy(*keys).orderBy("miss", "window_days"))
            == 1
        ).alias("is_best"),
    )
