"""Tests for time series forecasts and backtests against hand-calculated values."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import create_df, collect_sorted_rows
from wardlight.analytics.occupancy import daily_occupancy
from wardlight.operators import timeseries
from wardlight.operators.timeseries import ForecastSettings

BASE_DATE = date(2019, 12, 31)


def day(offset: int) -> date:
    return BASE_DATE + timedelta(days=offset)


def create_series_df(spark, values):
    return create_df(
        spark, date=[day(offset) for offset, _ in enumerate(values, 1)], beds=values
    )


def test_negative_cumulative_net_flow_carries_forward(spark):
    stays_df = create_df(
        spark,
        d_o_a=[None, None, day(2), day(3), day(3)],
        d_o_d=[day(0), day(0), None, None, None],
    )
    actual = collect_sorted_rows(
        daily_occupancy(stays_df), "date", "net_flow", "occupied_beds"
    )
    assert actual == [(day(1), -2, 0), (day(2), 1, 0), (day(3), 2, 1)]


def test_forecast_repeats_last_moving_average(spark):
    actual = collect_sorted_rows(
        timeseries.actual_and_forecast(
            create_series_df(spark, [1, 3, 2, 1, 2, 2, 1]), "beds"
        )
    )
    assert [row[2] for row in actual[:7]] == [None, None, 2, 1.75, 1.8, 11 / 6, 12 / 7]
    assert actual[7:] == [(day(offset), None, None, 12 / 7) for offset in range(8, 22)]


@pytest.mark.parametrize(
    ("length", "smape_by_origin"),
    [(80, {24: 39.05, 38: 25.65, 52: 19.10, 66: 15.22}), (30, {16: 55.76}), (20, {})],
)
def test_backtest_uses_fewer_folds_for_short_series(spark, length, smape_by_origin):
    actual = collect_sorted_rows(
        timeseries.backtest(create_series_df(spark, range(1, length + 1)), "beds")
    )
    assert actual == [
        (day(origin), 14, 10.5, 11.247, smape)
        for origin, smape in smape_by_origin.items()
    ]


def test_backtest_truncates_horizon_at_end_of_series(spark):
    settings = ForecastSettings(window=2, horizon=5, folds=2, step=3)
    actual = timeseries.backtest(
        create_series_df(spark, range(1, 21)), "beds", settings=settings
    )
    assert collect_sorted_rows(actual, "fold_origin", "horizon_days", "mae") == [
        (day(14), 5, 3.5),
        (day(17), 3, 2.5),
    ]


def test_daily_error_is_zero_when_forecast_and_actual_are_both_zero(spark):
    actual = timeseries.backtest(create_series_df(spark, [0] * 20 + [7]), "beds")
    assert collect_sorted_rows(actual, "mae", "smape") == [(0.5, 14.29)]


@pytest.mark.parametrize(
    ("level", "actual", "smape"), [(321, 319, 0.62), (323, 317, 1.88), (327, 313, 4.38)]
)
def test_smape_rounds_half_to_even(spark, level, actual, smape):
    assert collect_sorted_rows(
        timeseries.backtest(
            create_series_df(spark, [level] * 7 + [actual] * 14), "beds"
        ),
        "smape",
    ) == [(smape,)]


def test_compare_windows_selects_shortest_window_on_tie(spark):
    actual = timeseries.compare_windows(
        create_series_df(spark, [5] * 45), "beds", [], (28, 3, 7)
    )
    assert collect_sorted_rows(actual) == [
        (3, 4, 0, True),
        (7, 4, 0, False),
        (28, 4, 0, False),
    ]


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="at least 1"):
        ForecastSettings(horizon=0)
