"""Tests for the discharge forecast, using synthetic stays and hand-computed probabilities."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import collect_sorted_rows
from wardlight.analytics.discharges import forecast_discharges, estimate_stay_survival

PLANNING_DAY = date(2024, 3, 20)

# (admission, discharge) days in March: three completed (1, 2, 3 days), two open (0, 1 days so far), three excluded.
WARD_A = [(1, 2), (1, 3), (17, 20), (20, None), (19, 25), (21, 22), (9, 5), (None, 4)]
# A one-day stay and a stay whose discharge was never recorded.
WARD_B = [(1, 2), (1, None)]


@pytest.fixture
def stays(spark):
    wards = {"A": WARD_A, "B": WARD_B, "emptied": [(1, 2)]}
    rows = [
        (ward, *(day and date(2024, 3, day) for day in days))
        for ward in wards
        for days in wards[ward]
    ]
    return spark.createDataFrame(rows, "ward string, d_o_a date, d_o_d date")


def test_open_stays_are_censored_at_planning_day(stays):
    survival_df = estimate_stay_survival(stays, PLANNING_DAY).where("ward = 'A'")
    assert collect_sorted_rows(survival_df, "days", "at_risk", "staying") == [
        (0, 5, 1),
        (1, 4, 3 / 4),
        (2, 2, 3 / 8),
        (3, 1, 0),
    ]


def test_forecast_conditions_survival_on_elapsed_stay(stays):
    columns = (
        "ward",
        "days_ahead",
        "open_stays",
        "expected_discharges",
        "expected_remaining",
        "deviation",
    )
    actual = collect_sorted_rows(
        forecast_discharges(stays, PLANNING_DAY, horizon=3), *columns
    )
    assert actual == [
        ("A", 1, 2, 1 / 4 + 1 / 2, 5 / 4, pytest.approx((3 / 16 + 1 / 4) ** 0.5)),
        ("A", 2, 2, 3 / 8 + 1 / 2, 3 / 8, pytest.approx((15 / 64 + 1 / 4) ** 0.5)),
        ("A", 3, 2, 3 / 8, 0, pytest.approx((15 / 64) ** 0.5)),
        *(("B", day, 1, 0, 1, 0) for day in (1, 2, 3)),
    ]
