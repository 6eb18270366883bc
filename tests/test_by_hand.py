"""Test named queries against hand-computed results on a small synthetic dataset."""

from __future__ import annotations

from datetime import date, datetime
from statistics import NormalDist, mean, stdev

import pytest

from tests.support import EARLY, LATE, collect_sorted_rows, write_inputs
from wardlight.plans import catalog

APPOINTMENT_COLUMNS = (
    *("received_at", "patientid", "appointmentid", "gender", "age", "neighbourhood"),
    *("scheduledday", "appointmentday", "sms_received", "no_show"),
)
APPOINTMENTS = [
    (LATE, "1", "a", "f", "30", "N", "2024-01-01", "2024-01-31", "1", "Yes"),
    (EARLY, "1", "a", "F", "30", "N", "2024-01-01", "2024-01-31", "1", "No"),
    (EARLY, "1", "b", None, "x", "N", "2024-01-02", "2024-02-01", "0", "No"),
    (LATE, "2", "c", "M", "x", None, "2024-01-02", "2024-02-01", "1", "cancelled"),
    (EARLY, "1", "d", "F", "3d", "N", "2024-02-01", "2024-02-01", "0", "NA"),
]

STAY_COLUMNS = (
    *(
        "received_at",
        "mrd_no",
        "d_o_a",
        "d_o_d",
        "age",
        "gender",
        "type_of_admission_emergency_opd",
    ),
    *("duration_of_stay", "duration_of_intensive_unit_stay", "outcome", "ward"),
)
STAYS = [
    (EARLY, "1", "30/1/2024", "1/2/2024", "32", "F", "E", "3", "2", "DISCHARGE", "A"),
    (
        LATE,
        "1",
        "2024-01-30",
        "01/02/2024",
        "32.0",
        " f",
        "E",
        "3",
        "2",
        "DISCHARGE",
        "A",
    ),
    (
        EARLY,
        "2",
        "31/1/2024",
        "1/2/2024",
        None,
        "F",
        "E",
        None,
        "nil",
        "DISCHARGE",
        "A",
    ),
    (LATE, "3", "2024-01-31", "2/13/2024", None, "M", None, "14", None, "EXPIRY", "A"),
    (LATE, None, None, "2/2/2024", None, None, "O", "-1", "1", None, "B"),
]

ROSTER = [
    ("A", date(2020, 1, 1), 1),
    ("A", date(2024, 2, 1), 9),
    ("A", date(2024, 2, 1), 0),
]
ROSTER += [("A", date(2024, 2, 2), -1)]

JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
FEB_2 = date(2024, 2, 2)

# The valid lengths of stay are 1, 3 and 14, so the interpolated 95th percentile is 3 + 0.9 * (14 - 3).
LOS_CAP = 12.9

EXPECTED = {
    "kpi_bed_occupancy": [
        ("month", "202401", 2, 2),
        ("month", "202402", 2, 0.5),
        ("year", "2024", 4, 1.25),
    ],
    "kpi_average_los": [
        ("day", "20240130", "E", "f", 1, 3),
        ("day", "20240131", "E", "M", 1, 1),
        ("month", "202401", "E", "M", 1, 1),
        ("month", "202401", "E", "f", 1, 3),
        ("year", "2024", "E", "M", 1, 1),
        ("year", "2024", "E", "f", 1, 3),
    ],
    "kpi_admission_volume": [
        ("day", "20240130", "E", 1),
        ("day", "20240131", "E", 1),
        ("day", "20240131", "Unknown", 1),
        ("month", "202401", "E", 2),
        ("month", "202401", "Unknown", 1),
        ("year", "2024", "E", 2),
        ("year", "2024", "Unknown", 1),
    ],
    "kpi_discharge_volume": [
        ("day", "20240201", 2),
        ("day", "20240202", 1),
        ("month", "202402", 3),
        ("year", "2024", 3),
    ],
    "kpi_no_show_rate": [
        ("day", "20240131", "N", 1, 1, 1),
        ("day", "20240201", "N", 2, 0, 0),
        ("day", "20240201", "unknown", 1, 0, 0),
        ("month", "202401", "N", 1, 1, 1),
        ("month", "202402", "N", 2, 0, 0),
        ("month", "202402", "unknown", 1, 0, 0),
        ("year", "2024", "N", 3, 1, 1 / 3),
        ("year", "2024", "unknown", 1, 0, 0),
    ],
    "monthly_kpi_scorecard": [
        ("202401", 2, 3, 6, 0, 1, 1),
        ("202402", 0.5, 0, None, 3, 3, 0),
    ],
    "los_capped_summary": [
        ("admission_type", "E", 2, LOS_CAP, 1, 3, 2, 2),
        ("admission_type", "Unknown", 1, LOS_CAP, LOS_CAP, LOS_CAP, LOS_CAP, LOS_CAP),
        ("outcome", "DEATH", 1, LOS_CAP, LOS_CAP, LOS_CAP, LOS_CAP, LOS_CAP),
        ("outcome", "DISCHARGED", 2, LOS_CAP, 1, 3, 2, 2),
    ],
    "icu_utilisation": [("A", "202401", 3, 1, 2, 2, 18, 1 / 9)],
    "sms_reminder_effect": [(0, 0, 1, None, 0, None), (30, 2, 1, 0.5, 0, 0.5)],
    "census_drift_audit": [
        (JAN_30, 1, 0, 0, 0, 1),
        (JAN_31, 2, 1, 0, 0, 3),
        (FEB_1, 0, 1, 0, 0, 1),
        (FEB_2, 0, 1, 1, 0, 0),
    ],
    "repair_swapped_dates": [(4, JAN_31, None, JAN_31, date(2024, 2, 13))],
    "duplicate_appointment_keys": [(1, "1", "a", 2, 2, True)],
    "duplicate_admission_rows": [(1, 2, "1", 2, 2)],
    "patient_key_collisions": [
        ("1", 30, "F", 32, "F", 2, False),
        ("2", None, "M", None, "F", None, True),
    ],
    "patient_utilisation": [
        ("1", 3, 1, 1, 3, JAN_30, FEB_1),
        ("2", 1, 0, 1, 1, JAN_31, FEB_1),
        ("3", 0, 0, 1, 14, JAN_31, JAN_31),
    ],
    "merge_fact_appointments": [
        ("1", "a", 20240131, 20240101, 1, "Yes", 30, 1, "replaced"),
        ("1", "b", 20240201, 20240102, 0, "No", 30, 3, "kept"),
        ("1", "d", 20240201, 20240201, 0, None, 0, 5, "kept"),
        ("2", "c", 20240201, 20240102, 1, "cancelled", 30, 4, "inserted"),
    ],
    "upsert_dim_patient": [
        ("1", "appointments", 30, "f", "N", "replaced"),
        ("2", "appointments", None, "M", None, "replaced"),
        ("3", "admissions", None, "M", None, "inserted"),
    ],
    "extend_dim_department": [("N", 1, "OutpatientLocation", "kept")],
    "restate_daily_census": [
        (20240130, 1, 1, "kept"),
        (20240131, 3, 2, "replaced"),
        (20240201, 1, 0, "replaced"),
        (20240202, 0, None, "inserted"),
    ],
    "incremental_star_refresh": [
        ("dim_date", 5, 1, 0, 6),
        ("dim_department", 1, 0, 0, 1),
        ("dim_patient", 2, 3, 2, 3),
        ("fact_admissions", 2, 2, 0, 4),
        ("fact_appointments", 3, 2, 1, 4),
        ("fact_daily_census", 3, 3, 2, 4),
        ("fact_discharges", 2, 2, 0, 4),
    ],
    "ward_occupancy_rate": [
        ("A", JAN_30, 1, 1, 1, False, 0),
        ("A", JAN_31, 3, 1, 3, True, 1),
        ("A", FEB_1, 3, 0, None, True, 2),
        ("A", FEB_2, 1, 0, None, True, 3),
        ("B", date(2024, 2, 3), 0, None, None, None, 0),
    ],
    "patient_attribute_history": [
        ("1", 1, datetime(2024, 1, 1), datetime(2024, 2, 1), "f", "N", *[None] * 5, 2),
        ("1", 2, datetime(2024, 2, 1), None, "F", "N", *[None] * 5, 1),
        ("2", 1, datetime(2024, 1, 2), None, "M", None, *[None] * 5, 1),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_inputs(
        tmp_path_factory.mktemp("by-hand"),
        appointments=[dict(zip(APPOINTMENT_COLUMNS, row)) for row in APPOINTMENTS],
        admissions=[dict(zip(STAY_COLUMNS, row)) for row in STAYS],
        ward_beds=[
            dict(zip(("ward", "valid_from", "staffed_beds"), row)) for row in ROSTER
        ],
    )
    return lambda name: collect_sorted_rows(
        catalog.named_queries()[name](spark, data_dir)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[name]
    ]
    assert run(name) == expected


def test_los_density_for_groups_with_one_or_two_stays(run):
    density = {row[1:3]: row[3:] for row in run("los_density")}
    kernels = [NormalDist(los, stdev([1, 3]) * 2**-0.2) for los in (1, 3)]
    for grid_index, los in ((1, 1), (34, 5 / 3), (100, 3)):
        assert density["E", grid_index] == pytest.approx(
            (los, mean(kernel.pdf(los) for kernel in kernels))
        )
    assert (
        density["DEATH", 50] == (pytest.approx(LOS_CAP), None) and len(density) == 400
    )


def test_audit_reports_unparseable_values(run):
    parse_failures = [row for row in run("unreadable_value_audit") if row[4]]
    assert parse_failures == [
        ("admissions", "d_o_d", 0, 4, 1, "2/13/2024"),
        ("appointments", "age", 0, 2, 3, "x"),
    ]


def test_expected_attendance_excludes_cancelled_appointments(run):
    assert [row[:3] for row in run("expected_attendance")] == [("N", FEB_1, 1)]
