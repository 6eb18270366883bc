"""Tests for cleaning and basic reports, using synthetic patient data and hand-computed expected values."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from tests.support import assert_same_rows, create_df, collect_sorted_rows
from wardlight.analytics import (
    attendance,
    cleaning,
    kpis,
    occupancy,
    quality,
    stays,
    warehouse,
)
from wardlight.functions.cells import read_date
from wardlight.operators.columns import normalise_headers
from wardlight.plans import inputs


def export(spark, header: str, *lines: str):
    column_values = zip(*(line.split(",") for line in lines))
    return create_df(
        spark,
        row_ord=range(1, len(lines) + 1),
        **dict(zip(header.split(","), column_values, strict=True)),
    )


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "appointments": export(
            spark,
            "PatientId,AppointmentID,ScheduledDay,AppointmentDay,Age,Neighbourhood,No-show",
            "11,1,2020-03-02T09:30:00Z,2020-03-02T00:00:00Z,0,NORTH,No",
            "11,1,2020-03-01T09:30:00Z,2020-03-02T00:00:00Z,0,NORTH,Yes",
            "12,2,2020-03-02T08:00:00Z,2020-03-05T00:00:00Z,12,CAPÃO,Yes",
            "13,3,bad,2020-03-05T00:00:00Z,-1,,Yes",
            "14,4,2020-02-28T00:00:00Z,2020-03-02T00:00:00Z,120,NORTH,yes",
            "11,5,2020-03-02T10:00:00Z,2020-03-09T00:00:00Z,1,NORTH,Yes",
        ),
        "admissions": export(
            spark,
            "MRD No.,D.O.A,D.O.D,AGE,TYPE OF ADMISSION-EMERGENCY/OPD,DURATION OF STAY,OUTCOME",
            "11,1/4/2020,3/4/2020,45,E,3,DISCHARGE",
            "11,1/4/2020,3/4/2020,45,E,3,DISCHARGE",
            "21,2/4/2020,2/4/2020,89,O,, expiry ",
            "22,2/4/2020,4/13/2020,90,E,5,DAMA",
            "23,5/4/2020,6/4/2020,x,,-1,",
        ),
    }


@pytest.fixture(scope="module")
def clean(raw):
    return {dataset: cleaning.CLEANERS[dataset](df) for dataset, df in raw.items()}


def test_keeps_first_appointment_per_key_and_floors_waiting_days(clean):
    actual = collect_sorted_rows(
        clean["appointments"], "row_ord", "waitingdays", "no_show_flag"
    )
    assert actual == [(1, -1, 0), (3, 2, 1), (4, None, 1), (5, 3, None), (6, 6, 1)]


def test_reported_los_takes_precedence_even_if_negative(clean):
    assert collect_sorted_rows(
        clean["admissions"], "row_ord", "computed_los", "final_los", "outcome_norm"
    ) == [
        (1, 2, 3, "DISCHARGED"),
        (3, 0, 0, "DEATH"),
        (4, None, 5, "LEFT_AGAINST_ADVICE"),
        (5, 1, -1, None),
    ]


def test_cohorts_count_unknown_outcome_as_attended(clean):
    cohorts = attendance.no_show_by_cohort(clean["appointments"])
    assert collect_sorted_rows(
        cohorts,
        "position",
        "neighbourhood",
        "age_band",
        "appointments",
        "no_show_rate_pct",
    ) == [
        (1, "CAPÃO", "12-17", 1, 100),
        (2, "unknown", "unknown", 1, 100),
        (3, "NORTH", "0-11", 2, 50),
        (4, "NORTH", "unknown", 1, 0),
    ]


def test_quality_audit_accepts_raw_headers(raw, clean):
    audit = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            quality.quality_audit(quality.layer_profiles(raw, clean))
        )
    }
    metrics = ("Rows_Raw", "Rows_Clean", "Duplicates_Raw", "Duplicates_Clean")
    assert [audit["appointments", metric] for metric in metrics] == [6, 5, 1, 0]
    assert [audit["admissions", metric] for metric in metrics] == [5, 4, 1, 0]
    assert audit["admissions", "AvgMissing_BeforePct"] == pytest.approx(100 * 3 / 35)


def test_stay_without_discharge_date_keeps_bed_occupied(clean):
    census_df = occupancy.daily_census(clean["admissions"])
    occupancy_df = occupancy.daily_occupancy(clean["admissions"])
    assert [beds for _, beds in collect_sorted_rows(census_df)] == [1, 2, 1, 1, 2, 1]
    assert [
        beds for _, beds in collect_sorted_rows(occupancy_df, "date", "occupied_beds")
    ] == [1, 3, 2, 1, 2, 2, 1]


def test_bounded_occupancy_matches_filtered_full_result(spark, odd_data):
    admissions = inputs.admissions(spark, odd_data)
    bounds = (date(2023, 2, 1), date(2023, 3, 1))
    full_df = occupancy.daily_occupancy(admissions, ["ward"])
    assert_same_rows(
        occupancy.daily_occupancy(admissions, ["ward"], bounds),
        full_df.where(full_df.date.between(*bounds)),
    )


def test_los_averages_exclude_null_types_and_quartiles_interpolate(clean):
    assert collect_sorted_rows(
        kpis.average_los_by_type(warehouse.fact_admissions(clean["admissions"]))
    ) == [("E", 4), ("O", 0)]
    assert collect_sorted_rows(stays.los_by_admission_type(clean["admissions"]))[0] == (
        "E",
        2,
        4,
        4,
        3.5,
        4.5,
        1,
    )


def test_dim_patient_prefers_outpatient_record_unless_keys_are_namespaced(clean):
    patients = collect_sorted_rows(warehouse.dim_patient(**clean))
    assert (len(patients), patients[0]) == (7, ("11", "appointments", 0, None, "NORTH"))
    assert (
        warehouse.dim_patient(*warehouse.with_namespaced_patient_keys(**clean)).count()
        == 8
    )


def test_deduplicates_on_all_columns_without_id_columns(spark):
    raw = export(spark, "Age,Desk", "30,1", "3e1,1", "30,2")
    assert collect_sorted_rows(cleaning.clean_appointments(raw), "row_ord", "desk") == [
        (1, "1"),
        (3, "2"),
    ]


def test_uses_highest_priority_alias_even_if_value_is_null(spark):
    raw = export(spark, "Admission Date,DOA,Disposition", "1/1/2020,,lama")
    assert collect_sorted_rows(
        cleaning.clean_admissions(raw), "d_o_a", "outcome_norm"
    ) == [(None, "LEFT_AGAINST_ADVICE")]


def test_custom_parser_reads_month_first_dates(spark):
    parsers = {
        **cleaning.ADMISSION_PARSERS,
        "d_o_a": partial(read_date, day_first=False),
    }
    admissions = cleaning.clean_admissions(export(spark, "DOA", "4/5/2020"), parsers)
    assert collect_sorted_rows(admissions, "d_o_a") == [(date(2020, 4, 5),)]


def test_rejects_headers_that_collide_after_normalisation(spark):
    with pytest.raises(ValueError, match="no_show"):
        normalise_headers(export(spark, "No-show,No show", "Yes,No"))


@pytest.mark.parametrize("dataset", cleaning.CLEANERS)
def test_cleaning_is_idempotent_and_independent_of_partitioning(
    spark, odd_data, dataset
):
    cleaner = cleaning.CLEANERS[dataset]
    raw = inputs.raw_layer(spark, odd_data)[dataset]
    assert_same_rows(cleaner(raw.repartition(7)), cleaner(raw))
    assert_same_rows(
        cleaner(raw.join(cleaner(raw), "row_ord", "left_semi")), cleaner(raw)
    )
