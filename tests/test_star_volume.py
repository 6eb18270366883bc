"""Tests for star schema scan counts and join order. All patients, appointments and stays are synthetic."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import settings, write_inputs
from tests.test_plans import plan_of
from wardlight.jobs import star
from wardlight.plans import catalog, inputs

BOOKING = {
    "patientid": "1",
    "appointmentid": "1",
    "scheduledday": "2024-01-07T23:30:00-02:00",
    "neighbourhood": "Z",
}
APPOINTMENTS = [
    BOOKING,
    {**BOOKING, "appointmentday": "2024-03-01", "neighbourhood": "only in a repeat"},
    {},
    {
        "appointmentid": "2",
        "appointmentday": "1969-12-31T23:59:59Z",
        "neighbourhood": "A",
    },
    {"patientid": "1", "appointmentday": "2024-01-09"},
    {"patientid": "3", "neighbourhood": "Z"},
]
STAY = {"mrd_no": "1", "d_o_a": "2024-01-03", "d_o_d": "2024-01-02"}
ADMISSIONS = [
    STAY,
    STAY,
    {},
    {"mrd_no": "2", "d_o_a": "2024-01-05"},
    {"d_o_d": "2024-01-01"},
]


@pytest.fixture
def few_records(tmp_path):
    return write_inputs(tmp_path, appointments=APPOINTMENTS, admissions=ADMISSIONS)


def test_each_source_is_scanned_once_for_patients_and_once_for_other_dimensions(
    spark, few_records
):
    with patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as writer_spy:
        star.derive_star(**inputs.clean_layer(spark, few_records))
    input_files = [
        file.rpartition("/")[2]
        for call in writer_spy.call_args_list
        for file in call.args[1].inputFiles()
    ]
    assert (
        input_files.count("appointments.parquet"),
        input_files.count("admissions.parquet"),
    ) == (2, 2)


def test_department_dimension_is_joined_after_patient_dimension(spark, few_records):
    events_df = catalog.named_queries()["star_join_events"](spark, few_records)
    join_keys_top_down = re.findall(
        r"Join \[(department_id|patient_key)#", plan_of(events_df)
    )
    assert join_keys_top_down == ["department_id", "patient_key"]
