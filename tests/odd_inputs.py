"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta

from tests.conventions import NULL_MARKERS
from tests.support import EARLY, LATE

_PARSEABLE_NUMBERS = ["7.", ".5", "4e1", "4E-1", " 12 ", "+3", "-0", "1.0"]
_NUMBERS = [*_PARSEABLE_NUMBERS, "3d", "inf", "7,5", "1e999", "\t5", "5\n", "0x1F", " "]
_AGES = ["0", "11.5", "12", "45", "89", "90", "119.9", "120", "-1"]
_TIMES = [
    "2023-03-02",
    "2023-03-26 02:30:00",
    "2023-03-02T23:30:00-03:00",
    "2023-03-01T00:30:00+18:00",
    "2023-03-01T00:30:00+18:01",
    " 2023-03-05T10:00:00Z ",
    "2023-02-29T10:00:00Z",
    "2023-03-02T24:00:00Z",
    "2023-03-02T10:00:00.5Z",
    "2023-03-02Z",
    "2023-3-2",
    "1969-12-31T23:59:59Z",
    "1677-12-31",
    "2262-01-01",
    "pending",
]
_DATES = [
    "31/2/2023",
    "4/13/2023",
    "9/5/23",
    "2023-03",
    "2023-3-2",
    " 2/3/2023 ",
    "1/1/1677",
    "2/3/2023\n",
    "1/1/2021",
]
_NEIGHBOURHOODS = [
    "NORTH",
    "NORTH",
    "NORTH",
    "SOUTH",
    "north",
    "NORTH ",
    "CAPÃO",
    "unknown",
    'A, "B"',
    "Ｚ",
    "𝐀",
]
_GENDERS = ["F", "F", "M", "M", "f", "M ", "\tf\xa0", " ", "na", "Unknown"]
_OUTCOMES = [
    "DISCHARGE",
    "DISCHARGE",
    " expiry ",
    "DAMA",
    "lama",
    "\xa0TRANSFER",
    "unknown",
    " ",
    "null ",
    "gemäß",
]
_REMARKS = [
    'said "no", left',
    "a\r\nb\rc\n",
    "back\\slash\\",
    '\\"',
    '"',
    " padded ",
    "#1",
    "é" * 5000,
]
_PATIENT_IDS = ["99999999"] * 6 + ["7", "07", "7.0", "7 ", *map(str, range(100, 112))]


def _sample_value(
    rng: random.Random, default: str, edge_cases: list[str] = ()
) -> str | None:
    random_value = rng.random()
    if random_value < 0.06:
        return rng.choice([None, *NULL_MARKERS])
    return rng.choice(edge_cases) if edge_cases and random_value < 0.18 else default


def _inject_duplicates(
    rng: random.Random, rows: list[dict], overrides: list[dict]
) -> list[dict]:
    """Append exact and modified duplicates, then assign shuffled, non-contiguous row ordinals and random arrival times."""
    rows = rows + [
        row | rng.choice(overrides) for row in rng.choices(rows, k=len(rows) // 3)
    ]
    ordinals = rng.sample(range(-50, 5 * len(rows)), len(rows))
    arrival_times = [
        EARLY,
        LATE,
        datetime(2024, 7, 1, tzinfo=UTC),
        datetime(2024, 6, 30, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    return [
        row | {"row_ord": ordinal, "received_at": rng.choice(arrival_times)}
        for row, ordinal in zip(rows, ordinals)
    ]


def appointments(seed: int = 1, count: int = 400) -> list[dict]:
    rng = random.Random(seed)
    rows = [
        {},
        {"no_show": "Yes", "patientid": "1"},
        {"neighbourhood": "FUTURE", "patientid": "2"},
    ]
    for index in range(count):
        appointment_at = datetime(2023, 3, 1) + timedelta(days=rng.randrange(45))
        booked_at = appointment_at - timedelta(
            days=rng.choice([0, 0, 1, 7, 20, -2]), hours=-rng.randrange(8, 11)
        )
        flags = (
            "scholarship",
            "hipertension",
            "diabetes",
            "alcoholism",
            "handcap",
            "sms_received",
        )
        rows.append(
            {
                "patientid": _sample_value(rng, rng.choice(_PATIENT_IDS)),
                "appointmentid": _sample_value(rng, str(index), ["1", "2"]),
                "gender": _sample_value(rng, rng.choice(_GENDERS)),
                "scheduledday": _sample_value(
                    rng, f"{booked_at:%Y-%m-%dT%H:%M:%SZ}", _TIMES
                ),
                "appointmentday": _sample_value(
                    rng, f"{appointment_at:%Y-%m-%dT%H:%M:%SZ}", _TIMES[:8]
                ),
                "age": _sample_value(rng, rng.choice(_AGES), _NUMBERS),
                "neighbourhood": _sample_value(rng, rng.choice(_NEIGHBOURHOODS)),
                **{
                    flag: _sample_value(rng, rng.choice("01"), _NUMBERS)
                    for flag in flags
                },
                "no_show": _sample_value(
                    rng, rng.choice(["Yes", "No", "No"]), ["yes", "No ", "cancelled"]
                ),
            }
        )
    reschedule_overrides = [
        {"neighbourhood": "MOVED"},
        {"appointmentday": "2023-06-01"},
        {"appointmentday": ""},
    ]
    return _inject_duplicates(
        rng, rows, [{}, {"no_show": "Yes"}, *reschedule_overrides]
    )


def admissions(seed: int = 2, count: int = 300) -> list[dict]:
    rng = random.Random(seed)
    rows = [
        {},
        {"ward": "UNDATED"},
        {"ward": "ONE-DAY", "d_o_a": "1/3/2023", "mrd_no": "500"},
        {
            "ward": "ONLY-LEAVES",
            "d_o_d": "1/3/2023",
            "duration_of_stay": "2",
            "outcome": "LONE",
        },
    ]
    for days in (20, 21, 41, 42, 49):
        rows.append(
            {
                "ward": f"SHORT-{days}",
                "d_o_a": "1/1/2023",
                "d_o_d": str(date(2022, 12, 30) + timedelta(days)),
            }
        )
    for index in range(count):
        admission_date = date(2023, 1, 1) + timedelta(days=rng.randrange(120))
        nights = rng.choice([0, 0, 1, 2, 3, 9, -2])
        date_format = rng.choice(
            ["{0.day}/{0.month}/{0.year}"] * 6 + ["{0:%d/%m/%Y}", "{0}", "{0:%m/%d/%Y}"]
        )
        rows.append(
            {
                "sno": _sample_value(rng, str(index)),
                "mrd_no": _sample_value(rng, rng.choice([*_PATIENT_IDS, "501", "502"])),
                "d_o_a": _sample_value(rng, date_format.format(admission_date), _DATES),
                "d_o_d": _sample_value(
                    rng,
                    date_format.format(admission_date + timedelta(days=nights)),
                    _DATES,
                ),
                "age": _sample_value(
                    rng, rng.choice(["0", "30", "44.9", "60", "75", "120"]), _NUMBERS
                ),
                "gender": _sample_value(rng, rng.choice(_GENDERS)),
                "type_of_admission_emergency_opd": _sample_value(
                    rng, rng.choice("EO"), ["e", "O ", "Unknown"]
                ),
                "duration_of_stay": _sample_value(
                    rng, str(nights + 1), [*_NUMBERS, "999", "3 days"]
                ),
                "duration_of_intensive_unit_stay": _sample_value(
                    rng, "0", ["-", "nil"]
                ),
                "outcome": _sample_value(rng, rng.choice(_OUTCOMES)),
                "ward": _sample_value(
                    rng, rng.choice(["ACUTE", "ACUTE", "SURG", "Unknown", "all"])
                ),
                "remarks": _sample_value(rng, "", _REMARKS),
            }
        )
    return _inject_duplicates(
        rng,
        rows,
        [
            {},
            {},
            {"gender": " f"},
            {"remarks": "NA"},
            {"age": "-0"},
            {"d_o_d": "1/6/2023"},
        ],
    )


APPOINTMENT_FILES = [
    "PatientId,AppointmentID,Age,No-show\n1,1,30,No\n\n2,2,NA,Yes\n3,3\n4,4,40,No,extra\n1,1,31,No",
    '\ufeff\r\n\r\n"No show", AGE ,Hipertension,Hypertension?,PATIENTID\r\nYes,"4,5",1,,5\r\n"a""b","",0,1,"6"\r\n',
    'PatientId,Neighbourhood,Hipertension\n7,"open,1\n7,x"y,1\n7,"x"y,1\n7, "x",1\n7,"""",1\n,,\n \n8,tail\r',
    "Gender,Age,Desk\nF,30,1\nF,30.0,2\nF,31,1\n,,\n",
    "Age,Gender\n3e1,F\n",
    "PatientId,No-show,No show\n9,Yes,No\n",
    'PatientId,"Age\n9,30\n',
    "#,?,PatientId\n1,2,3\n",
    "PatientId,,Age\n10,x,50\n",
    "PatientId,AppointmentID",
    "",
    "\n\r\n",
    "\ufeff",
]

ADMISSION_FILES = [
    "SNO,MRD No.,D.O.A,D.O.D,GENDER,DURATION OF STAY,OUTCOME\n1,1,1/4/2020,3/4/2020,F,3,DISCHARGE\n",
    "SNO,MRD No.,D.O.A,D.O.D,GENDER,DURATION OF STAY,OUTCOME\n2,2,2/4/2020,x,M,,dama\n",
    "SNO,MRD No.,DOA,Date of Discharge,GENDER,Duration,Disposition\n1,1,01/04/2020,2020-04-03, f,3,DISCHARGE\n",
    "Admission Date,DOA,D.O.A,discharge_date,ICU days,ICU stay\n1/1/2020,2/1/2020,,4/1/2020,1,2\n",
    'mrd_no,admission_date,dod,duration,remarks\n3,5/4/2020,1/4/2020,3 days,"'
    + 'a, ""b"" \\' * 4000
    + '"\n',
    "Age,Age \n1,2\n",
    "",
]


def report_files() -> list[dict]:
    base_timestamp = datetime(2023, 10, 29, 1, 30, 59, 999999, tzinfo=UTC)
    contents = {
        "a/1/figures/RQ1_Fig1.pdf": b"one",
        "a/2/figures/RQ1_Fig1.pdf": b"one",
        "a/3/figures/RQ1_Fig1.pdf": b"",
        "a/0/figures/RQ1_Fig1.pdf": b"",
        "b/1/figures/RQ1_Fig1.pdf": b"one",
        "_c[1]/1/figures/RQ1_Fig1.pdf": b"one",
        "_c[1]/.2/figures/RQ1_Fig1.pdf": b"two",
        "_c[1]/.2/figures/RQ2_Fig1.pdf": b"",
        "a/1/tables/RQ_Table.csv": b"\x00\xff",
        "a/1/tables/RQ2_Table1 (cópia).xlsx": b"two",
        "figures/RQ\n_Fig.pdf": b"top",
        "a/1/tables/RQ1_Fig1.pdf": b"no",
        "a/1/figures/old/RQ1_Fig1.pdf": b"no",
        "a/1/myfigures/RQ1_Fig1.pdf": b"no",
        "a/1/figures/rq1_fig1.pdf": b"no",
        "a/1/figures/RQ1_Fig1.pdf\n": b"no",
        "a/1/figures/RQ1_Fig1xpdf": b"no",
        "a/1/tables/RQ1_Table1.xlsx.tmp": b"no",
    }
    return [
        {
            "path": path,
            "content": content,
            "modified_at": base_timestamp + timedelta(hours=index // 2),
        }
        for index, (path, content) in enumerate(contents.items())
    ]


def ward_beds(seed: int = 3) -> list[dict]:
    rng = random.Random(seed)
    effective_dates = [
        None,
        date(2020, 1, 1),
        date(2025, 1, 5),
        *(date(2023, month, 1) for month in range(1, 13)),
    ]
    wards = ["ACUTE", "ACUTE", "SURG", "Unknown", "acute", None]
    bed_counts = [0, 1, 2, 5, 9, 20, -1, None]
    return [
        {
            "ward": rng.choice(wards),
            "valid_from": day,
            "staffed_beds": rng.choice(bed_counts),
        }
        for day in effective_dates * 4
    ]


def _make_file_rows(contents: list[str], first_id: int, step: int) -> list[dict]:
    return [
        {"content": text, "file_id": first_id + step * index}
        for index, text in enumerate(contents)
    ]


def tables() -> dict[str, list[dict]]:
    return {
        "appointments": appointments(),
        "admissions": admissions(),
        "appointment_files": _make_file_rows(APPOINTMENT_FILES, first_id=5, step=-1),
        "admission_files": _make_file_rows(ADMISSION_FILES, first_id=2**62, step=1),
        "report_files": report_files(),
        "ward_beds": ward_beds(),
    }
