"""Hospital business rules for waiting time, no-shows, length of stay, outcomes and age bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    datediff,
    floor,
    lit,
    try_element_at,
    when,
)

from wardlight.functions.cells import read_number, strip_and_upper
from wardlight.functions.dates import SECONDS_PER_DAY, seconds_between

# Maps each age band label to (inclusive lower bound, exclusive upper bound).
AGE_BANDS = {
    "0-11": (0, 12),
    "12-17": (12, 18),
    "18-29": (18, 30),
    "30-44": (30, 45),
    "45-59": (45, 60),
    "60-74": (60, 75),
    "75-89": (75, 90),
    "90+": (90, 120),
}

# Maps outcome codes in the inpatient export to their reporting names.
OUTCOME_NAMES = {
    "EXPIRY": "DEATH",
    "DISCHARGE": "DISCHARGED",
    "DAMA": "LEFT_AGAINST_ADVICE",
    "LAMA": "LEFT_AGAINST_ADVICE",
}

# Default labels for null categories. Outpatient and inpatient reports use different capitalisation.
OUTPATIENT_UNKNOWN = "unknown"
INPATIENT_UNKNOWN = "Unknown"


def outpatient_label(category: Column | str) -> Column:
    """Fill a null neighbourhood or age band with the default label for outpatient reports."""
    return coalesce(category, lit(OUTPATIENT_UNKNOWN))


def inpatient_label(category: Column | str) -> Column:
    """Fill a null ward, admission type or outcome with the default label for inpatient reports."""
    return coalesce(category, lit(INPATIENT_UNKNOWN))


def waiting_days(scheduled_at: Column, appointment_at: Column) -> Column:
    """Return the number of 24-hour days from booking to appointment, rounded down.

    A booking made at 09:30 for an appointment at 00:00 on the same date therefore returns -1.
    """
    return floor(seconds_between(scheduled_at, appointment_at) / SECONDS_PER_DAY)


def no_show_flag(no_show: Column) -> Column:
    """Return 1 for exactly ``Yes`` (no-show), 0 for exactly ``No`` (attended), otherwise null."""
    return when(no_show == "Yes", 1.0).when(no_show == "No", 0.0)


def computed_los(admission_date: Column, discharge_date: Column) -> Column:
    """Return the length of stay in nights; negative if discharge precedes admission."""
    return datediff(discharge_date, admission_date).cast("long")


def final_los(reported: Column, computed: Column) -> Column:
    """Return the reported length of stay if it parses as a number (even if negative), else the computed one."""
    return coalesce(read_number(reported), computed.cast("double"))


def normalised_outcome(outcome: Column) -> Column:
    """Trim and upper-case the outcome, then map known codes to their reporting names."""
    code = strip_and_upper(outcome)
    outcome_map = create_map(
        *[lit(text) for pair in OUTCOME_NAMES.items() for text in pair]
    )
    return coalesce(try_element_at(outcome_map, code), code)


def age_band(age: Column) -> Column:
    """Return the age band label, or null if the age is null or out of range."""
    return coalesce(
        *[
            when((age >= low) & (age < high), label)
            for label, (low, high) in AGE_BANDS.items()
        ]
    )
