"""Validation rules that clean records must pass for accurate reporting, and a day/month swap repair."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    datediff,
    expr,
    lit,
    when,
)

from wardlight.exports import ROW_ORDER
from wardlight.functions.cells import read_date, read_number
from wardlight.functions.clinical import age_band
from wardlight.functions.dates import to_utc_date


def appointment_rules() -> dict[str, Column]:
    """Return the violation conditions for clean appointments, keyed by rule name."""
    return {
        "missing_id": expr("patientid IS NULL OR appointmentid IS NULL"),
        "no_wait": expr("scheduledday IS NULL OR appointmentday IS NULL"),
        "booked_after": to_utc_date(col("scheduledday"))
        > to_utc_date(col("appointmentday")),
        "no_age_band": age_band(col("age")).isNull(),
        "no_label": col("no_show_flag").isNull(),
    }


def admission_rules() -> dict[str, Column]:
    """Return the violation conditions for clean admissions, keyed by rule name."""
    return {
        "missing_id": col("mrd_no").isNull(),
        "no_admission_date": col("d_o_a").isNull(),
        "no_discharge_date": col("d_o_d").isNull(),
        "ends_before_start": expr("d_o_d < d_o_a"),
        "invalid_los": expr("final_los IS NULL OR final_los < 0"),
        "no_age_band": age_band(col("age")).isNull(),
    }


def with_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``broken_rules``, a possibly empty array naming the rules whose violation condition is true."""
    violations = [
        when(condition, name).otherwise("") for name, condition in rules.items()
    ]
    return df.withColumn("broken_rules", array_remove(array(*violations), ""))


def find_swapped_date_repairs(raw: DataFrame) -> DataFrame:
    """Find raw admissions whose dates match the reported duration only when parsed month-first.

    The reported duration includes both the admission and discharge dates.
    """
    parsed_dates = {
        f"{prefix}_{name}": read_date(col(name), day_first=day_first)
        for prefix, day_first in (("read", True), ("repaired", False))
        for name in ("d_o_a", "d_o_d")
    }
    duration = read_number(col("duration_of_stay"))

    def matches_los(prefix: str) -> Column:
        return coalesce(
            datediff(f"{prefix}_d_o_d", f"{prefix}_d_o_a") + 1 == duration, lit(False)
        )

    return (
        raw.withColumns(parsed_dates)
        .where(~matches_los("read") & matches_los("repaired"))
        .select(ROW_ORDER, *parsed_dates)
    )
