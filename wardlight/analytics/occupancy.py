"""Compute daily occupied beds from cleaned admissions.

Two definitions are used. The warehouse *census* excludes the discharge day and may be negative.
The *occupancy* used for forecasting includes the discharge day and clamps negative values to 0.
In both, an admission or discharge date is counted even if the other is null.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lag, lit, when

from wardlight.functions.clinical import inpatient_label
from wardlight.operators.frames import explode_variants
from wardlight.operators.timeseries import daily_flow, fill_calendar, running_total

WARD_KEYS = ("ward",)


def with_ward_label(admissions: DataFrame) -> DataFrame:
    """Label missing wards as unknown."""
    return admissions.withColumn("ward", inpatient_label("ward"))


def census_flow(admissions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count admissions (``arrivals``) and discharges (``departures``) per key and date."""
    return daily_flow(admissions, col("d_o_a"), col("d_o_d"), keys)


def with_occupied_beds(flow: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``occupied_beds``, the running total of arrivals minus departures up to and including each date."""
    return flow.withColumn(
        "occupied_beds", running_total(expr("arrivals - departures"), keys)
    )


def daily_census(admissions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the gap-filled census of ``occupied_beds`` per key and ``date``."""
    return with_occupied_beds(
        fill_calendar(census_flow(admissions, keys), keys), keys
    ).drop("arrivals", "departures")


def update_census(census: DataFrame, new_stays: DataFrame) -> DataFrame:
    """Incrementally update a :func:`daily_census` result with new stays, without reprocessing the original stays."""
    daily_change = col("occupied_beds") - lag("occupied_beds", 1, 0).over(
        Window.orderBy("date")
    )
    changes = census.select("date", daily_change.alias("change")).unionByName(
        census_flow(new_stays).selectExpr("date", "arrivals - departures AS change")
    )
    filled_changes = fill_calendar(
        changes.groupBy("date").agg(F.sum("change").alias("change"))
    )
    return filled_changes.select(
        "date", running_total(col("change")).alias("occupied_beds")
    )


def daily_occupancy(
    admissions: DataFrame,
    keys: Sequence[str] = (),
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Compute gap-filled daily occupancy and patient flow.

    Values are clamped to 0 after the running total, so a negative balance carries forward until it is offset.

    Args:
        date_range: First and last day to report, so that a mistyped year does not inflate the
            calendar. Earlier stays still count towards the opening balance.
    """
    stay_bounds, in_range = [col("d_o_a"), date_add("d_o_d", 1)], lit(True)
    if date_range:
        min_date = date_range[0] - timedelta(days=1)
        max_date = date_range[1] + timedelta(days=1)
        stay_bounds = [
            when(day < min_date, min_date).when(day > max_date, max_date).otherwise(day)
            for day in stay_bounds
        ]
        in_range = col("date").between(*date_range)
    series = with_occupied_beds(
        fill_calendar(daily_flow(admissions, *stay_bounds, keys), keys), keys
    )
    return series.where(in_range).selectExpr(
        *keys,
        "date",
        "arrivals",
        "departures",
        "arrivals - departures AS net_flow",
        "greatest(occupied_beds, 0) AS occupied_beds",
    )


def trim_to_last_admission(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Drop the days after the last admission from a :func:`daily_occupancy` series.

    The export contains only discharges for those days, so occupancy falls artificially and a
    forecast based on them would be far too low.
    """
    last_arrival = F.max(when(col("arrivals") > 0, col("date"))).over(
        Window.partitionBy(*keys)
    )
    return (
        series.withColumn("_last_arrival", last_arrival)
        .where("date <= _last_arrival")
        .drop("_last_arrival")
    )


def ward_occupancy(admissions: DataFrame) -> DataFrame:
    """Compute daily occupancy for each ward over that ward's date range."""
    return daily_occupancy(with_ward_label(admissions), WARD_KEYS).select(
        "ward", "date", "occupied_beds"
    )


def census_drift(admissions: DataFrame) -> DataFrame:
    """Break down the census into complete stays and the drift caused by missing or reversed dates."""
    # Stay category -> (SQL condition, sign of its contribution to the census).
    categories = {
        "complete_stays": ("d_o_a <= d_o_d", 1),
        "never_discharged": ("d_o_d IS NULL", 1),
        "never_admitted": ("d_o_a IS NULL", -1),
        "reversed_stays": ("d_o_a > d_o_d", -1),
    }
    events = explode_variants(
        {"date": col("d_o_a"), "beds": 1}, {"date": col("d_o_d"), "beds": -1}
    )
    changes = (
        admissions.select("d_o_a", "d_o_d", events)
        .where("date IS NOT NULL")
        .groupBy("date")
        .agg(
            *[
                expr(f"sum(if({condition}, {sign} * beds, 0))").alias(name)
                for name, (condition, sign) in categories.items()
            ],
            F.sum("beds").alias("occupied_beds"),
        )
    )
    totals = [
        running_total(col(name)).alias(name) for name in (*categories, "occupied_beds")
    ]
    return fill_calendar(changes).select("date", *totals)
