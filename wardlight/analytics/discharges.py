"""Forecast discharges of currently admitted patients per ward."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    date_diff,
    desc,
    expr,
    lag,
    least,
    lit,
    map_from_entries,
    product,
    struct,
)

from wardlight.analytics.occupancy import WARD_KEYS, with_ward_label
from wardlight.operators.timeseries import DEFAULT_FORECAST, running_total


def estimate_stay_survival(stays: DataFrame, as_of: date) -> DataFrame:
    """Estimate each ward's Kaplan-Meier curve as of a date: the probability of ``staying`` longer than ``days``.

    Stays still open on ``as_of`` are right-censored and counted in ``open_stays`` to avoid bias against
    long stays. Stays that begin later, have no admission date or end before they begin are ignored.
    Stays are pre-aggregated by length, so a ward's window partition has at most one row per day of history.
    """
    has_ended = coalesce(col("d_o_d") <= as_of, lit(False))
    counts = (
        with_ward_label(stays)
        .where((col("d_o_a") <= as_of) & expr("d_o_d IS NULL OR d_o_d >= d_o_a"))
        .groupBy("ward", date_diff(least("d_o_d", lit(as_of)), "d_o_a").alias("days"))
        .agg(
            count_if(has_ended).alias("ended"), count_if(~has_ended).alias("open_stays")
        )
    )
    ward_window = Window.partitionBy("ward")
    return counts.withColumn(
        "at_risk",
        F.sum(expr("ended + open_stays")).over(ward_window.orderBy(desc("days"))),
    ).withColumn(
        "staying",
        product(expr("1 - ended / at_risk")).over(ward_window.orderBy("days")),
    )


def forecast_discharges(
    stays: DataFrame, planning_day: date, horizon: int = DEFAULT_FORECAST.horizon
) -> DataFrame:
    """Forecast daily discharges per ward for the ``open_stays`` at the end of ``planning_day``.

    Each open stay uses its ward's :func:`estimate_stay_survival` curve, conditioned on its elapsed days. A stay
    longer than every completed stay (e.g. an unrecorded discharge) is expected to remain open.
    ``deviation`` is the standard deviation, assuming independent patients.
    """
    los_window = Window.partitionBy("ward").orderBy("days")
    future_discharge_probs = collect_list(struct("days", "leaving")).over(
        los_window.rangeBetween(1, horizon)
    )
    return (
        estimate_stay_survival(stays, planning_day)
        .withColumn(
            "leaving",
            lag("staying", default=1.0).over(los_window) * expr("ended / at_risk"),
        )
        .withColumn("later", map_from_entries(future_discharge_probs))
        .where("open_stays > 0")
        .withColumn("days_ahead", expr(f"explode(sequence(1, {horizon}))"))
        .withColumn(
            "chance",
            expr("coalesce(try_element_at(later, days + days_ahead), 0) / staying"),
        )
        .withColumn("date", date_add(lit(planning_day), "days_ahead"))
        .groupBy("ward", expr("bigint(days_ahead) AS days_ahead"), "date")
        .agg(
            F.sum("open_stays").alias("open_stays"),
            expr("sum(open_stays * chance) AS expected_discharges"),
            expr("sqrt(sum(open_stays * chance * (1 - chance))) AS deviation"),
        )
        .withColumn(
            "expected_remaining",
            col("open_stays") - running_total(col("expected_discharges"), WARD_KEYS),
        )
    )
