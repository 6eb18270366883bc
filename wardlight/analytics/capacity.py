"""Compare historical and forecast bed occupancy with staffed bed capacity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    isnull,
    last,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
)

from wardlight.analytics.occupancy import WARD_KEYS
from wardlight.operators.dedup import first_per_key
from wardlight.operators.frames import union_all
from wardlight.operators.timeseries import (
    DEFAULT_FORECAST,
    ForecastSettings,
    running_total,
)


def with_effective_staffed_beds(ward_days: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the latest ``staffed_beds`` as of each row's ``ward`` and ``date``, or null if there is none.

    Roster rows with a null ward, a null date or a null or negative count are ignored. The last entry per
    ward and day is kept. The as-of join uses a union and forward fill to avoid the fan-out of a range join.
    """
    valid_roster = roster.where(
        "ward IS NOT NULL AND valid_from IS NOT NULL AND staffed_beds >= 0"
    )
    deduped_roster = first_per_key(
        valid_roster, ["ward", "valid_from"], [desc("row_ord")]
    )
    timeline = union_all(
        [
            ward_days,
            deduped_roster.selectExpr(
                "ward", "valid_from AS date", "staffed_beds AS figure"
            ),
        ]
    )
    fill_window = (
        Window.partitionBy("ward")
        .orderBy("date", isnull("figure"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_beds = last("figure", ignorenulls=True).over(fill_window)
    return (
        timeline.withColumn("staffed_beds", effective_beds)
        .where("figure IS NULL")
        .drop("figure")
    )


def occupancy_rates(series: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute each ward's daily ratio of ``occupied_beds`` to staffed beds and its cumulative days over capacity."""
    return (
        with_effective_staffed_beds(series, roster)
        .withColumn("occupancy_rate", try_divide("occupied_beds", "staffed_beds"))
        .withColumn("over_capacity", expr("occupied_beds > staffed_beds"))
        .withColumn(
            "days_over_capacity",
            running_total(expr("if(over_capacity, 1, 0)"), WARD_KEYS),
        )
    )


def _scenario_counts(
    series: DataFrame, planning_day: date, settings: ForecastSettings
) -> DataFrame:
    """Count ``scenarios`` per ward, day ahead and integer demand in ``beds``, plus a zero-count row with null ``beds``.

    Levels are stored as rolling sums rather than means to keep the arithmetic exact.
    """
    window_size = settings.window
    date_window = Window.partitionBy("ward").orderBy("date")
    last_day = coalesce(date_sub(lead("date").over(date_window), 1), lit(planning_day))
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    demand_sql = f"forecast + {window_size} * get(later, days_ahead - 1) - level"
    return (
        series.where(col("date") <= planning_day)
        .withColumn("last_day", last_day)
        .withColumn("date", explode(sequence("date", "last_day")))
        .withColumns(
            {
                "days": row_number().over(date_window),
                "level": F.sum("occupied_beds").over(
                    date_window.rowsBetween(1 - window_size, 0)
                ),
                "later": collect_list("occupied_beds").over(
                    date_window.rowsBetween(1, settings.horizon)
                ),
            }
        )
        .where(f"days >= {window_size}")
        .withColumn("forecast", last("level").over(unbounded_window))
        .withColumn("days_ahead", expr(f"explode(sequence(1, {settings.horizon}))"))
        .withColumn(
            "beds",
            expr(
                f"if({demand_sql} < 0, 0, ({demand_sql} + {window_size - 1}) div {window_size})"
            ),
        )
        .groupBy(
            "ward",
            "days_ahead",
            (col("forecast") / window_size).alias("forecast"),
            "beds",
        )
        .agg(count("beds").alias("scenarios"))
    )


def forecast_bed_shortage(
    series: DataFrame,
    roster: DataFrame,
    planning_day: date,
    settings: ForecastSettings = DEFAULT_FORECAST,
    coverage_percent: int = 95,
) -> DataFrame:
    """Forecast the required beds and the shortage risk for each ward and day after ``planning_day``.

    Each historical day yields a scenario: the flat forecast plus the backtest error from that day at
    the same horizon. ``beds_needed`` covers ``coverage_percent`` of the scenarios. A series that ends
    early is forward-filled, and wards with less than one full window of history are excluded.
    """
    counts = _scenario_counts(series, planning_day, settings)
    with_capacity = with_effective_staffed_beds(
        counts.withColumn("date", date_add(lit(planning_day), "days_ahead")), roster
    )
    day_window = Window.partitionBy("ward", "days_ahead")
    meets_coverage = 100 * F.sum("scenarios").over(
        day_window.orderBy("beds")
    ) >= coverage_percent * F.sum("scenarios").over(day_window)
    return (
        with_capacity.withColumn("enough", meets_coverage)
        .groupBy("ward", expr("bigint(days_ahead) AS days_ahead"), "date", "forecast")
        .agg(
            F.sum("scenarios").alias("scenarios"),
            expr("min(if(enough, beds, NULL)) AS beds_needed"),
            F.max("staffed_beds").alias("staffed_beds"),
            expr(
                "try_divide(sum(scenarios * int(beds > staffed_beds)), sum(scenarios)) AS shortage_risk"
            ),
        )
    )
