"""Per-key event lookups and interval merging, using windows instead of range joins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    unix_date,
    when,
)

from wardlight.operators.frames import union_all
from wardlight.operators.skew import SALT, Salting


def with_nearby_events(
    df: DataFrame,
    events: DataFrame,
    key: str,
    sum_cols: Sequence[str],
    direction: Literal["before", "after"],
    within_days: int | None = None,
) -> DataFrame:
    """For each row, aggregate the events with the same key that fall strictly before or after its ``day``.

    Adds the sum of each event column in ``sum_cols`` (0 if no events match), and the dates of the
    closest and second closest events as ``nearest_day`` and ``second_day``. Both inputs must have a
    non-null ``key`` and date ``day``, and are read more than once.

    Rows and events are unioned and aggregated over a window, avoiding a range join that would produce
    every pair. Rows with a hot key are salted across several tasks, and that key's events are
    pre-aggregated per day and replicated to each salt bucket.
    """
    if direction not in ("before", "after"):
        raise ValueError("direction must be 'before' or 'after'")
    salting = Salting.measure(df.select(key).unionByName(events.select(key)), key)
    events = events.select(key, "day", *sum_cols, col("day").alias("nearest_day"))
    hot_key_daily_totals = (
        events.where(salting.is_hot)
        .groupBy(key, "day", "nearest_day")
        .agg(
            expr("if(count(*) > 1, day, NULL) AS second_day"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        # Repartition this small aggregate so that replication to every salt bucket does not run in one task.
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "day")
    )
    timeline = union_all(
        [
            salting.scatter(df).withColumn("_is_row", lit(True)),
            events.where(~salting.is_hot).withColumn(SALT, lit(0)),
            salting.replicate(hot_key_daily_totals),
        ]
    )

    # Sort so that matching events precede the row in either direction, letting the window add each event once.
    sort_key, nearest = (
        (unix_date("day"), F.max)
        if direction == "before"
        else (-unix_date("day"), F.min)
    )
    window = Window.partitionBy(key, SALT).orderBy("_sweep")
    range_window = window.rangeBetween(
        Window.unboundedPreceding if within_days is None else -within_days, -1
    )
    previous_event_day = nearest("nearest_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    second_day = nearest(
        when(col("_is_row").isNull(), coalesce("second_day", "_event_before"))
    ).over(range_window)
    if within_days is not None:
        second_day = when(F.abs(datediff(second_day, "day")) <= within_days, second_day)
    return (
        timeline.withColumn("_sweep", sort_key)
        .withColumn("_event_before", previous_event_day)
        .select(
            *df.columns,
            *[
                coalesce(F.sum(name).over(range_window), lit(0)).alias(name)
                for name in sum_cols
            ],
            nearest("nearest_day").over(range_window).alias("nearest_day"),
            second_day.alias("second_day"),
            "_is_row",
        )
        .where("_is_row")
        .drop("_is_row")
    )


def merge_intervals(df: DataFrame, key: str, start_col: str, end_col: str) -> DataFrame:
    """Merge each key's date intervals that overlap by at least one day, directly or transitively.

    Bounds are inclusive, and the start must not be after the end. Returns ``key``, ``start_col``,
    ``end_col`` and the number of ``intervals`` merged. Intervals with the same start are aggregated
    first, so the window sees at most one row per key and calendar day.
    """
    window = Window.partitionBy(key).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = coalesce(col(start_col) > previous_max_end, lit(True))
    return (
        df.groupBy(key, start_col)
        .agg(F.max(end_col).alias(end_col), count("*").alias("intervals"))
        .withColumn("_opens", is_new_run.cast("int"))
        .withColumn(
            "_run",
            F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(key, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            F.sum("intervals").alias("intervals"),
        )
        .drop("_run")
    )
