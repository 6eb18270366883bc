"""Analyse patient journeys across appointments and stays. Inputs are the cleaned tables.

``patientid`` and ``mrd_no`` share one key space and are compared as exact strings. Walk-in patients
share a single hot key that covers a large part of both tables; every function here handles this skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from wardlight.exports import ROW_ORDER
from wardlight.functions.dates import to_utc_date, year_month
from wardlight.operators.frames import stack
from wardlight.operators.timelines import merge_intervals, with_nearby_events
from wardlight.sources.scratch import materialize

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def _build_encounters(appointments: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return one row per appointment or stay with a non-null patient key, dated by appointment or admission date."""
    sources = {
        "appointments": appointments.select(
            col("patientid").alias("patient_key"),
            to_utc_date(col("appointmentday")).alias("day"),
            "no_show_flag",
        ),
        "admissions": admissions.selectExpr(
            "mrd_no AS patient_key", "d_o_a AS day", "final_los"
        ),
    }
    return stack(sources, "source").where("patient_key IS NOT NULL")


def patient_utilisation(appointments: DataFrame, admissions: DataFrame) -> DataFrame:
    """Aggregate appointments, no-shows, admissions, bed days and first and last contact dates per patient."""
    return (
        _build_encounters(appointments, admissions)
        .groupBy("patient_key")
        .agg(
            expr("count_if(source = 'appointments') AS appointments"),
            expr("count_if(no_show_flag = 1) AS no_shows"),
            expr("count_if(source = 'admissions') AS admissions"),
            expr("sum(greatest(final_los, 0)) AS bed_days"),
            F.min("day").alias("first_contact"),
            F.max("day").alias("last_contact"),
        )
    )


def approximate_distinct_patients(
    appointments: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Estimate distinct patients per month, per year and overall, for each source and for both combined.

    HyperLogLog sketches are built once per source and month, then merged for all coarser grains.
    """
    monthly_sketches = (
        _build_encounters(appointments, admissions)
        .where("day IS NOT NULL")
        .groupBy("source", year_month(col("day")).alias("month"))
        .agg(
            count("*").alias("contacts"),
            hll_sketch_agg("patient_key", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", expr("explode(array(month, left(month, 4), 'all'))")
        )
        .withColumn("source", expr("explode(array(source, 'both'))"))
        .groupBy("source", "period")
        .agg(
            F.sum("contacts").alias("contacts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        )
    )


def no_show_history(appointments: DataFrame) -> DataFrame:
    """Compute each appointment's no-show history from the patient's other appointments before its booking date."""
    visits = materialize(
        appointments.where("patientid IS NOT NULL").select(
            ROW_ORDER,
            "patientid",
            to_utc_date(col("scheduledday")).alias("booked"),
            to_utc_date(col("appointmentday")).alias("held"),
            expr("int(no_show_flag <=> 1) AS missed"),
        )
    )
    visit_events = visits.where("held IS NOT NULL").selectExpr(
        "patientid", "held AS day", "1 AS visits", "missed AS misses"
    )
    bookings = visits.where("booked IS NOT NULL").withColumnRenamed("booked", "day")
    # An appointment dated before its booking date is counted in its own history and must be subtracted.
    self_match_sql = "coalesce(held < day, false)"
    return (
        with_nearby_events(
            bookings, visit_events, "patientid", ["visits", "misses"], "before"
        )
        .withColumns(
            {
                "visits": expr(f"visits - int({self_match_sql})"),
                "misses": expr(f"misses - if({self_match_sql}, missed, 0)"),
            }
        )
        .selectExpr(
            ROW_ORDER,
            "patientid",
            "visits AS prior_appointments",
            "misses AS prior_no_shows",
            "try_divide(misses, visits) AS prior_no_show_rate",
            "if(held = nearest_day, second_day, nearest_day) AS last_appointment",
        )
    )


def readmissions(admissions: DataFrame, within_days: int = 30) -> DataFrame:
    """Find the next admission after each completed stay's discharge date and flag readmissions. Excludes deaths."""
    stays = materialize(
        admissions.where("mrd_no IS NOT NULL AND d_o_a IS NOT NULL").selectExpr(
            ROW_ORDER, "mrd_no", "d_o_a", "d_o_d", "outcome_norm <=> 'DEATH' AS died"
        )
    )
    discharges = stays.where("d_o_d >= d_o_a AND NOT died").selectExpr(
        ROW_ORDER, "mrd_no", "d_o_d AS day"
    )
    next_admissions = with_nearby_events(
        discharges, stays.selectExpr("mrd_no", "d_o_a AS day"), "mrd_no", [], "after"
    )
    return next_admissions.selectExpr(
        ROW_ORDER,
        "mrd_no",
        "day AS d_o_d",
        "nearest_day AS next_admission",
        "bigint(datediff(nearest_day, day)) AS days_to_next",
        f"coalesce(datediff(nearest_day, day) <= {within_days}, false) AS readmitted",
    )


def discharge_follow_up(
    appointments: DataFrame, admissions: DataFrame, within_days: int = 30
) -> DataFrame:
    """Count the patient's follow-up appointments and no-shows in the ``within_days`` days after each discharge."""
    sources = {
        "discharge": admissions.selectExpr(ROW_ORDER, "mrd_no", "d_o_d AS day"),
        "visit": appointments.select(
            col("patientid").alias("mrd_no"),
            to_utc_date(col("appointmentday")).alias("day"),
            expr("int(no_show_flag <=> 1) AS missed"),
        ),
    }
    events = materialize(
        stack(sources, "kind").where("mrd_no IS NOT NULL AND day IS NOT NULL")
    )
    discharges = events.where("kind = 'discharge'").select(ROW_ORDER, "mrd_no", "day")
    visits = events.where("kind = 'visit'").withColumn("follow_ups", lit(1))
    return with_nearby_events(
        discharges, visits, "mrd_no", ["follow_ups", "missed"], "after", within_days
    ).selectExpr(
        ROW_ORDER,
        "mrd_no",
        "day AS d_o_d",
        "follow_ups",
        "missed",
        "nearest_day AS first_follow_up",
    )


def stay_episodes(admissions: DataFrame) -> DataFrame:
    """Merge each patient's completed stays into non-overlapping episodes, treating both end dates as inclusive."""
    completed_stays = admissions.where("mrd_no IS NOT NULL AND d_o_d >= d_o_a")
    return merge_intervals(completed_stays, "mrd_no", "d_o_a", "d_o_d").selectExpr(
        "mrd_no",
        "d_o_a AS episode_start",
        "d_o_d AS episode_end",
        "intervals AS stays",
        "datediff(d_o_d, d_o_a) + 1L AS bed_days",
    )
