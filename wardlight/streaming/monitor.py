"""Data quality monitoring for the appointment and admission streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.cells import null_if_missing, read_date, read_time
from wardlight.functions.dates import to_utc_date
from wardlight.operators.frames import stack
from wardlight.sources.store import TableStore
from wardlight.streaming.batches import start_micro_batch_loads

DELIVERY_QUALITY = "delivery_quality"

_KEYS = ("dataset", "received_on")


def _select_arrival_metrics(
    raw_df: DataFrame, patient_id_col: str, raw_date_col: str, event_day: Column
) -> DataFrame:
    return raw_df.select(
        to_utc_date(col("received_at")).alias("received_on"),
        null_if_missing(col(patient_id_col)).isNull().alias("no_patient"),
        null_if_missing(col(raw_date_col)).isNull().alias("no_day"),
        event_day.alias("event_day"),
    )


def compute_daily_delivery_quality(
    appointments: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Compute volume, missing IDs, missing or invalid dates and maximum lag per dataset and UTC arrival date.

    Lag is measured from the appointment or discharge date. The raw inputs may be streaming or batch DataFrames.
    """
    appointment_day = to_utc_date(read_time(col("appointmentday")))
    metrics_by_dataset = {
        "appointments": _select_arrival_metrics(
            appointments, "patientid", "appointmentday", appointment_day
        ),
        "admissions": _select_arrival_metrics(
            admissions, "mrd_no", "d_o_d", read_date(col("d_o_d"))
        ),
    }
    return (
        stack(metrics_by_dataset, "dataset")
        .groupBy(*_KEYS)
        .agg(
            expr("count(*) AS records"),
            expr("count_if(no_patient) AS missing_patient"),
            expr("count_if(no_day) AS missing_day"),
            expr("count_if(NOT no_day AND event_day IS NULL) AS unreadable_day"),
            expr("bigint(max(datediff(received_on, event_day))) AS max_lag_days"),
        )
    )


def start_delivery_monitor(
    appointments: DataFrame,
    admissions: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts daily metrics into ``delivery_quality``.

    No watermark is needed because state grows by only two small rows per day. Update mode emits
    the current day's metrics immediately and lets late records update their own arrival date's row.
    """

    def upsert_daily_metrics(
        target_store: TableStore, batch_df: DataFrame, load_id: str
    ) -> None:
        target_store.upsert(DELIVERY_QUALITY, batch_df, _KEYS, load_id)

    daily_metrics = compute_daily_delivery_quality(appointments, admissions)
    return start_micro_batch_loads(
        daily_metrics,
        store,
        DELIVERY_QUALITY,
        upsert_daily_metrics,
        interval,
        output_mode="update",
    )
