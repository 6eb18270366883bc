"""Streaming queries over raw appointment and admission records.

Records can arrive months late and must not be dropped, so no watermarks are used. Deduplication
therefore relies on a persisted table rather than streaming state, which would grow without
bound on the executors. The merge logic is shared with the batch loads in ``jobs.loads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlight.analytics.cleaning import parse_appointments
from wardlight.exports import APPOINTMENTS, ROW_ORDER
from wardlight.jobs import loads
from wardlight.models.no_show import NoShowModel
from wardlight.sources.store import TableStore
from wardlight.streaming.batches import (
    create_checkpointed_writer,
    start_micro_batch_loads,
)

_SCORE_SCHEMA = "row_ord bigint, patientid string, appointmentid string, probability double, predicted bigint"


def start_clean_appointments(
    appointments: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`clean_appointments`, deduplicating by lowest ``row_ord``, not arrival order."""
    return start_micro_batch_loads(
        appointments,
        store,
        "clean_appointments",
        loads.merge_clean_appointments,
        interval,
    )


def clean_appointments(store: TableStore) -> DataFrame:
    """Return the cleaned appointments as of the last completed micro-batch."""
    return store.load(loads.CLEAN_APPOINTMENTS).drop("action", "load_id")


def start_no_show_rates(
    appointments: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`no_show_rates`, deduplicating on patient and appointment ID."""
    # Prune columns explicitly because Spark does not prune across the micro-batch boundary.
    pruned_df = appointments.select(
        ROW_ORDER, *APPOINTMENTS.ids, "appointmentday", "neighbourhood", "no_show"
    )
    return start_micro_batch_loads(
        pruned_df, store, "no_show_rates", loads.merge_no_show_rates, interval
    )


def no_show_rates(store: TableStore) -> DataFrame:
    """Return appointment counts, no-show counts and no-show rates per UTC day and department."""
    return store.load(loads.NO_SHOW_RATES).where("appointments > 0")


def start_bed_board(
    admissions: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`bed_board`, counting each stay once."""
    return start_micro_batch_loads(
        admissions, store, "bed_board", loads.merge_bed_board, interval
    )


def bed_board(store: TableStore) -> DataFrame:
    """Return admission, discharge and occupied bed counts per ward for days with activity."""
    return store.load(loads.BED_BOARD)


def start_scoring(
    appointments: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append a score for every record to :func:`scores`, using the model saved in ``store``."""
    scored_df = NoShowModel.load(store).score(parse_appointments(appointments))
    output_df = scored_df.select(
        ROW_ORDER, *APPOINTMENTS.ids, "probability", "predicted"
    )
    return (
        create_checkpointed_writer(output_df, store, "scoring", interval)
        .format("parquet")
        .start(_get_scores_path(store))
    )


def scores(store: TableStore) -> DataFrame:
    """Return the no-show scores written so far. Spark's file sink lists only files from committed batches."""
    return store.spark.read.schema(_SCORE_SCHEMA).parquet(_get_scores_path(store))


def _get_scores_path(store: TableStore) -> str:
    return f"{store.root}/streamed_no_show_scores"
