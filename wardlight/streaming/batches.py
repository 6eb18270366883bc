"""Helpers for starting streaming queries that resume from their checkpoints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlight.sources.store import TableStore


def create_checkpointed_writer(
    stream_df: DataFrame, store: TableStore, name: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoint alongside its target tables.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without
    one, it processes all available data and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    ).trigger(**trigger)


def start_micro_batch_loads(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    merge_fn: Callable[[TableStore, DataFrame, str], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``merge_fn`` as a separate load.

    After a restart, Spark may replay the last batch with the same batch id. The load id includes the
    batch id and the store skips loads that are already committed, which gives exactly-once semantics.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_fn(store, batch_df, f"{name}-{batch_id}")

    return (
        create_checkpointed_writer(stream_df, store, name, interval)
        .outputMode(output_mode)
        .foreachBatch(merge_batch)
        .start()
    )
