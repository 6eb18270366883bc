"""Streaming ingestion of whole CSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from wardlight.exports import EXPORTS, ExportSchema
from wardlight.jobs import loads
from wardlight.jobs.ingest import save_snapshot
from wardlight.operators.frames import stack, union_all
from wardlight.operators.joins import broadcast_if_small
from wardlight.operators.ordering import with_position
from wardlight.sources.deliveries import Deliveries
from wardlight.sources.folders import stream_folder, find_empty_and_skipped_files
from wardlight.sources.scratch import scratch_scope
from wardlight.sources.store import TableStore
from wardlight.streaming.batches import start_micro_batch_loads


@dataclass(frozen=True)
class _FileIngestor:
    export: ExportSchema
    keep_unknown: bool = False
    keep_clean: bool = False
    folder: str | None = None

    @property
    def ledger(self) -> str:
        return f"ledger_{self.export.name}"

    def append(
        self,
        store: TableStore,
        files: DataFrame,
        load_id: str,
        manifest: DataFrame | None = None,
    ) -> None:
        """Append a batch of files to ``raw_<dataset>``, ``rejected_<dataset>`` and ``ledger_<dataset>``.

        The ledger is written last and counts the persisted rows, so every file it lists is fully ingested.
        """
        raw, rejected = save_snapshot(
            store, Deliveries.from_table(files, self.export, self.keep_unknown), load_id
        )
        if self.keep_clean:
            target_exists = store.exists(loads.get_merged_table_name(self.export))
            loads.merge_source_records(
                store,
                self.export,
                raw if target_exists else store.load(f"raw_{self.export.name}"),
                load_id,
            )
        manifest = (files if manifest is None else manifest).select("file_id", "path")
        ledger_rows = (
            stack(
                {
                    "raw": raw.select("file_id"),
                    "rejected": rejected.select("file_id"),
                    "file": manifest,
                },
                "layer",
            )
            .groupBy("file_id")
            .agg(
                F.max("path").alias("path"),
                expr("count_if(layer != 'file') AS records"),
                expr("count_if(layer = 'raw') AS loaded"),
                expr("count_if(layer = 'rejected') AS rejected"),
            )
        )
        store.append(self.ledger, ledger_rows, load_id)

    def number_and_append(
        self, store: TableStore, files: DataFrame, load_id: str
    ) -> None:
        """Assign sequential file IDs in arrival order and append the batch. A retry reuses the same IDs.

        Empty files sort last because more may arrive before a retry, which would shift the other IDs.
        """
        if store.has_load(self.ledger, load_id):
            return
        ingested = store.load(self.ledger) if store.exists(self.ledger) else None
        max_file_id = (
            0
            if ingested is None
            else ingested.selectExpr("coalesce(max(file_id), 0)").first()[0]
        )
        new_file_dfs = [files.selectExpr("path", "received_at", "false AS is_empty")]
        if self.folder:
            empty_files = self.report_skipped(store).selectExpr(
                "path", "modified_at AS received_at", "true AS is_empty"
            )
            new_file_dfs.append(
                empty_files
                if ingested is None
                else empty_files.join(ingested, "path", "left_anti")
            )
        with scratch_scope(store.spark):
            file_ids = with_position(
                union_all(new_file_dfs),
                ["is_empty", "received_at", "path"],
                "file_id",
                start=max_file_id + 1,
            )
            self.append(
                store,
                files.join(
                    broadcast_if_small(file_ids.select("path", "file_id")), "path"
                ),
                load_id,
                file_ids,
            )

    def report_skipped(self, store: TableStore) -> DataFrame:
        """Record the folder's non-delivery files in ``skipped_<dataset>`` and return its empty delivery files."""
        empty_files, skipped_files = find_empty_and_skipped_files(
            store.spark, self.folder
        )
        store.save(f"skipped_{self.export.name}", skipped_files)
        return empty_files


def start_file_ingest(
    files: DataFrame | str,
    export: ExportSchema,
    store: TableStore,
    interval: str | None = None,
    *,
    keep_unknown: bool = False,
    keep_clean: bool = False,
) -> StreamingQuery:
    """Start exactly-once ingestion from a landing folder or a stream with one row per file.

    An input stream must have ``path`` and ``content`` columns, plus either ``file_id`` or ``received_at``
    (used to assign IDs). Malformed content is quarantined with a reason and never fails the query.

    Args:
        keep_unknown: Preserve unmapped fields in ``unknown_cells``, so new source columns need
            no schema change. These fields are then included in record comparisons.
        keep_clean: Also maintain the table read by :func:`clean_deliveries`.
    """
    ingestor = _FileIngestor(
        export, keep_unknown, keep_clean, files if isinstance(files, str) else None
    )
    if ingestor.folder:
        files = stream_folder(store.spark, ingestor.folder)
        ingestor.report_skipped(store)
    append_batch = (
        ingestor.append if "file_id" in files.columns else ingestor.number_and_append
    )
    return start_micro_batch_loads(
        files, store, f"{export.name}_files", append_batch, interval
    )


def ledger(store: TableStore) -> DataFrame:
    """Return the ``records``, ``loaded`` and ``rejected`` counts per ``dataset`` and file."""
    return stack(
        {export.name: store.load(f"ledger_{export.name}") for export in EXPORTS},
        "dataset",
    )


def clean_deliveries(store: TableStore, export: ExportSchema) -> DataFrame:
    """Return typed records from all ingested files, deduplicated by keeping the lowest file ID and line number."""
    return store.load(loads.get_merged_table_name(export)).drop(
        loads.RECORD, "action", "load_id"
    )
