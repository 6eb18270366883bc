"""Ingest source files into raw snapshots and build the clean tables from them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from wardlight.analytics import quality
from wardlight.analytics.cleaning import CLEANERS
from wardlight.analytics.quality import Layer
from wardlight.exports import EXPORTS
from wardlight.operators.frames import explode_variants, stack, union_all
from wardlight.session import run_concurrently
from wardlight.sources.deliveries import REJECT_COLUMNS, Deliveries
from wardlight.sources.scratch import materialize
from wardlight.sources.store import TableStore

log = logging.getLogger(__name__)


def load_layer(store: TableStore, layer: str) -> dict[str, DataFrame]:
    """Load each dataset's ``<layer>_<dataset>`` table for a layer such as ``raw`` or ``clean``."""
    return {export.name: store.load(f"{layer}_{export.name}") for export in EXPORTS}


def _count_rows_by_dataset(layers: Mapping[str, Layer]) -> DataFrame:
    """Return one row per ``dataset``, with a row count column named after each layer."""
    projected = {
        name: {dataset: df.select() for dataset, df in layer.items()}
        for name, layer in layers.items()
    }
    stacked = stack(
        {name: stack(layer, "of") for name, layer in projected.items()}, "layer"
    )
    count_exprs = [
        {
            "dataset": dataset,
            **{
                name: expr(f"count_if(layer = '{name}' AND `of` = '{dataset}')")
                for name in layers
            },
        }
        for dataset in next(iter(layers.values()))
    ]
    return stacked.select(explode_variants(*count_exprs))


def save_snapshot(
    store: TableStore, delivered: Deliveries, load_id: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Parse the files once into ``raw_<dataset>`` and the quarantine table ``rejected_<dataset>``, and return both.

    With a ``load_id``, records are appended idempotently. Without one, the tables are overwritten.
    """
    raw_table = f"raw_{delivered.export.name}"
    rejected_table = f"rejected_{delivered.export.name}"
    destination = when(col("reason").isNull(), raw_table).otherwise(rejected_table)
    columns_by_table = {
        raw_table: delivered.raw_columns,
        rejected_table: REJECT_COLUMNS,
    }
    saved = store.save_divided(
        delivered.parsed(), destination, columns_by_table, load_id
    )
    return saved[raw_table], saved[rejected_table]


def extract(store: TableStore, deliveries: Sequence[Deliveries]) -> DataFrame:
    """Save each export's snapshot, rejected records and file id-to-path mapping (``files_<dataset>``).

    Returns the row counts of all three. Files not recognised as deliveries are listed in ``skipped_<dataset>``.
    """
    sources = {source.export.name: source for source in deliveries}
    listings = {
        f"files_{dataset}": source.files.drop("header")
        for dataset, source in sources.items()
    }
    listings |= {
        f"skipped_{name}": source.skipped
        for name, source in sources.items()
        if source.skipped is not None
    }
    snapshot_tasks = {
        dataset: partial(save_snapshot, store, source)
        for dataset, source in sources.items()
    }
    saved = run_concurrently(
        store.spark, snapshot_tasks | {"listings": partial(store.save_all, listings)}
    )
    layers = {
        "files": {
            dataset: saved["listings"][f"files_{dataset}"] for dataset in sources
        },
        "snapshot_rows": {dataset: saved[dataset][0] for dataset in sources},
        "rejected": {dataset: saved[dataset][1] for dataset in sources},
    }
    return _count_rows_by_dataset(layers).selectExpr(
        "dataset",
        "files",
        "rejected + snapshot_rows AS records",
        "rejected",
        "snapshot_rows",
    )


def cleaning_counts(raw: Layer, clean: Layer) -> DataFrame:
    """Count the rows before and after cleaning, and the duplicates removed, per ``dataset``."""
    counts = _count_rows_by_dataset({"rows_raw": raw, "rows_clean": clean})
    return counts.withColumn("rows_removed", expr("rows_raw - rows_clean"))


def save_clean(store: TableStore, dataset: str, raw: DataFrame) -> DataFrame:
    """Save and return ``clean_<dataset>``. Kept and dropped row counts are logged and saved to ``counts_<dataset>``."""
    clean = store.save(f"clean_{dataset}", CLEANERS[dataset](raw))
    counts = store.save(
        f"counts_{dataset}", cleaning_counts({dataset: raw}, {dataset: clean})
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Cleaned %s: kept %d rows, dropped %d repeats",
            *counts.drop("rows_raw").first(),
        )
    return clean


def clean_snapshots(store: TableStore) -> DataFrame:
    """Clean the saved snapshots, save ``cleaning_summary`` and ``top_missing_columns``, and return the summary."""

    def clean_and_profile(dataset: str) -> DataFrame:
        clean = save_clean(store, dataset, store.load(f"raw_{dataset}"))
        return materialize(quality.null_profiles({dataset: clean}))

    cleaning_tasks = {
        export.name: partial(clean_and_profile, export.name) for export in EXPORTS
    }
    profiles = union_all(run_concurrently(store.spark, cleaning_tasks).values())
    counts = union_all(load_layer(store, "counts").values())
    reports = {
        "cleaning_summary": counts.join(
            quality.with_cell_totals(profiles).select("dataset", "null_cells"),
            "dataset",
        ),
        "top_missing_columns": quality.top_missing_columns(profiles),
    }
    return store.save_all(reports)["cleaning_summary"]


def ingest_and_clean(store: TableStore, deliveries: Sequence[Deliveries]) -> DataFrame:
    """Run :func:`extract` and then :func:`clean_snapshots`."""
    extract(store, deliveries)
    return clean_snapshots(store)
