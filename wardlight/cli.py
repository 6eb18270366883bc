"""Outpatient and inpatient analytics on Spark: run jobs, streams and named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from wardlight.analytics import capacity, occupancy, provenance
from wardlight.exports import ADMISSIONS, APPOINTMENTS, EXPORTS
from wardlight.jobs import loads, refresh, reports
from wardlight.models.no_show import NoShowModel
from wardlight.operators.timeseries import DEFAULT_FORECAST, ForecastSettings
from wardlight.plans import catalog, inputs
from wardlight.session import get_session
from wardlight.sources.deliveries import Deliveries
from wardlight.sources.folders import read_archive
from wardlight.sources.formats import FORMATS
from wardlight.sources.store import TableStore
from wardlight.sources.tables import read_table_stream
from wardlight.streaming import files, monitor, records

# Stream name -> (function that starts the query, source tables).
RECORD_STREAMS: dict[str, tuple[Callable[..., StreamingQuery], Sequence[str]]] = {
    "clean-appointments": (records.start_clean_appointments, [APPOINTMENTS.name]),
    "no-show-rates": (records.start_no_show_rates, [APPOINTMENTS.name]),
    "scoring": (records.start_scoring, [APPOINTMENTS.name]),
    "bed-board": (records.start_bed_board, [ADMISSIONS.name]),
    "delivery-quality": (
        monitor.start_delivery_monitor,
        [APPOINTMENTS.name, ADMISSIONS.name],
    ),
}


def _read_source_files(spark: SparkSession, options: Namespace) -> list[Deliveries]:
    deliveries = []
    for export in EXPORTS:
        path = getattr(options, export.name)
        if path is None:
            raise SystemExit(f"The extract stage needs --{export.name}")
        deliveries.append(
            Deliveries.from_files(
                spark, path, export, keep_unknown=options.keep_unknown
            )
        )
        # Fail fast so that a mistyped path does not overwrite every table with empty data.
        if deliveries[-1].files.isEmpty():
            raise SystemExit(f"No CSV file at {path}")
    return deliveries


def _build_forecast_settings(options: Namespace) -> ForecastSettings:
    return ForecastSettings(
        **{
            name: getattr(options, name)
            for name in asdict(DEFAULT_FORECAST)
            if name in options
        }
    )


def run_refresh(store: TableStore, options: Namespace) -> DataFrame:
    """Run the pipeline from source CSV files to reports, resuming any unfinished run."""
    read_sources = partial(_read_source_files, store.spark, options)
    settings = (
        options.report_format,
        _build_forecast_settings(options),
        ["publish"] if options.publish_csv else [],
    )
    return refresh.RefreshRun.open(
        store, read_sources, not options.restart, *settings
    ).run()


def run_stage(store: TableStore, options: Namespace) -> None:
    """Run a single refresh stage on the saved tables."""
    read_sources = partial(_read_source_files, store.spark, options)
    refresh.run_stage(
        store,
        options.name,
        read_sources,
        None,
        options.report_format,
        _build_forecast_settings(options),
    )


def run_load(store: TableStore, options: Namespace) -> DataFrame:
    """Merge one load of raw records into all star schema tables and show the changes."""
    loads.merge_warehouse(
        store, **inputs.raw_layer(store.spark, options.data), load_id=options.load_id
    )
    return loads.warehouse_changes(store, options.load_id)


def run_outlook(store: TableStore, options: Namespace) -> DataFrame:
    """Forecast each ward's required staffed beds and shortage risk after a planning day."""
    series = occupancy.ward_occupancy(inputs.admissions(store.spark, options.data))
    roster = store.spark.read.parquet(
        options.roster or f"{options.data}/ward_beds.parquet"
    )
    forecast = capacity.forecast_bed_shortage(
        series, roster, options.planning_day, _build_forecast_settings(options)
    )
    return store.save("bed_shortage_outlook", forecast).orderBy(
        desc("shortage_risk"), "ward", "days_ahead"
    )


def run_train(store: TableStore, options: Namespace) -> DataFrame:
    """Fit the no-show model on the saved clean appointments, and save it for scoring."""
    model = NoShowModel.fit(store.load("clean_appointments"), options.ridge)
    model.save(store)
    return model.odds_ratios().orderBy("position")


def run_stream(store: TableStore, options: Namespace) -> None:
    """Run a streaming query that updates a table from raw records arriving in a data folder."""
    start_query, tables = RECORD_STREAMS[options.name]
    input_streams = [
        read_table_stream(store.spark, options.data, table) for table in tables
    ]
    start_query(*input_streams, store, options.interval).awaitTermination()


def run_watch(store: TableStore, options: Namespace) -> None:
    """Append one export's CSV files to its raw snapshot as they land."""
    export = next(export for export in EXPORTS if export.name == options.name)
    ingest_options = {
        "keep_unknown": options.keep_unknown,
        "keep_clean": options.keep_clean,
    }
    files.start_file_ingest(
        options.folder, export, store, options.interval, **ingest_options
    ).awaitTermination()


def run_manifest(store: TableStore, options: Namespace) -> DataFrame:
    """Checksum the figures and tables of a report archive, and compare each with its previous version."""
    archive = read_archive(store.spark, options.archive)
    store.save("report_change_audit", provenance.report_changes(archive))
    return reports.save_archive_manifest(store, archive).orderBy("position")


def run_query(store: TableStore, options: Namespace) -> DataFrame:
    """Run a named query on a data folder or a refreshed store, and save the output as result_<name>."""
    store.spark.conf.set(inputs.OUTPUT_SETTING, store.root)
    result = catalog.named_queries()[options.name](store.spark, options.data)
    return store.writing(options.report_format).save(f"result_{options.name}", result)


def run_show(store: TableStore, options: Namespace) -> DataFrame | None:
    """Print a saved table's location and first rows, or list all saved tables."""
    print(*(store.folders(options.name) if options.name else store.names()), sep="\n")
    return store.load(options.name) if options.name else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlight", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Describe the named queries.")
    shared_flags = {
        "--data": {
            "required": True,
            "help": "folder with the input tables, each as <name>.parquet",
        },
        "--appointments": {
            "help": "CSV file of the outpatient export, or a folder of them"
        },
        "--admissions": {
            "help": "CSV file of the inpatient export, or a folder of them"
        },
        "--keep-unknown": {
            "action": "store_true",
            "help": "also keep the fields that feed no standard column",
        },
        "--report-format": {"choices": FORMATS, "default": "parquet"},
        "--interval": {
            "help": "such as '1 minute'; without it, work off what has arrived and end"
        },
        "--window": {
            "type": int,
            "default": DEFAULT_FORECAST.window,
            "help": "days in the moving average",
        },
        "--horizon": {
            "type": int,
            "default": DEFAULT_FORECAST.horizon,
            "help": "days to forecast",
        },
        "--folds": {
            "type": int,
            "default": DEFAULT_FORECAST.folds,
            "help": "most origins to backtest from",
        },
        "--step": {
            "type": int,
            "default": DEFAULT_FORECAST.step,
            "help": "days between two origins",
        },
    }

    def add_command(
        name: str, handler: Callable, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--store", required=True, help="folder of the saved tables"
        )
        for flag in flags:
            subparser.add_argument(flag, **shared_flags[flag])
        return subparser

    pipeline_flags = (
        "--appointments",
        "--admissions",
        "--keep-unknown",
        "--report-format",
    )
    pipeline_flags += ("--window", "--horizon", "--folds", "--step")
    refresh_cmd = add_command("refresh", run_refresh, *pipeline_flags)
    refresh_cmd.add_argument(
        "--restart", action="store_true", help="abandon an unfinished run"
    )
    refresh_cmd.add_argument(
        "--publish-csv",
        action="store_true",
        help="also hand over clean tables and star as CSV",
    )
    add_command("stage", run_stage, *pipeline_flags).add_argument(
        "name", choices=refresh.STAGES + refresh.OPTIONAL_STAGES
    )
    add_command("load", run_load, "--data").add_argument(
        "--load-id", required=True, help="a repeated id changes nothing"
    )
    add_command("train", run_train).add_argument(
        "--ridge", type=float, default=0.0, help="strength of an L2 penalty"
    )
    add_command("stream", run_stream, "--data", "--interval").add_argument(
        "name", choices=RECORD_STREAMS
    )
    outlook_cmd = add_command("outlook", run_outlook, "--data", "--window", "--horizon")
    outlook_cmd.add_argument(
        "--planning-day",
        required=True,
        type=date.fromisoformat,
        help="such as 2024-12-31",
    )
    outlook_cmd.add_argument(
        "--roster",
        help="Parquet table of staffed beds; by default ward_beds in the data folder",
    )
    watch_cmd = add_command("watch", run_watch, "--interval", "--keep-unknown")
    watch_cmd.add_argument(
        "--keep-clean",
        action="store_true",
        help="also keep a clean table of the files current",
    )
    watch_cmd.add_argument("name", choices=[export.name for export in EXPORTS])
    watch_cmd.add_argument(
        "--folder", required=True, help="folder in which the CSV files land"
    )
    add_command("manifest", run_manifest).add_argument(
        "--archive", required=True, help="folder of the report archive"
    )
    query_cmd = add_command("query", run_query, "--data", "--report-format")
    query_cmd.add_argument("name", choices=catalog.named_queries(), metavar="name")
    add_command("show", run_show).add_argument("name", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog.named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = options.run(TableStore(get_session(), options.store.rstrip("/")), options)
    if result is not None:
        result.show(truncate=60)
