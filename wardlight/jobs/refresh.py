"""Resumable end-to-end pipeline, from source files to reports and their manifest.

Stages exchange data only through saved tables, so each can also run on its own, for example as a task
in an external scheduler. Each finished stage writes a completion marker under ``<root>/_runs/<run id>``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from wardlight.analytics.provenance import new_run_id
from wardlight.analytics.warehouse import STAR_TABLES
from wardlight.jobs import ingest, publish, reports, star
from wardlight.operators.frames import row_counts, stack
from wardlight.operators.timeseries import DEFAULT_FORECAST, ForecastSettings
from wardlight.session import run_concurrently
from wardlight.sources.deliveries import Deliveries
from wardlight.sources.filesystem import Location
from wardlight.sources.scratch import scratch_scope
from wardlight.sources.store import TableStore, validate_name

log = logging.getLogger(__name__)

REPORT_STAGES = (
    "quality_report",
    "no_show_report",
    "warehouse_report",
    "los_occupancy_report",
)

# Each phase depends on every stage of the previous phase. Stages within a phase are independent.
PHASES = (("extract",), ("clean",), ("star",), REPORT_STAGES, ("manifest",))
STAGES = tuple(stage for phase in PHASES for stage in phase)

# Opt-in stages that depend only on the star stage and run concurrently with the reports.
OPTIONAL_STAGES = ("kpi_report", "publish")

# Outputs whose row counts appear in the run summary.
MAIN_OUTPUTS = {
    "extract": ("raw_appointments", "raw_admissions"),
    "clean": ("clean_appointments", "clean_admissions"),
    "star": tuple(STAR_TABLES),
    "report": (
        *REPORT_STAGES,
        "no_show_by_cohort",
        "los_by_outcome",
        "occupancy_backtest",
    ),
}


@dataclass(frozen=True)
class RefreshRun:
    """A single pipeline run. Create it with :meth:`open`.

    Attributes:
        deliveries: Returns the source files of both exports. Called only if the extract stage runs.
        report_format: File format of the report tables; all others are Parquet.
        forecast: Settings for the bed forecast and its backtest.
        extra_stages: Stages from ``OPTIONAL_STAGES`` to include in this run.
    """

    store: TableStore
    deliveries: Callable[[], Sequence[Deliveries]]
    run_id: str
    report_format: str = "parquet"
    forecast: ForecastSettings = DEFAULT_FORECAST
    extra_stages: Sequence[str] = ()

    @classmethod
    def open(
        cls,
        store: TableStore,
        deliveries: Callable[[], Sequence[Deliveries]],
        resume: bool = True,
        report_format: str = "parquet",
        forecast: ForecastSettings = DEFAULT_FORECAST,
        extra_stages: Sequence[str] = (),
    ) -> RefreshRun:
        """Return the store's latest run if it is unfinished and ``resume`` is set; otherwise create a new run."""
        index_path = f"{store.root}/_runs/index"
        previous_runs = Location(store.spark, index_path).names()
        if resume and previous_runs:
            latest = cls(
                store,
                deliveries,
                previous_runs[-1].partition("-")[2],
                report_format,
                forecast,
                extra_stages,
            )
            if not latest.is_finished(STAGES[-1]):
                return latest
        run_id = new_run_id()
        Location(
            store.spark, f"{index_path}/{len(previous_runs) + 1:08d}-{run_id}"
        ).publish_text("")
        return cls(store, deliveries, run_id, report_format, forecast, extra_stages)

    def is_finished(self, stage: str) -> bool:
        return self._note(stage).exists()

    def run(self) -> DataFrame:
        """Run the unfinished stages and return :meth:`output_sizes`.

        If a stage fails, the other stages in its phase still finish, but later phases do not run.
        """
        for phase in PHASES:
            stages = (*phase, *self.extra_stages) if phase == REPORT_STAGES else phase
            pending = {
                stage: partial(self._run_and_note, stage)
                for stage in stages
                if not self.is_finished(stage)
            }
            run_concurrently(self.store.spark, pending)
        return self.output_sizes()

    def output_sizes(self) -> DataFrame:
        """Return ``output_name``, ``stage`` and saved ``row_count`` for each main output; missing tables count as 0."""

        def load_or_empty(name: str) -> DataFrame:
            return (
                self.store.load(name)
                if self.store.exists(name)
                else self.store.spark.range(0)
            )

        outputs = {
            stage: {name: load_or_empty(name) for name in names}
            for stage, names in MAIN_OUTPUTS.items()
        }
        counts = {
            stage: row_counts(tables, "output_name")
            for stage, tables in outputs.items()
        }
        return stack(counts, "stage").select("output_name", "stage", "row_count")

    def _note(self, stage: str) -> Location:
        return Location(
            self.store.spark,
            f"{self.store.root}/_runs/{validate_name(self.run_id)}/{stage}",
        )

    def _run_and_note(self, stage: str) -> None:
        log.info("%s: starting %s", self.run_id, stage)
        with scratch_scope(self.store.spark):
            run_stage(
                self.store,
                stage,
                self.deliveries,
                self.run_id,
                self.report_format,
                self.forecast,
            )
        self._note(stage).publish_text("")


def run_stage(
    store: TableStore,
    stage: str,
    deliveries: Callable[[], Sequence[Deliveries]] | None = None,
    run_id: str | None = None,
    report_format: str = "parquet",
    forecast: ForecastSettings = DEFAULT_FORECAST,
) -> None:
    """Run one stage on the latest saved outputs of its upstream stages. Only ``extract`` needs ``deliveries``."""
    report_store = store.writing(report_format)
    match stage:
        case "extract":
            ingest.extract(store, deliveries())
        case "clean":
            ingest.clean_snapshots(store)
        case "star":
            star.build_star(store, **ingest.load_layer(store, "clean"))
        case "quality_report":
            reports.quality_report(
                report_store,
                ingest.load_layer(store, "raw"),
                ingest.load_layer(store, "clean"),
            )
        case "no_show_report":
            reports.no_show_report(report_store, store.load("clean_appointments"))
        case "warehouse_report":
            reports.warehouse_report(
                report_store, star.load_star(store), store.load("clean_admissions")
            )
        case "kpi_report":
            reports.kpi_report(report_store, star.load_star(store))
        case "los_occupancy_report":
            reports.los_occupancy_report(
                report_store, store.load("clean_admissions"), forecast
            )
        case "publish":
            publish.publish_csv(store)
        case "manifest":
            reports.report_manifest(report_store, run_id or new_run_id())
        case _:
            raise ValueError(
                f"Unknown stage {stage!r}; choose from {STAGES + OPTIONAL_STAGES}"
            )
