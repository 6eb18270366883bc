"""Report jobs. Each saves a set of tables and returns them by name, read back from storage.

Inputs are scanned several times, so pass saved tables to avoid recomputation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlight.analytics import (
    attendance,
    kpis,
    occupancy,
    provenance,
    quality,
    stays,
    warehouse,
)
from wardlight.analytics.quality import Layer
from wardlight.analytics.warehouse import StarSchema
from wardlight.exports import ADMISSION_TYPE
from wardlight.functions.dates import year_month
from wardlight.models.features import LABEL, model_rows
from wardlight.models.no_show import fit_with_holdout, holdout_metrics
from wardlight.operators import classification, timeseries
from wardlight.operators.frames import stack
from wardlight.operators.joins import join_dimension
from wardlight.operators.timeseries import DEFAULT_FORECAST, ForecastSettings
from wardlight.session import run_concurrently
from wardlight.sources.folders import read_archive
from wardlight.sources.scratch import materialize
from wardlight.sources.store import TableStore

Tables = dict[str, DataFrame]

# Output tables of each job, mapped to the columns their files are sorted by.
REPORT_TABLES = {
    "quality_report": {
        "quality_report": ["dataset", "metric"],
        "missing_before_after": ["dataset"],
        "field_mapping_coverage": ["dataset", "target_table", "field"],
    },
    "no_show_report": {
        "no_show_report": ["scope"],
        "waiting_histogram": ["bin"],
        "no_show_by_cohort": ["position"],
        "no_show_holdout_model": ["kind", "feature"],
        "no_show_roc_curve": ["fp", "tp"],
        "no_show_confusion_matrix": ["scope", "actual", "predicted"],
        "no_show_threshold_metrics": ["scope", "metric"],
        "no_show_odds_ratios": ["position"],
    },
    "warehouse_report": {
        "warehouse_report": ["question", "label"],
        "schema_catalog": ["table_name"],
        "kpi_catalog": ["kpi"],
    },
    "kpi_report": {
        **{indicator.kpi: ["grain", "period"] for indicator in kpis.KPIS},
        "monthly_kpi_scorecard": ["year_month"],
    },
    "los_occupancy_report": {
        "los_occupancy_report": ["date"],
        "occupancy_backtest": ["fold_origin"],
        "los_by_age_band": ["age_band"],
        "los_by_admission_type": ["admission_type"],
        "los_by_outcome": ["outcome"],
        "los_capped_summary": ["dimension", "label"],
        "los_density": ["dimension", "label", "point"],
    },
}

_SORT_KEYS = {
    name: sort_cols
    for tables in REPORT_TABLES.values()
    for name, sort_cols in tables.items()
}


def _save(store: TableStore, **tables: DataFrame) -> Tables:
    return store.save_all(
        {name: df.sortWithinPartitions(_SORT_KEYS[name]) for name, df in tables.items()}
    )


def _run_in_parallel(store: TableStore, *actions: Callable[[], Tables]) -> Tables:
    results = run_concurrently(store.spark, dict(enumerate(actions)))
    return {
        name: table for tables in results.values() for name, table in tables.items()
    }


def quality_report(store: TableStore, raw: Layer, clean: Layer) -> Tables:
    """Save the quality audit, missing-value comparison and field mapping coverage, scanning each input once."""
    profiles = materialize(quality.layer_profiles(raw, clean))
    return _save(
        store,
        quality_report=quality.quality_audit(profiles),
        missing_before_after=quality.missing_before_after(profiles),
        field_mapping_coverage=quality.field_mapping_coverage(
            profiles.where("stage = 'clean'")
        ),
    )


def no_show_report(store: TableStore, appointments: DataFrame) -> Tables:
    """Save the waiting-time histogram, no-show rates by cohort, and a model with its holdout evaluation."""
    return _run_in_parallel(
        store,
        lambda: _save(
            store, waiting_histogram=attendance.waiting_histogram(appointments)
        ),
        lambda: _save(
            store, no_show_by_cohort=attendance.no_show_by_cohort(appointments)
        ),
        partial(_save_model_report, store, appointments),
    )


def _save_model_report(store: TableStore, appointments: DataFrame) -> Tables:
    model, scores = fit_with_holdout(model_rows(appointments))
    scores = materialize(scores.select(LABEL, "split", "probability", "predicted"))
    roc_curve = classification.roc_curve(
        scores.where("split = 'test'"), "probability", LABEL
    )
    return _run_in_parallel(
        store,
        lambda: _save(store, no_show_odds_ratios=model.odds_ratios()),
        lambda: _save(
            store, no_show_holdout_model=model.terms, no_show_roc_curve=roc_curve
        ),
        partial(_save_metric_report, store, scores),
    )


def _save_metric_report(store: TableStore, scores: DataFrame) -> Tables:
    saved_tables = _save(store, no_show_report=holdout_metrics(scores))
    metrics = saved_tables["no_show_report"]
    return saved_tables | _save(
        store,
        no_show_confusion_matrix=classification.confusion_matrix(metrics, ["scope"]),
        no_show_threshold_metrics=metrics.unpivot(
            "scope", ["accuracy", "precision", "recall"], "metric", "value"
        ),
    )


def warehouse_report(
    store: TableStore, star: StarSchema, admissions: DataFrame
) -> Tables:
    """Save a reconciliation of the star schema against the clean table, plus the schema and KPI catalogs.

    Monthly occupancy and average length of stay must match in both; a mismatch means the star schema is stale.
    """
    from_clean = _union_answers(
        "from_clean",
        monthly_occupancy=occupancy.daily_census(admissions)
        .groupBy(year_month(col("date")))
        .avg("occupied_beds"),
        avg_los=kpis.average_los_by_type(admissions, ADMISSION_TYPE, "final_los"),
    )
    from_star = _union_answers(
        "from_star",
        monthly_occupancy=kpis.monthly_occupancy(star["fact_daily_census"]),
        avg_los=kpis.average_los_by_type(star["fact_admissions"]),
    )
    return _save(
        store,
        warehouse_report=from_clean.join(from_star, ["question", "label"], "full"),
        schema_catalog=warehouse.schema_catalog(star),
        kpi_catalog=kpis.kpi_catalog(store.spark),
    )


def _union_answers(value_col: str, **results: DataFrame) -> DataFrame:
    return stack(
        {question: df.toDF("label", value_col) for question, df in results.items()},
        "question",
    )


def kpi_report(store: TableStore, star: StarSchema) -> Tables:
    """Save the five KPI tables and the monthly scorecard, computed from the saved star schema."""
    census = star["fact_daily_census"]
    admissions = star["fact_admissions"]
    discharges = star["fact_discharges"]
    appointments = star["fact_appointments"]
    enriched_appointments = join_dimension(
        appointments, star["dim_department"].drop("category"), "department_id"
    )
    return _save(
        store,
        kpi_bed_occupancy=kpis.bed_occupancy(census),
        kpi_average_los=kpis.average_los(admissions, star["dim_patient"]),
        kpi_admission_volume=kpis.admission_volume(admissions),
        kpi_discharge_volume=kpis.discharge_volume(discharges),
        kpi_no_show_rate=kpis.no_show_rate(enriched_appointments, "department_name"),
        monthly_kpi_scorecard=kpis.monthly_scorecard(
            census, admissions, discharges, appointments
        ),
    )


def los_occupancy_report(
    store: TableStore,
    admissions: DataFrame,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> Tables:
    """Save the bed occupancy forecast and backtest, and the length-of-stay summaries and distributions."""
    return _run_in_parallel(
        store,
        partial(_save_distribution_report, store, admissions),
        partial(_save_forecast_report, store, admissions, settings),
        lambda: _save(store, los_by_age_band=stays.los_by_age_band(admissions)),
        lambda: _save(
            store, los_by_admission_type=stays.los_by_admission_type(admissions)
        ),
        lambda: _save(store, los_by_outcome=stays.los_by_outcome(admissions)),
    )


def _save_forecast_report(
    store: TableStore, admissions: DataFrame, settings: ForecastSettings
) -> Tables:
    """Save the forecast and backtest. An empty backtest (series too short) is saved only to overwrite a stale one."""
    series = materialize(occupancy.daily_occupancy(admissions))
    tables = {
        "los_occupancy_report": timeseries.actual_and_forecast(
            series, "occupied_beds", settings=settings
        )
    }
    backtest = timeseries.backtest(series, "occupied_beds", settings=settings)
    if store.exists("occupancy_backtest") or not backtest.isEmpty():
        tables["occupancy_backtest"] = backtest
    return _save(store, **tables)


def _save_distribution_report(store: TableStore, admissions: DataFrame) -> Tables:
    counts = stays.capped_los_counts(admissions)
    return _save(
        store,
        los_capped_summary=stays.capped_summary(counts),
        los_density=stays.capped_density(counts),
    )


def report_manifest(store: TableStore, run_id: str) -> DataFrame:
    """Save ``report_manifest`` with the checksum, size and timestamp of every current report table file."""
    files = read_archive(
        store.spark,
        store.root,
        [folder for name in _SORT_KEYS for folder in store.folders(name)],
    )
    return store.save(
        "report_manifest",
        provenance.manifest(files, run_id, provenance.ALL_FILE_PATTERNS),
    )


def save_archive_manifest(store: TableStore, files: DataFrame) -> DataFrame:
    """Save ``provenance_manifest`` for the figures and tables among the files of a report archive.

    The manifest's own files match neither pattern, so the store may lie inside the archive.
    """
    return store.save(
        "provenance_manifest", provenance.manifest(files, provenance.new_run_id())
    )
