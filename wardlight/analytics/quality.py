"""Data quality metrics: nulls, duplicates and parse failures, before and after cleaning.

A *layer* is a mapping from dataset name (``appointments``, ``admissions``) to its DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    when,
)

from wardlight.analytics.cleaning import (
    ADMISSION_PARSERS,
    APPOINTMENT_PARSERS,
    parse_columns,
)
from wardlight.exports import (
    ADMISSION_TYPE,
    APPOINTMENTS,
    EXPORTS,
    ROW_ORDER,
    get_data_columns,
)
from wardlight.functions.cells import read_date, read_number
from wardlight.functions.numeric import ratio_or_zero, rounded_ratio
from wardlight.operators.columns import normalise_headers
from wardlight.operators.frames import (
    constant_table,
    explode_variants,
    stack,
    union_all,
)
from wardlight.operators.profiling import (
    null_and_duplicate_profile,
    null_profile,
    readability_profile,
)

Layer = Mapping[str, DataFrame]

# Declared source-to-target mapping: dataset -> warehouse table -> source fields.
FIELD_TARGETS = {
    "appointments": {
        "dim_patient": (
            "patientid",
            "gender",
            "age",
            "scholarship",
            "hypertension",
            "diabetes",
            "alcoholism",
            "handcap",
        ),
        "dim_department": ("neighbourhood",),
        "fact_appointments": (
            "appointmentid",
            "scheduledday",
            "appointmentday",
            "sms_received",
            "no_show",
            "waitingdays",
        ),
    },
    "admissions": {
        "dim_patient": ("mrd_no", "age", "gender"),
        "fact_admissions": ("d_o_a", ADMISSION_TYPE, "duration_of_stay", "final_los"),
        "fact_discharges": ("d_o_d", "outcome", "outcome_norm"),
    },
}

_COLUMN_PARSERS = {
    "appointments": {**APPOINTMENT_PARSERS, "hipertension": read_number},
    "admissions": {
        "d_o_a": read_date,
        "d_o_d": read_date,
        "age": read_number,
        "duration_of_stay": read_number,
    },
}


def null_profiles(layer: Layer) -> DataFrame:
    """Return one row per ``dataset`` with its ``row_count`` and per-column ``null_counts``."""
    return stack(
        {
            dataset: null_profile(df, get_data_columns(df))
            for dataset, df in layer.items()
        },
        "dataset",
    )


def stage_profiles(raw: Layer, clean: Layer) -> DataFrame:
    """Return :func:`null_profiles` for each ``stage``. Unparseable values count as null only after cleaning."""
    stages = {
        "raw": {
            dataset: parse_columns(normalise_headers(df)) for dataset, df in raw.items()
        },
        "clean": clean,
    }
    return stack(
        {stage: null_profiles(layer) for stage, layer in stages.items()}, "stage"
    )


def layer_profiles(raw: Layer, clean: Layer) -> DataFrame:
    """Return :func:`stage_profiles` plus ``duplicates``: four rows, one per ``dataset`` and ``stage``.

    Raw duplicates are matched on the export's id columns. Clean records, and raw records without
    id columns, are matched on all data columns.
    """
    profiles = []
    for export in EXPORTS:
        raw_df = parse_columns(normalise_headers(raw[export.name]))
        raw_id_columns = [name for name in export.ids if name in raw_df.columns]
        for stage, df, id_columns in (
            ("raw", raw_df, raw_id_columns),
            ("clean", clean[export.name], []),
        ):
            columns = get_data_columns(df)
            profile = null_and_duplicate_profile(df, columns, id_columns or columns)
            profiles.append(
                profile.selectExpr(
                    f"'{export.name}' AS dataset", f"'{stage}' AS stage", "*"
                )
            )
    return union_all(profiles)


def _explode_null_counts(profiles: DataFrame) -> DataFrame:
    exploded = profiles.select(
        "*", explode("null_counts").alias("column_name", "null_count")
    ).drop("null_counts")
    return exploded.withColumn(
        "null_fraction", rounded_ratio(col("null_count"), col("row_count"), 3)
    )


def missing_by_column(profiles: DataFrame) -> DataFrame:
    """Return the null count and fraction per column and stage from :func:`stage_profiles`."""
    null_stats = _explode_null_counts(profiles)
    return null_stats.select(
        "dataset", "stage", "column_name", "row_count", "null_count", "null_fraction"
    )


def top_missing_columns(profiles: DataFrame, top_n: int = 8) -> DataFrame:
    """Return the top columns by rounded null fraction for each non-empty dataset in :func:`null_profiles`."""
    rank_window = Window.partitionBy("dataset").orderBy(
        desc("null_fraction"), "column_name"
    )
    return (
        _explode_null_counts(profiles.where("row_count > 0"))
        .withColumn("position", row_number().over(rank_window).cast("long"))
        .where(col("position") <= top_n)
        .select("dataset", "position", "column_name", "null_fraction")
    )


def with_cell_totals(profiles: DataFrame) -> DataFrame:
    """Add ``column_count``, ``null_cells`` and ``missing_pct`` (0 for an empty table) to profiles."""
    totals = profiles.selectExpr(
        "*",
        "bigint(size(null_counts)) AS column_count",
        "aggregate(map_values(null_counts), 0L, (total, cells) -> total + cells) AS null_cells",
    )
    missing_pct = ratio_or_zero(
        expr("100 * null_cells"), expr("row_count * column_count")
    )
    return totals.withColumn("missing_pct", missing_pct)


def quality_audit(profiles: DataFrame) -> DataFrame:
    """Unpivot :func:`layer_profiles` into six named metrics per dataset."""
    metrics = {
        "row_count": ("Rows_Raw", "Rows_Clean"),
        "duplicates": ("Duplicates_Raw", "Duplicates_Clean"),
        "missing_pct": ("AvgMissing_BeforePct", "AvgMissing_AfterPct"),
    }
    is_raw = col("stage") == "raw"
    rows = [
        {
            "metric": when(is_raw, raw_metric).otherwise(clean_metric),
            "value": col(measure).cast("double"),
        }
        for measure, (raw_metric, clean_metric) in metrics.items()
    ]
    return with_cell_totals(profiles).select("dataset", explode_variants(*rows))


def missing_before_after(profiles: DataFrame) -> DataFrame:
    """Compare each dataset's null percentage in the ``raw`` and ``clean`` layers.

    The clean percentage can be higher because it includes parse failures and derived columns.
    """
    pivoted = (
        with_cell_totals(profiles)
        .groupBy("dataset")
        .pivot("stage", ["raw", "clean"])
        .max("missing_pct")
    )
    return pivoted.withColumnsRenamed({"raw": "before_pct", "clean": "after_pct"})


def field_mapping_coverage(clean_profiles: DataFrame) -> DataFrame:
    """Return each mapped field with its target table and non-null row count in the clean layer."""
    entries = [
        (dataset, field, table)
        for dataset, tables in FIELD_TARGETS.items()
        for table, fields in tables.items()
        for field in fields
    ]
    mapping = constant_table(
        clean_profiles.sparkSession, ["dataset", "field", "target_table"], entries
    )
    return (
        clean_profiles.select(
            "dataset", "row_count", explode("null_counts").alias("field", "null_count")
        )
        .join(broadcast(mapping), ["dataset", "field"])
        .selectExpr(
            "dataset",
            "field",
            "target_table",
            "row_count",
            "row_count - null_count AS filled_rows",
        )
    )


def duplicate_appointment_keys(raw: DataFrame) -> DataFrame:
    """Find duplicate (patient id, appointment id) keys and report whether their records conflict."""
    records = parse_columns(raw)
    return (
        records.groupBy(*get_data_columns(records))
        .agg(count("*").alias("_rows"), F.min(ROW_ORDER).alias("_first"))
        .groupBy(*APPOINTMENTS.ids)
        .agg(
            F.min("_first").alias("kept_row_ord"),
            F.sum("_rows").alias("copies"),
            count("*").alias("versions"),
            expr("any(no_show <=> 'Yes') AND any(no_show <=> 'No')").alias(
                "outcome_conflict"
            ),
        )
        .where("copies > 1")
        .select(
            "kept_row_ord", *APPOINTMENTS.ids, "copies", "versions", "outcome_conflict"
        )
    )


def duplicate_admission_rows(raw: DataFrame) -> DataFrame:
    """Find groups of records that cleaning deduplicates. ``spellings`` counts each group's raw variants."""
    columns = get_data_columns(raw)
    records = parse_columns(raw)
    raw_columns = {f"_raw_{name}": col(name) for name in ADMISSION_PARSERS}
    parsed_columns = {
        name: parser(col(name)) for name, parser in ADMISSION_PARSERS.items()
    }
    raw_variants = (
        records.withColumns({**raw_columns, **parsed_columns})
        .groupBy(*columns, *raw_columns)
        .agg(
            F.min(ROW_ORDER).alias("_first"),
            F.max(ROW_ORDER).alias("_last"),
            count("*").alias("_rows"),
        )
    )
    return (
        raw_variants.groupBy(*columns)
        .agg(
            F.min("_first").alias("kept_row_ord"),
            F.max("_last").alias("last_row_ord"),
            F.sum("_rows").alias("copies"),
            count("*").alias("spellings"),
        )
        .where("copies > 1")
        .select("kept_row_ord", "last_row_ord", "mrd_no", "copies", "spellings")
    )


def count_parse_failures(raw: Layer) -> DataFrame:
    """Count the missing, parseable and unparseable values in each column that has a parser."""
    audits = {}
    for dataset, df in raw.items():
        parsers = {
            name: parser
            for name, parser in _COLUMN_PARSERS[dataset].items()
            if name in df.columns
        }
        columns = constant_table(df.sparkSession, ["column_name"], zip(parsers))
        # The profile has one row per column, or none for an empty table.
        audits[dataset] = columns.join(
            broadcast(readability_profile(df, parsers)), "column_name", "left"
        ).fillna(0)
    return stack(audits, "dataset")
