"""Clean raw export records into typed, deduplicated tables.

Both cleaners accept string columns with unnormalised headers, plus a unique ``row_ord``.
Missing standard columns are filled with nulls, and unknown columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from wardlight.exports import (
    ADMISSION_TYPE,
    ADMISSIONS,
    APPOINTMENTS,
    FLAG_COLUMNS,
    HAS_IDS,
    ROW_ORDER,
    ExportSchema,
    get_data_columns,
)
from wardlight.functions import clinical
from wardlight.functions.cells import (
    null_if_missing,
    read_date,
    read_number,
    read_time,
    strip_and_upper,
)
from wardlight.operators.columns import normalise_headers, with_standard_columns
from wardlight.operators.dedup import deduplicate_rows, first_per_key
from wardlight.operators.frames import with_pushdown_barrier

ColumnParser = Callable[[Column], Column]

APPOINTMENT_PARSERS: Mapping[str, ColumnParser] = {
    "scheduledday": read_time,
    "appointmentday": read_time,
    "age": read_number,
    **dict.fromkeys(FLAG_COLUMNS, read_number),
}

_FILE_POSITION_COLUMNS = ("file_id", "line_no")


def _parse_gender(cell: Column) -> Column:
    return when(cell.isin("F", "M"), cell).otherwise(
        strip_and_upper(null_if_missing(cell))
    )


ADMISSION_PARSERS: Mapping[str, ColumnParser] = {
    "d_o_a": read_date,
    "d_o_d": read_date,
    "age": read_number,
    "gender": _parse_gender,
}


# Cache these expressions: nearly every job uses them, and building them takes longer than
# evaluating them on a small table.
@cache
def _parse_column(name: str, reader: ColumnParser) -> Column:
    return reader(col(name)).alias(name)


@cache
def _appointment_measures() -> dict[str, Column]:
    return {
        "waitingdays": clinical.waiting_days(
            col("scheduledday"), col("appointmentday")
        ),
        "no_show_flag": clinical.no_show_flag(col("no_show")),
    }


@cache
def _stay_measures() -> dict[str, Column]:
    computed_los = clinical.computed_los(col("d_o_a"), col("d_o_d"))
    return {
        "computed_los": computed_los,
        "final_los": clinical.final_los(
            col("duration_of_stay").cast("string"), computed_los
        ),
        "outcome_norm": clinical.normalised_outcome(col("outcome")),
    }


def parse_columns(
    raw: DataFrame, readers: Mapping[str, ColumnParser] | None = None
) -> DataFrame:
    """Convert missing values to nulls and apply ``readers``. Non-string columns are left unchanged."""
    readers = readers or {}
    string_columns = {
        name for name, dtype in raw.dtypes if dtype == "string"
    }.intersection(get_data_columns(raw))
    return raw.select(
        [
            (
                _parse_column(c, readers.get(c, null_if_missing))
                if c in string_columns
                else c
            )
            for c in raw.columns
        ]
    )


def _standardise_columns(raw: DataFrame, export: ExportSchema) -> DataFrame:
    """Normalise headers, add missing standard columns, and order the columns as lineage, standard, then extra."""
    standardised = with_standard_columns(normalise_headers(raw), export)
    lineage_columns = [
        name
        for name in (ROW_ORDER, *_FILE_POSITION_COLUMNS, HAS_IDS)
        if name in standardised.columns
    ]
    extra_columns = [
        name for name in get_data_columns(standardised) if name not in export.columns
    ]
    return standardised.selectExpr(
        *[f"`{name}`" for name in (*lineage_columns, *export.columns, *extra_columns)]
    )


def parse_appointments(raw: DataFrame) -> DataFrame:
    """Parse appointment columns and add ``waitingdays`` and ``no_show_flag``. Keeps all rows and supports streaming."""
    return parse_columns(
        _standardise_columns(raw, APPOINTMENTS), APPOINTMENT_PARSERS
    ).withColumns(_appointment_measures())


def clean_appointments(raw: DataFrame) -> DataFrame:
    """Parse and deduplicate appointments, keeping the first record per ID pair. Null IDs compare as equal.

    Records delivered with neither ID column have no key, so they are deduplicated against
    each other on all data columns instead.
    """
    raw = normalise_headers(raw)
    if not set(APPOINTMENTS.ids) & set(raw.columns):
        raw = raw.withColumn(HAS_IDS, lit(False))
    parsed = parse_appointments(raw)
    if HAS_IDS not in parsed.columns:
        return first_per_key(parsed, APPOINTMENTS.ids, [ROW_ORDER])
    keyed = parsed.withColumn(
        "_content", when(~col(HAS_IDS), struct(*get_data_columns(parsed)))
    )
    return first_per_key(keyed, [*APPOINTMENTS.ids, "_content"], [ROW_ORDER]).drop(
        "_content", HAS_IDS
    )


def parse_admissions(
    raw: DataFrame, readers: Mapping[str, ColumnParser] = ADMISSION_PARSERS
) -> DataFrame:
    """Parse each admission's dates and age and normalise its gender. Keeps all rows and supports streaming."""
    return parse_columns(_standardise_columns(raw, ADMISSIONS), readers)


def with_stay_measures(admissions: DataFrame) -> DataFrame:
    """Add ``computed_los``, ``final_los`` and ``outcome_norm`` to parsed admissions."""
    return admissions.withColumns(_stay_measures())


def clean_admissions(
    raw: DataFrame, readers: Mapping[str, ColumnParser] = ADMISSION_PARSERS
) -> DataFrame:
    """Parse admissions, deduplicate them keeping the first occurrence, and add the stay measures.

    The export has no reliable key, so deduplication compares all parsed data columns.

    Args:
        readers: Parser for each typed column. Override for sites that use month-first dates.
    """
    parsed = parse_admissions(raw, readers)
    position_columns = [
        name for name in _FILE_POSITION_COLUMNS if name in parsed.columns
    ]
    # Nearly every report filters on the dates, and predicate pushdown would re-parse them for each condition.
    with_barrier = with_pushdown_barrier(parsed, d_o_a=col("d_o_a"), d_o_d=col("d_o_d"))
    return with_stay_measures(
        deduplicate_rows(
            with_barrier, get_data_columns(parsed), ROW_ORDER, position_columns
        )
    )


def conform_admissions(raw: DataFrame) -> DataFrame:
    """Conform admissions to the analysis schema, keeping duplicates and recording the length-of-stay source."""
    stays = with_stay_measures(parse_admissions(raw))
    has_reported_los = read_number(col("duration_of_stay").cast("string")).isNotNull()
    los_source = when(has_reported_los, "reported").when(
        col("computed_los").isNotNull(), "computed"
    )
    return stays.select(
        *[
            name
            for name in (ROW_ORDER, *_FILE_POSITION_COLUMNS)
            if name in stays.columns
        ],
        "d_o_a",
        "d_o_d",
        "age",
        col(ADMISSION_TYPE).alias("admission_type"),
        "final_los",
        los_source.alias("los_source"),
        "outcome_norm",
    )


CLEANERS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    APPOINTMENTS.name: clean_appointments,
    ADMISSIONS.name: clean_admissions,
}
