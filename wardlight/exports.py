"""Schemas for the two hospital exports: standard columns, header aliases and keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

ROW_ORDER = "row_ord"
"""Unique position of a record in its export. "First" always means the lowest value."""

HAS_IDS = "has_ids"
"""False for records whose source file has none of the export's id columns."""

LINEAGE_COLUMNS = (
    ROW_ORDER,
    "received_at",
    "file_id",
    "line_no",
    HAS_IDS,
    "load_id",
    "action",
)
"""Lineage metadata columns, excluded from record comparisons and null metrics."""


@dataclass(frozen=True, eq=False)
class ExportSchema:
    """Schema of a source export.

    Attributes:
        name: Dataset name used in reports and table names.
        columns: Standard column names, in output order.
        aliases: Alternative normalised header names for each column, in priority order.
        ids: Key columns that identify a record. If empty, the whole record is the key.
    """

    name: str
    columns: tuple[str, ...]
    aliases: Mapping[str, tuple[str, ...]]
    ids: tuple[str, ...] = ()

    def names_of(self, column: str) -> tuple[str, ...]:
        """Return all accepted header names for ``column``, in priority order."""
        return (column, *self.aliases.get(column, ()))


FLAG_COLUMNS = (
    "scholarship",
    "hypertension",
    "diabetes",
    "alcoholism",
    "handcap",
    "sms_received",
)

APPOINTMENTS = ExportSchema(
    name="appointments",
    columns=(
        "patientid",
        "appointmentid",
        "gender",
        "scheduledday",
        "appointmentday",
        "age",
        "neighbourhood",
        *FLAG_COLUMNS,
        "no_show",
    ),
    aliases={"hypertension": ("hipertension",)},
    ids=("patientid", "appointmentid"),
)

ADMISSION_TYPE = "type_of_admission_emergency_opd"

ADMISSIONS = ExportSchema(
    name="admissions",
    columns=(
        "sno",
        "mrd_no",
        "d_o_a",
        "d_o_d",
        "age",
        "gender",
        ADMISSION_TYPE,
        "duration_of_stay",
        "duration_of_intensive_unit_stay",
        "outcome",
        "ward",
        "remarks",
    ),
    # Header variants used by the source sites.
    aliases={
        "d_o_a": ("doa", "date_of_admission", "admission_date"),
        "d_o_d": ("dod", "date_of_discharge", "discharge_date"),
        "duration_of_stay": ("duration",),
        "duration_of_intensive_unit_stay": ("icu_stay", "icu_days"),
        "outcome": ("disposition",),
    },
)

EXPORTS = (APPOINTMENTS, ADMISSIONS)


def get_data_columns(df: DataFrame) -> list[str]:
    """Return the source and derived column names of ``df``, excluding lineage columns."""
    return [name for name in df.columns if name not in LINEAGE_COLUMNS]
