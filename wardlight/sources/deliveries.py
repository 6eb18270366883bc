"""Parse delivered CSV files using each file's own header.

Headers differ in case, punctuation, order and aliases. Each header is resolved once per file to the
field positions of the standard columns, which are then used to extract values from every record.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    desc,
    expr,
    get,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)

from wardlight.exports import HAS_IDS, LINEAGE_COLUMNS, ROW_ORDER, ExportSchema
from wardlight.functions.cells import null_if_missing
from wardlight.functions.csv_text import (
    is_well_formed,
    normalised_name,
    split_fields,
    split_lines,
)
from wardlight.operators.dedup import first_per_key
from wardlight.operators.frames import with_pushdown_barrier
from wardlight.operators.joins import join_dimension
from wardlight.sources.folders import read_lines, find_empty_and_skipped_files
from wardlight.sources.scratch import materialize

# row_ord is the file id followed by the line number, zero-padded to this many decimal digits.
_LINE_DIGITS = 12

MAX_COLUMNS = 1000

UNKNOWN_CELLS = "unknown_cells"
"""Column holding a record's non-missing unmapped fields as ``name=value``, sorted by name, one per line."""

REJECT_COLUMNS = ("file_id", "line_no", "reason", "line")


@dataclass(frozen=True)
class Deliveries:
    """The delivered files of one export and their unparsed records.

    Attributes:
        files: One row per file: ``file_id``, ``path`` and the ``header`` line, if it has one.
        records: One row per non-empty line after a header: ``file_id``, ``line_no``, ``line``
            and the ``layout`` of its file.
        carries_unknown: Whether parsed records include the ``unknown_cells`` column.
        skipped: For directory input, the ``path`` and ``reason`` of each skipped file.
    """

    export: ExportSchema
    files: DataFrame
    records: DataFrame
    carries_unknown: bool = False
    skipped: DataFrame | None = None

    @classmethod
    def from_table(
        cls, files_df: DataFrame, export: ExportSchema, keep_unknown: bool = False
    ) -> Deliveries:
        """Load deliveries from a table with one row per file: ``file_id``, ``path`` and the full ``content``.

        Each file is parsed in the task that scans it, without a shuffle.

        Args:
            keep_unknown: Keep fields that map to no standard column in ``unknown_cells``.
        """
        lines = split_lines(col("content"))
        split_df = with_pushdown_barrier(files_df, lines=lines).withColumn(
            "header", _first_non_empty(col("lines"))
        )
        records_df = (
            _with_layout(split_df, export, keep_unknown)
            .withColumn("header_line_no", expr("array_position(lines, header)"))
            .selectExpr(
                "file_id",
                "layout",
                "header_line_no",
                "posexplode(lines) AS (index, line)",
            )
            .where("index >= header_line_no AND line != ''")
            .selectExpr("file_id", "index + 1L AS line_no", "line", "layout")
        )
        return cls(
            export,
            files_df.select("file_id", "path", _first_non_empty(lines).alias("header")),
            records_df,
            keep_unknown,
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        path: str,
        export: ExportSchema,
        keep_unknown: bool = False,
    ) -> Deliveries:
        """Load a CSV file or a directory tree of CSV files, of any size. File ids start at 1, in path order.

        Args:
            keep_unknown: Keep fields that map to no standard column as extra columns, which are then
                included in record comparisons and missing-value counts. Fields beyond the column limit,
                such as those of a corrupt header, are stored in ``unknown_cells``.
        """
        empty_files_df, skipped_df = find_empty_and_skipped_files(spark, path)
        files_df, lines_df = read_lines(spark, path, empty_files_df)
        non_empty_df = lines_df.where("line != ''")
        first_lines_df = first_per_key(non_empty_df, ["file_id"], ["line_no"])
        headers_df = materialize(
            first_lines_df.selectExpr(
                "file_id", "line_no AS header_line_no", "line AS header"
            )
        )
        export, has_overflow = (
            _with_unknown_columns(export, headers_df)
            if keep_unknown
            else (export, False)
        )
        layouts_df = _with_layout(headers_df, export, has_overflow).select(
            "file_id", "header_line_no", "layout"
        )
        records_df = (
            join_dimension(non_empty_df, layouts_df, "file_id")
            .where("line_no > header_line_no")
            .drop("header_line_no")
        )
        return cls(
            export,
            files_df.join(headers_df.drop("header_line_no"), "file_id", "left"),
            records_df,
            has_overflow,
            skipped_df,
        )

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """The raw table's columns: lineage, then the standard columns, then ``unknown_cells`` if present."""
        lineage_columns = (
            ROW_ORDER,
            "file_id",
            "line_no",
            *([HAS_IDS] if self.export.ids else []),
        )
        return (
            *lineage_columns,
            *self.export.columns,
            *([UNKNOWN_CELLS] if self.carries_unknown else []),
        )

    def parsed(self) -> DataFrame:
        """Parse every record into columns. Invalid records get a rejection ``reason`` and keep the raw ``line``."""
        columns = (
            *_record_columns(self.export),
            *([_unknown_cells()] if self.carries_unknown else []),
        )
        return with_pushdown_barrier(self.records, fields=_parse_fields("line")).select(
            *columns
        )

    def accepted(self) -> DataFrame:
        """Return the raw table of valid records: lineage plus the standard columns as strings, null if missing."""
        return self.parsed().where("reason IS NULL").select(*self.raw_columns)

    def rejected(self) -> DataFrame:
        """Return the records that failed to parse."""
        return self.parsed().where("reason IS NOT NULL").select(*REJECT_COLUMNS)

    def header_fields(self) -> DataFrame:
        """Return one row per field of each well-formed header, with the standard column it maps to."""
        target_index = expr("int(array_position(layout.positions, field.index) - 1)")
        target = when(
            col("layout.fault").isNull(),
            get(lit(list(self.export.columns)), target_index),
        )
        # Sort so that duplicate names are adjacent. This must scale: a file without line feeds is one huge header.
        headers_df = _with_layout(self.files, self.export).withColumn(
            "index", expr("sequence(0, size(names) - 1)")
        )
        return (
            with_pushdown_barrier(
                headers_df,
                by_name=expr("sort_array(arrays_zip(names, raw_names, index))"),
            )
            .selectExpr(
                "file_id", "layout", "by_name", "posexplode(by_name) AS (place, field)"
            )
            .select(
                "file_id",
                expr("field.index + 1L AS position"),
                expr("field.raw_names AS raw_name"),
                expr("field.names AS normalised_name"),
                expr(
                    "get(by_name, place - 1).names <=> field.names OR get(by_name, place + 1).names <=> field.names"
                ).alias("collides"),
                target.alias("target"),
            )
        )


def _first_non_empty(lines: Column) -> Column:
    return get(array_remove(lines, ""), 0)


def _with_layout(
    files_df: DataFrame, export: ExportSchema, include_unknown: bool = False
) -> DataFrame:
    """Parse each ``header`` into ``raw_names``, normalised ``names`` and the file's ``layout``."""
    names, layout = _names_and_layout(export)
    headers_df = with_pushdown_barrier(
        files_df, raw_names=_parse_fields("header")
    ).withColumn("names", names)
    layouts_df = with_pushdown_barrier(headers_df, layout=layout)
    if not include_unknown:
        return layouts_df
    fields_sql = (
        "transform(names, (name, index) -> named_struct('name', name, 'index', index))"
    )
    unknown_fields = expr(
        f"sort_array(filter({fields_sql}, field -> NOT exists(layout.positions, fed -> fed <=> field.index)))"
    )
    return with_pushdown_barrier(
        layouts_df, layout=col("layout").withField("unknown", unknown_fields)
    )


def _unknown_cells() -> Column:
    name_value_pairs = transform(
        "layout.unknown",
        lambda field: concat(
            field["name"], lit("="), null_if_missing(get("fields", field["index"]))
        ),
    )
    return nullif(array_join(name_value_pairs, "\n"), lit("")).alias(UNKNOWN_CELLS)


@cache
def _names_and_layout(export: ExportSchema) -> tuple[Column, Column]:
    """Build expressions for the normalised header names and the layout struct.

    The layout holds any header error (``fault``), the field count (``width``) and each standard column's index.
    """

    def build_position_sql(column: str) -> str:
        candidates = [
            f"nullif(array_position(names, '{name}'), 0)"
            for name in export.names_of(column)
        ]
        return f"int(coalesce({', '.join(candidates)}) - 1)"

    has_duplicate_names = size(array_distinct("names")) < size("names")
    header_error = when(col("names").isNull(), "malformed_header").when(
        has_duplicate_names, "repeated_header_name"
    )
    has_ids_sql = (
        " OR ".join(
            f"{build_position_sql(column)} IS NOT NULL" for column in export.ids
        )
        or "false"
    )
    layout = struct(
        header_error.alias("fault"),
        size("names").alias("width"),
        expr(f"array({', '.join(map(build_position_sql, export.columns))})").alias(
            "positions"
        ),
        expr(has_ids_sql).alias(HAS_IDS),
    )
    return transform("raw_names", normalised_name), layout


@cache
def _parse_fields(line: str) -> Column:
    return when(is_well_formed(col(line)), split_fields(col(line)))


@cache
def _record_columns(export: ExportSchema) -> tuple[Column, ...]:
    reject_reason = coalesce(
        col("layout.fault"),
        when(col("fields").isNull(), "malformed_record"),
        when(size("fields") > col("layout.width"), "too_many_fields"),
    )
    value_columns = [
        null_if_missing(expr(f"get(fields, layout.positions[{index}])")).alias(column)
        for index, column in enumerate(export.columns)
    ]
    return (
        expr(f"cast(file_id AS decimal(19)) * {10**_LINE_DIGITS}BD + line_no").alias(
            ROW_ORDER
        ),
        col("file_id"),
        col("line_no"),
        col(f"layout.{HAS_IDS}"),
        *value_columns,
        reject_reason.alias("reason"),
        when(reject_reason.isNotNull(), col("line")).alias("line"),
    )


def _with_unknown_columns(
    export: ExportSchema, headers_df: DataFrame
) -> tuple[ExportSchema, bool]:
    """Extend ``export`` with the most frequent unknown columns in valid headers, and flag whether any were omitted."""
    known_names = [
        "",
        *(name for column in export.columns for name in export.names_of(column)),
    ]
    valid_headers_df = _with_layout(headers_df, export).where("layout.fault IS NULL")
    names_df = valid_headers_df.selectExpr(
        "layout.width", "explode(names) AS name"
    ).where(~col("name").isin(known_names))
    file_counts_df = names_df.groupBy("name").agg(
        expr(f"count_if(width <= {MAX_COLUMNS}) AS files")
    )
    most_frequent = file_counts_df.orderBy(desc("files"), "name").head(MAX_COLUMNS + 1)
    unknown_names = sorted(row.name for row in most_frequent[:MAX_COLUMNS] if row.files)
    reserved_names = (*LINEAGE_COLUMNS, *REJECT_COLUMNS, UNKNOWN_CELLS)
    extra_columns = {
        f"delivered_{name}" if name in reserved_names else name: (name,)
        for name in unknown_names
    }
    extended_export = replace(
        export,
        columns=(*export.columns, *extra_columns),
        aliases={**export.aliases, **extra_columns},
    )
    return extended_export, len(most_frequent) > len(unknown_names)
