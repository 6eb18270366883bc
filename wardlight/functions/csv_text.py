"""CSV parsing with built-in Spark string functions.

Spark's CSV reader applies one header to all files, silently repairs malformed quotes and does not
number lines. Ingestion needs per-file headers, strict quoting and line numbers, so lines are parsed here.
Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r'[^,"]*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_FIELD})'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_AFTER_COMMA = rf',"?((?<="){_QUOTED_TEXT}|{_UNQUOTED_FIELD})"?'

_NAME_SEPARATOR = "[^a-z0-9]+"


def split_lines(content: Column) -> Column:
    """Split file content into lines, keeping empty lines and removing line endings and any byte order mark."""
    without_bom = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )
    return split(replace(without_bom, lit("\r\n"), lit("\n")), "\n")


def is_well_formed(line: Column) -> Column:
    """Check that every field either has no quotes or is fully quoted with inner quotes doubled."""
    return ~line.contains('"') | line.rlike(_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a well-formed line into unquoted, unescaped fields."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    # Fields never contain a newline, so joining on one lets us unescape them all in a single pass.
    unescaped = split(replace(array_join(fields, "\n"), lit('""'), lit('"')), "\n")
    return when(line.contains('"'), unescaped).otherwise(split(line, ","))


def normalised_name(name: Column) -> Column:
    """Normalise a header name to lower case with underscore separators: ``D.O.A`` becomes ``d_o_a``."""
    return btrim(regexp_replace(lower(name), _NAME_SEPARATOR, "_"), lit("_"))


def normalise_column_name(name: str) -> str:
    """Normalise a DataFrame column name using the same rule as :func:`normalised_name`."""
    return "_".join(filter(None, re.split(_NAME_SEPARATOR, name.lower())))
