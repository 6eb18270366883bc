"""Parse string columns into numbers, timestamps and dates.

Each parser validates the format before casting, because Spark's casts accept values that are
invalid in an export (``3d`` and ``inf`` as numbers, ``2023-03`` as a date). Unparseable input
returns null and never raises, regardless of ANSI mode.

Codegen puts all of a table's parsers in one method, which the JVM only JIT-compiles up to 8,000
bytes. To stay under that limit, the parsers reference each expensive expression only once.
"""

from __future__ import annotations

import math
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    lit,
    nanvl,
    octet_length,
    substr,
    substring,
    substring_index,
    trim,
    try_to_date,
    upper,
    when,
)

# Strings that spreadsheets and export tools use to represent null. Matched exactly.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Only the years 1678 to 2261 are supported. This limits any date range to 213,301 days, so the
# daily series for one ward or patient can be sorted within a single task.
_YEAR = r"(?:2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_SLASH_DATE = rf"\d\d?/\d\d?/{_YEAR}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_TIMESTAMP = rf"{_ISO_DATE}(?:[T ]{_TIME_OF_DAY}{_UTC_OFFSET}?)?"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_MIDNIGHT_UTC = "yyyy-MM-ddT00:00:00Z"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A *+{pattern} *+\z"


@cache
def _null_marker_literals() -> list[Column]:
    return [lit(marker) for marker in NULL_MARKERS]


def null_if_missing(cell: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null, leaving other values unchanged."""
    return when(~cell.isin(_null_marker_literals()), cell)


def read_number(cell: Column) -> Column:
    """Parse a finite decimal number such as ``7``, ``.5`` or ``-4e1`` as a double."""
    value = when(cell.rlike(_anchor_pattern(_NUMBER)), cell).try_cast("double")
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    finite_value = nanvl(value % math.inf, lit(None))
    # Fast path: most numeric values are 0/1 flags, so check those first to skip the regex.
    return when(cell == "0", 0.0).when(cell == "1", 1.0).otherwise(finite_value)


def _is_canonical_timestamp(cell: Column) -> Column:
    """Check for the basic ``20yy-MM-ddTHH:mm:ssZ`` layout, leaving the remaining validation to the cast."""
    separator_checks = [
        substring(cell, pos, 1) == sep
        for pos, sep in {5: "-", 11: "T", 17: ":"}.items()
    ]
    has_prefix_and_suffix = (
        cell.startswith("20")
        & substring(cell, 19, 1).between("0", "9")
        & cell.endswith("Z")
    )
    return reduce(
        and_,
        separator_checks,
        (octet_length(cell) == len(_MIDNIGHT_UTC)) & has_prefix_and_suffix,
    )


def read_time(cell: Column) -> Column:
    """Parse an ISO date with optional ``HH:mm:ss`` and UTC offset as a timestamp. Defaults to midnight and UTC."""
    text = trim(cell)
    padded = concat(text, substr(lit(_MIDNIGHT_UTC), octet_length(text) + 1))
    # Fast path: skipping the regex for the canonical format saves about 10% on a typical appointments query.
    validated = when(_is_canonical_timestamp(cell), cell).when(
        cell.rlike(_anchor_pattern(_TIMESTAMP)), padded
    )
    return validated.try_cast("timestamp_ltz")


def read_date(cell: Column, *, day_first: bool = True) -> Column:
    """Parse ``yyyy-MM-dd`` or a slash-separated date: ``d/M/yyyy`` if ``day_first``, otherwise ``M/d/yyyy``."""
    text = trim(cell)
    first = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    second = substring_index(substring_index(text, "/", 2), "/", -1)
    reordered = concat_ws(
        "-", year, *((second, first) if day_first else (first, second))
    )
    iso = when(cell.rlike(_anchor_pattern(_SLASH_DATE)), reordered).when(
        cell.rlike(_anchor_pattern(_ISO_DATE)), text
    )
    return try_to_date(iso)


def strip_and_upper(text: Column) -> Column:
    """Strip surrounding whitespace and convert to upper case. ``trim`` would leave tabs and non-breaking spaces."""
    return upper(btrim(text, lit(WHITESPACE)))
