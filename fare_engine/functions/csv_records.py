"""Parse RFC 4180 records from a string column and normalize their headers to column names.

``from_csv`` requires one schema for all rows and tolerates malformed quoting, so it is unsuitable for mixed schemas.
The patterns use possessive quantifiers to avoid backtracking and stack overflows on long fields.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

from fare_engine.functions.cells import WHITE_SPACE, strip

BYTE_ORDER_MARK = "\ufeff"

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
# Matches a unit or note in parentheses, such as " (BDT)", including leading whitespace.
_PARENTHETICAL_PATTERN = rf"[{WHITE_SPACE}]*\([^)]*\)"


def is_blank(record: Column) -> Column:
    """Return whether a record is empty or contains only spaces."""
    return trim(record) == ""


def is_well_quoted(record: Column) -> Column:
    """Return false for an unclosed quote, a quote inside an unquoted field, or text after a closing quote."""
    return ~record.contains('"') | record.rlike(_RECORD_PATTERN)


def split_cells(record: Column) -> Column:
    """Split a correctly quoted record into fields, preserving their quotes."""
    quoted_cells = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(record.contains('"'), quoted_cells).otherwise(split(record, ","))


def unquote(cell: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_cells``."""
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def parse_header_cells(header: Column) -> Column:
    """Return the unquoted header fields, or an empty array if the header is null, blank or incorrectly quoted."""
    record = regexp_replace(header, rf"\A{BYTE_ORDER_MARK}", "")
    is_parseable = ~is_blank(record) & is_well_quoted(record)
    return when(is_parseable, transform(split_cells(record), unquote)).otherwise(
        array()
    )


def column_name(header_cell: Column) -> Column:
    """The column name for a header cell: 'Tax & Surcharge (BDT)' gives tax_and_surcharge."""
    cleaned = lower(strip(regexp_replace(header_cell, _PARENTHETICAL_PATTERN, "")))
    return replace(translate(cleaned, " ", "_"), lit("&"), lit("and"))


def column_name_of(header_cell: str) -> str:
    """Apply the ``column_name`` normalization to a Python string, for use when building a schema."""
    cleaned = re.sub(_PARENTHETICAL_PATTERN, "", header_cell).strip(WHITE_SPACE).lower()
    return cleaned.translate({ord(" "): "_", ord("&"): "and"})
