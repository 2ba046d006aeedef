"""Parse names, amounts and timestamps from the string fields of a fare feed."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    try_to_timestamp,
    when,
)

from fare_engine.columns import UNKNOWN

# Missing-value markers that spreadsheets and data tools write to CSV. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?\z"
)
_NON_NUMERIC_PATTERN = "[^0-9.]"
_MINUS_BEFORE_DIGITS = r"\A[^0-9-]*+-"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col(_quote_identifier(name))


def null_if_missing(name: str) -> Column:
    """Replace empty strings and missing-value markers in the named column with null."""
    # A SQL expression sends all markers to the JVM in one call; ``isin`` would make several calls per marker.
    return when(
        expr(f"{_quote_identifier(name)} NOT IN {MISSING_MARKERS}"), named(name)
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` alone leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_name(cell: Column) -> Column:
    """Trim an airline or airport name. Null becomes 'Unknown' and whitespace-only text becomes ''."""
    return coalesce(strip(cell), lit(UNKNOWN))


def has_non_numeric_chars(cell: Column) -> Column:
    """Check for characters that ``parse_amount`` strips, such as currency text, separators or signs."""
    return cell.rlike(_NON_NUMERIC_PATTERN)


def parse_amount(cell: Column, keep_sign: bool = False) -> Column:
    """Strip everything except digits and dots and cast to double, returning null if the cast fails.

    With ``keep_sign``, a '-' before the first digit negates the amount: 'BDT -500' is negative, '500/-' is not.
    """
    amount = regexp_replace(cell, _NON_NUMERIC_PATTERN, "").try_cast("double")
    if not keep_sign:
        return amount
    sign = when(cell.rlike(_MINUS_BEFORE_DIGITS), -1.0).otherwise(1.0)
    # Adding zero turns -0.0 into 0.0.
    return sign * amount + 0.0


def parse_time(cell: Column, formats: Sequence[str] = ()) -> Column:
    """Parse yyyy-MM-dd with an optional HH:mm[:ss] after a space or T, returning null for invalid input.

    Other formats are not inferred, because an ambiguous date such as 03/04 could be assigned the wrong season.
    Pass them explicitly in ``formats`` as Spark datetime patterns, such as 'dd/MM/yyyy HH:mm'.
    """
    iso = when(cell.rlike(_TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz"))
    return coalesce(
        iso,
        *(
            try_to_timestamp(cell, lit(pattern)).cast("timestamp_ntz")
            for pattern in formats
        ),
    )


def total_needs_repair(total: Column) -> Column:
    """Return whether the total is null or zero. The result is never null."""
    return coalesce(total, lit(0.0)) == 0


def repair_total(base: Column, tax: Column, total: Column) -> Column:
    """Replace a null or zero total with base fare plus tax."""
    return when(total_needs_repair(total), base + tax).otherwise(total)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
