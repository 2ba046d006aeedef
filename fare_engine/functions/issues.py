"""Data quality rules for staged records and conditions for loading them into the fact table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from fare_engine.functions.numbers import is_non_negative, nan_to_null, percent

# Maximum allowed difference between the total and base fare plus tax.
TOTAL_TOLERANCE = 0.01
# Minimum score required to pass the quality gate.
MIN_QUALITY_SCORE = 90.0


def total_mismatch() -> Column:
    """Return the absolute difference between the total and base fare plus tax, or null if any is missing."""
    return nan_to_null(
        F.abs(col("total_fare") - (col("base_fare") + col("tax_and_surcharge")))
    )


def issue_flags() -> dict[str, Column]:
    """Return a non-null boolean flag for each data quality issue, in reporting order.

    Null tax, null timestamps, 'Unknown' and whitespace-only strings are not flagged.
    """

    def is_null_or_empty(name: str) -> Column:
        return coalesce(name, lit("")) == ""

    def is_negative(name: str) -> Column:
        return coalesce(name, lit(0)) < 0

    return {
        "null_airlines": is_null_or_empty("airline"),
        "null_source": is_null_or_empty("source"),
        "null_destination": is_null_or_empty("destination"),
        "null_base_fare": nan_to_null("base_fare").isNull(),
        "null_total_fare": nan_to_null("total_fare").isNull(),
        "negative_base_fare": is_negative("base_fare"),
        "negative_tax": is_negative("tax_and_surcharge"),
        "negative_total_fare": is_negative("total_fare"),
        "inconsistent_totals": coalesce(total_mismatch(), lit(0)) > TOTAL_TOLERANCE,
    }


def quality_score(total_rows: Column, issue_count: Column) -> Column:
    """Return 100 minus the issues per 100 rows. The score can be negative because a row may have several issues."""
    return percent(total_rows - issue_count, total_rows)


def load_conditions() -> dict[str, Column]:
    """Return the conditions for loading a record into the fact table, ordered by rejection reason precedence.

    These are less strict than ``issue_flags``: empty strings, invalid tax and inconsistent totals are accepted.
    """
    return {
        "key": isnotnull("airline") & isnotnull("source") & isnotnull("destination"),
        "base_fare": is_non_negative("base_fare"),
        "total_fare": is_non_negative("total_fare"),
    }
