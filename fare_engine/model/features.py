"""Model input columns and filters for rows with valid inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from fare_engine.columns import KEY_COLUMNS
from fare_engine.functions.logic import all_of
from fare_engine.functions.numbers import is_finite, percent
from fare_engine.operators.selection import filter_not_null

AMOUNT_INPUTS = ("base_fare", "tax_and_surcharge")
PEAK_INPUT = "is_peak_season"
TARGET = "total_fare"


def has_inputs(amounts: Sequence[str] = AMOUNT_INPUTS) -> Column:
    """Check that a row has an airline, airports, a peak flag and finite ``amounts``. Null inputs yield false."""
    return all_of(
        [
            *map(isnotnull, (*KEY_COLUMNS, PEAK_INPUT, *amounts)),
            *map(is_finite, amounts),
        ]
    )


def filter_trainable_rows(
    facts: DataFrame, amounts: Sequence[str] = AMOUNT_INPUTS
) -> DataFrame:
    """Return the fact rows that have all model inputs and a finite total fare."""
    return facts.where(has_inputs(amounts) & is_finite(TARGET))


def distinct_categories(df: DataFrame) -> DataFrame:
    """Return the distinct (column_name, category) pairs for airline, source and destination."""
    return df.unpivot([], list(KEY_COLUMNS), "column_name", "category").distinct()


def find_unseen_categories(facts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each column's quote categories missing from trainable facts, with frequency and first request time."""
    quote_categories = (
        filter_not_null(
            quotes.unpivot(
                "requested_at", list(KEY_COLUMNS), "column_name", "category"
            ),
            "category",
        )
        .groupBy("column_name", "category")
        .agg(
            count("*").alias("quote_count"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    quote_pct = percent("quote_count", quotes.agg(count("*")).scalar())
    return quote_categories.join(
        distinct_categories(filter_trainable_rows(facts)),
        ["column_name", "category"],
        "left_anti",
    ).select(
        "column_name",
        "category",
        "quote_count",
        quote_pct.alias("quote_pct"),
        "first_requested_at",
    )
