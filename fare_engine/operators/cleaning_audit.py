"""Audit reports on the changes made by feed cleaning, which silently replaces invalid values with null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, lit, when

from fare_engine.columns import FARE_COLUMNS, KEY_COLUMNS, TIME_COLUMNS
from fare_engine.functions.cells import (
    has_non_numeric_chars,
    parse_amount,
    parse_time,
    strip,
    total_needs_repair,
)
from fare_engine.functions.logic import alias_columns, explode_records
from fare_engine.operators.cleaning import null_missing_cells

_AUDITED_COLUMNS = (*KEY_COLUMNS, *TIME_COLUMNS, *FARE_COLUMNS)
_CELL_OUTCOMES = (
    "missing_cells",
    "unreadable_cells",
    "altered_cells",
    "repaired_cells",
)


def audit_by_run(feed: DataFrame) -> DataFrame:
    """Count rows read and missing, unparsable, altered and repaired cells per run_date and column_name.

    All counts come from a single aggregation by run date. Only that result is unpivoted to one row per column.
    """
    conditions = {name: _cell_outcome_conditions(name) for name in _AUDITED_COLUMNS}
    counts = {
        f"{name}_{outcome}": count_if(cond)
        for name in _AUDITED_COLUMNS
        for outcome, cond in conditions[name].items()
    }
    run_counts = (
        _with_parsed_values(feed)
        .groupBy("run_date")
        .agg(count("*").alias("rows_read"), *alias_columns(counts))
    )
    zero = lit(0).cast("bigint")
    report_rows = [
        {
            "column_name": lit(name),
            "rows_read": F.col("rows_read"),
            **{
                outcome: (
                    F.col(f"{name}_{outcome}") if outcome in conditions[name] else zero
                )
                for outcome in _CELL_OUTCOMES
            },
        }
        for name in _AUDITED_COLUMNS
    ]
    return run_counts.select("run_date", explode_records(report_rows))


def unreadable_values(feed: DataFrame) -> DataFrame:
    """Count each unparsable value per column, with its first and last run date. Excludes missing-value markers."""
    unparsable = {
        name: when(_is_unparsable(name), F.col(name))
        for name in (*TIME_COLUMNS, *FARE_COLUMNS)
    }
    return (
        _with_parsed_values(feed)
        .select("run_date", *alias_columns(unparsable))
        .unpivot("run_date", list(unparsable), "column_name", "raw_value")
        .where(isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(
            count("*").alias("cell_count"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )


def _with_parsed_values(feed: DataFrame) -> DataFrame:
    """Set missing audited values to null and add a parsed ``<name>_read`` column for each time and fare column."""
    parsers = {
        **dict.fromkeys(TIME_COLUMNS, parse_time),
        **dict.fromkeys(FARE_COLUMNS, parse_amount),
    }
    raw_values = null_missing_cells(feed.select("run_date", *_AUDITED_COLUMNS))
    return raw_values.withColumns(
        {f"{name}_read": parse(F.col(name)) for name, parse in parsers.items()}
    )


def _is_parsable(name: str) -> Column:
    return isnotnull(f"{name}_read")


def _is_unparsable(name: str) -> Column:
    return isnotnull(name) & ~_is_parsable(name)


def _cell_outcome_conditions(name: str) -> dict[str, Column]:
    """Map each possible cleaning outcome for the column to the condition that detects it."""
    col = F.col(name)
    conditions = {"missing_cells": col.isNull()}
    if name in KEY_COLUMNS:
        conditions["altered_cells"] = strip(col) != col
    else:
        conditions["unreadable_cells"] = _is_unparsable(name)
    if name in FARE_COLUMNS:
        conditions["altered_cells"] = _is_parsable(name) & has_non_numeric_chars(col)
    if name == "total_fare":
        has_base_and_tax = _is_parsable("base_fare") & _is_parsable("tax_and_surcharge")
        conditions["repaired_cells"] = (
            total_needs_repair(F.col("total_fare_read")) & has_base_and_tax
        )
    return conditions
