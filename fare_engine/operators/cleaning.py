"""Clean the feed's raw string columns into typed staging rows. None of these steps causes a shuffle.

Each step skips missing columns and passes unrecognized columns through unchanged.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    to_date,
    xxhash64,
)

from fare_engine.columns import FARE_COLUMNS, KEY_COLUMNS, TIME_COLUMNS
from fare_engine.functions.calendar import timestamp_literal
from fare_engine.functions.cells import (
    clean_name,
    named,
    null_if_missing,
    parse_amount,
    parse_time,
    repair_total,
)
from fare_engine.functions.logic import any_of
from fare_engine.functions.numbers import nan_to_null

# Data types of the metadata columns added to each line on landing.
LANDING_TYPES = {
    "line_id": "bigint",
    "record_id": "bigint",
    "run_date": "date",
    "received_at": "timestamp_ntz",
}
# Generated record IDs increase from an offset in [base, 2 * base), well above any line ID.
_GENERATED_ID_BASE = 2**61


def null_missing_cells(rows: DataFrame) -> DataFrame:
    """Replace empty strings and missing-value markers with null in every string column."""
    return rows.withColumns(
        {name: null_if_missing(name) for name in _columns_of_type(rows, "string")}
    )


def replace_nans_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return _transform_columns(
        rows, _columns_of_type(rows, "double", "float"), nan_to_null
    )


def clean_names(rows: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Trim airline and airport names, and fill nulls with 'Unknown'."""
    return _transform_columns(rows, columns, clean_name)


def parse_amounts(
    rows: DataFrame, columns: Sequence[str] = FARE_COLUMNS, keep_sign: bool = False
) -> DataFrame:
    """Parse amounts such as 'BDT 1,200.50' into numbers. Minus signs are dropped unless ``keep_sign`` is set."""
    return _transform_columns(
        rows,
        _filter_string_columns(rows, columns),
        lambda col: parse_amount(col, keep_sign),
    )


def parse_times(
    rows: DataFrame, columns: Sequence[str] = TIME_COLUMNS, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse dates and timestamps in ISO format or any additional ``formats``. Unparsable values become null."""
    return _transform_columns(
        rows,
        _filter_string_columns(rows, columns),
        lambda col: parse_time(col, formats),
    )


def repair_totals(rows: DataFrame) -> DataFrame:
    """Replace a null or zero total fare with base fare plus tax, if all three fare columns are present."""
    if not set(FARE_COLUMNS) <= set(rows.columns):
        return rows
    return rows.withColumn("total_fare", repair_total(*map(F.col, FARE_COLUMNS)))


def has_any_key(rows: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """Return a condition that is true if any key column is non-null, or if the schema has no key columns."""
    return any_of(
        [isnotnull(name) for name in columns if name in rows.columns] or [lit(True)]
    )


def drop_null_key_rows(
    rows: DataFrame, columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Drop rows whose key columns are all null."""
    return rows.where(has_any_key(rows, columns))


def count_null_key_rows(rows: DataFrame) -> DataFrame:
    """Return one row with the rows_read, rows_kept and rows_removed counts for ``drop_null_key_rows``."""
    has_key = has_any_key(rows)
    return rows.agg(
        count("*").alias("rows_read"),
        count_if(has_key).alias("rows_kept"),
        count_if(~has_key).alias("rows_removed"),
    )


def with_negative_flag(rows: DataFrame) -> DataFrame:
    """Add a non-null has_negative flag that is true if any fare is below zero."""
    return rows.withColumn("has_negative", least(*FARE_COLUMNS, lit(0.0)) < 0)


def clean_feed(
    feed: DataFrame,
    keep_sign: bool = False,
    require_any_key: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Apply all cleaning steps in order. Keep every row, unless ``require_any_key`` drops those with all-null keys.

    That filter must run before ``clean_names``, which fills in every null key.
    """
    rows = null_missing_cells(feed)
    if require_any_key:
        rows = drop_null_key_rows(rows)
    casts = {
        name: F.col(name).try_cast(LANDING_TYPES[name])
        for name in _filter_string_columns(rows, LANDING_TYPES)
    }
    return (
        rows.withColumns(casts)
        .transform(clean_names)
        .transform(parse_amounts, keep_sign=keep_sign)
        .transform(repair_totals)
        .transform(parse_times, formats=time_formats)
    )


def with_record_ids(rows: DataFrame, load_id: str | None = None) -> DataFrame:
    """Add a record_id column if absent, using line_id or else an ID derived from file_id and line_no.

    Copies of a line therefore get the same ID in any load. Without these columns, IDs increase in row order from
    an offset hashed from ``load_id`` (random if omitted), which makes collisions between loads very unlikely.
    """
    if "record_id" in rows.columns:
        return rows
    if {"file_id", "line_no"} <= set(rows.columns):
        source_id = F.col("file_id")
        position = F.col("line_no").try_cast("bigint")
    else:
        source_id = lit(load_id or uuid.uuid4().hex)
        position = monotonically_increasing_id()
    generated_id = (
        pmod(xxhash64(source_id), lit(_GENERATED_ID_BASE))
        + _GENERATED_ID_BASE
        + position
    )
    line_id = (
        F.col("line_id").try_cast("bigint") if "line_id" in rows.columns else lit(None)
    )
    return rows.withColumn("record_id", coalesce(line_id, generated_id))


def with_staging_metadata(
    rows: DataFrame, run_date: date | None = None, created_at: datetime | None = None
) -> DataFrame:
    """Add created_at and record_id (see ``with_record_ids``).

    Rows without a valid run date get ``run_date`` (default: today), or quality gates and reloads would miss them.
    """
    created_ts = timestamp_literal(created_at)
    default_date = to_date(lit(run_date.isoformat()) if run_date else created_ts)
    run_date_col = (
        coalesce("run_date", default_date)
        if "run_date" in rows.columns
        else default_date
    )
    return with_record_ids(rows).withColumns(
        {"run_date": run_date_col, "created_at": created_ts}
    )


def _transform_columns(
    rows: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns(
        {name: transform(named(name)) for name in columns if name in rows.columns}
    )


def _columns_of_type(rows: DataFrame, *types: str) -> list[str]:
    return [name for name, data_type in rows.dtypes if data_type in types]


def _filter_string_columns(rows: DataFrame, columns: Iterable[str]) -> list[str]:
    return [name for name in _columns_of_type(rows, "string") if name in columns]
