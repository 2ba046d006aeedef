"""Parse, validate and clean delivered CSV files with per-file schemas.

The input is two tables: ``files`` (file_id, run_date, header_text) and ``lines`` (file_id, line_no, line_text).
Each header is parsed once and joined to its lines. All layouts share one query plan, and the lines of a large
file are distributed across tasks like any other lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from fare_engine.columns import (
    DEPARTURE_COLUMN,
    FARE_COLUMNS,
    KEY_COLUMNS,
    REQUIRED_COLUMNS,
    TIME_COLUMNS,
)
from fare_engine.functions.calendar import is_peak, season_of
from fare_engine.functions.cells import (
    clean_name,
    parse_amount,
    parse_time,
    repair_total,
)
from fare_engine.functions.csv_records import (
    column_name,
    parse_header_cells,
    is_blank,
    is_well_quoted,
    split_cells,
    unquote,
)
from fare_engine.functions.logic import alias_columns, all_of
from fare_engine.operators.cleaning import null_missing_cells
from fare_engine.scaling.lookup import Lookup
from fare_engine.scaling.spreading import repartition_if_small

# Date columns used to derive a line's season, in priority order.
DATE_COLUMNS = (DEPARTURE_COLUMN, "booking_date", "departure_date")
# Holds the value of the first of those columns present in the line's file.
SEASON_DATE = "season_date"


def read_layouts(files: DataFrame) -> DataFrame:
    """Return each file's run_date, raw_names, column_names and header_fault (null, 'no_header' or 'name_clash')."""
    names = col("column_names")
    header_error = when(size(names) == 0, "no_header").when(
        size(array_distinct(names)) < size(names), "name_clash"
    )
    return (
        files.select(
            "file_id",
            "run_date",
            parse_header_cells(col("header_text")).alias("raw_names"),
        )
        .withColumn("column_names", transform("raw_names", column_name))
        .withColumn("header_fault", header_error)
    )


def header_columns(files: DataFrame) -> DataFrame:
    """Return one row per header cell with its column_no, raw_name, column_name and a duplicate-name flag."""
    names = col("column_names")
    name = get(names, col("index"))
    # With a non-outer explode, Spark would infer a filter that parses every header two more times.
    header_cells = read_layouts(files).select(
        "file_id", names, posexplode_outer("raw_names").alias("index", "raw_name")
    )
    return header_cells.where(isnotnull("index")).select(
        "file_id",
        (col("index") + 1).alias("column_no"),
        "raw_name",
        name.alias("column_name"),
        (size(names) - size(array_remove(names, name)) > 1).alias("clashes"),
    )


def validate_schemas(
    files: DataFrame,
    lines: DataFrame,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Return each file's column_count, record_count, missing_columns and status (its most severe error, or 'ok')."""
    record_counts = lines.where(~is_blank(col("line_text"))).groupBy("file_id").count()
    missing_columns = array_join(
        array_except(lit(list(required_columns)), "column_names"), ","
    )
    content_status = (
        when(isnull("count"), "empty")
        .when(missing_columns != "", "missing_columns")
        .otherwise("ok")
    )
    return (
        read_layouts(files)
        .join(record_counts, "file_id", "left")
        .select(
            "file_id",
            size("column_names").alias("column_count"),
            coalesce("count", lit(0)).alias("record_count"),
            missing_columns.alias("missing_columns"),
            coalesce("header_fault", content_status).alias("status"),
        )
    )


def malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return lines that can't be parsed against their header, with the reason. Blank and short lines are allowed."""
    column_counts = files.select(
        "file_id", size(parse_header_cells(col("header_text"))).alias("column_count")
    )
    line_text = col("line_text")
    reason = (
        when(coalesce("column_count", lit(0)) == 0, "no_header")
        .when(~is_well_quoted(line_text), "bad_quoting")
        .when(size(split_cells(line_text)) > col("column_count"), "too_many_cells")
    )
    return (
        Lookup(column_counts, ["file_id"])
        .attach_to(lines.where(~is_blank(line_text)), "left")
        .select("file_id", "line_no", reason.alias("reason"), line_text)
        .where(isnotnull("reason"))
    )


def parse_valid_lines(
    layouts: DataFrame, lines: DataFrame, **file_columns: Column
) -> DataFrame:
    """Parse well-formed lines of files with a valid header into file_id, line_no, run_date and still-quoted cells.

    ``layouts`` is the output of ``read_layouts``; the ``file_columns`` expressions are evaluated on it once per file.
    """
    file_columns = {"column_count": size("column_names"), **file_columns}
    header_lookup = Lookup(
        layouts.select(
            "file_id", "run_date", "header_fault", *alias_columns(file_columns)
        ),
        ["file_id"],
    )
    if header_lookup.fits_broadcast:
        lines = repartition_if_small(lines)
    line_text = col("line_text")
    records = lines.where(~is_blank(line_text) & is_well_quoted(line_text))
    return (
        header_lookup.where(isnull("header_fault"))
        .attach_to(
            records.select("file_id", "line_no", split_cells(line_text).alias("cells"))
        )
        .where(size("cells") <= col("column_count"))
        .drop("header_fault", "column_count")
    )


def column_index(name: Column | str) -> Column:
    """Return a column's zero-based index in each file's header, or -1 if the column is missing."""
    return (array_position("column_names", name) - 1).cast("int")


def cell_at(index: Column) -> Column:
    """Return a parsed line's unquoted cell at a ``column_index``, or null if the file or line has no such cell."""
    return unquote(get("cells", index))


def clean_lines(
    layouts: DataFrame, lines: DataFrame, date_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert valid lines to staging rows, using the same cleaning rules as the standard feed.

    A column missing from a file is null rather than 'Unknown', and totals are repaired only in files with all
    three fare columns. If ``date_columns`` is given, the first one present in each file is kept as ``SEASON_DATE``.
    """
    cleaners = (
        dict.fromkeys(KEY_COLUMNS, clean_name)
        | dict.fromkeys(TIME_COLUMNS, parse_time)
        | dict.fromkeys(FARE_COLUMNS, parse_amount)
    )
    source_columns = {name: name for name in cleaners}
    if date_columns:
        cleaners[SEASON_DATE], source_columns[SEASON_DATE] = parse_time, _first_present(
            date_columns
        )
    indexes = {name: col(f"{name}_index") for name in cleaners}
    valid_lines = parse_valid_lines(
        layouts,
        lines,
        **{
            f"{name}_index": column_index(source)
            for name, source in source_columns.items()
        },
    )
    has_all_fares = all_of(indexes[name] >= 0 for name in FARE_COLUMNS)
    total_fare = when(has_all_fares, repair_total(*map(col, FARE_COLUMNS))).otherwise(
        col("total_fare")
    )
    return (
        valid_lines.withColumns({name: cell_at(indexes[name]) for name in cleaners})
        .transform(null_missing_cells)
        .withColumns(
            {
                name: when(indexes[name] >= 0, clean(col(name)))
                for name, clean in cleaners.items()
            }
        )
        .withColumn("total_fare", total_fare)
        .select("file_id", "line_no", "run_date", *cleaners)
    )


def label_line_seasons(
    files: DataFrame, lines: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Label each valid line with its season, using the first of ``date_columns`` present in its file.

    The column is chosen per file. An empty departure cell does not fall back to the booking date, as that would
    mix date semantics within a file.
    """
    date_column = _first_present(date_columns)
    valid_lines = parse_valid_lines(
        read_layouts(files),
        lines,
        date_column=date_column,
        date_index=column_index(date_column),
    )
    return (
        valid_lines.withColumn("date_cell", cell_at(col("date_index")))
        .withColumn("moment", parse_time(col("date_cell")))
        .select(
            "file_id",
            "line_no",
            coalesce("date_column", lit("none")).alias("date_column"),
            season_of(col("moment")).alias("season"),
        )
        .withColumn("is_peak_season", is_peak(col("season")))
    )


def _first_present(names: Sequence[str]) -> Column:
    return coalesce(
        *(when(array_contains("column_names", name), name) for name in names)
    )
