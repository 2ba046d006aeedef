"""Combine the raw cells of delivered files into a wide table with one column per header name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    struct,
)

from fare_engine.functions.logic import alias_columns
from fare_engine.operators.cleaning import null_missing_cells
from fare_engine.operators.layouts import (
    parse_valid_lines,
    cell_at,
    column_index,
    read_layouts,
)
from fare_engine.scaling.lookup import Lookup
from fare_engine.scaling.materialize import checkpoint, collect_bounded

# Row lineage: source file, line and run. Normalised names never contain spaces, so this name can't collide.
SOURCE_FILE_COLUMN = "loaded from"
MAX_COLUMNS = 10_000


def build_wide_table(
    files: DataFrame, lines: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Return one row per valid line, with a string column for each name in the union of those lines' headers.

    Lines are parsed once. Raises ``TooManyValuesError`` if there are more than ``max_columns`` distinct names.
    """
    layouts = checkpoint(read_layouts(files))
    valid_lines = checkpoint(parse_valid_lines(layouts, lines))
    distinct_names = (
        _header_names_by_run(layouts, valid_lines).select("column_name").distinct()
    )
    names = sorted(
        name for (name,) in collect_bounded(distinct_names, max_columns, "column names")
    )
    # Header names are arbitrary and may be empty, so reference columns by position and rename them at the end.
    indexes = {
        f"index_{position}": column_index(name) for position, name in enumerate(names)
    }
    return (
        Lookup(layouts.select("file_id", *alias_columns(indexes)), ["file_id"])
        .attach_to(valid_lines)
        .select(
            struct("file_id", "line_no", "run_date"),
            *(cell_at(col(index)).alias(index) for index in indexes),
        )
        .transform(null_missing_cells)
        .toDF(SOURCE_FILE_COLUMN, *names)
    )


def profile_columns(wide_table: DataFrame, files: DataFrame) -> DataFrame:
    """Return the source file count, first run date, and non-null and null row counts of each wide table column."""
    names = [name for name in wide_table.columns if name != SOURCE_FILE_COLUMN]
    aliases = {name: f"cell_{position}" for position, name in enumerate(names)}
    aliased_table = wide_table.toDF(
        *(aliases.get(name, "origin") for name in wide_table.columns)
    )
    non_null_counts = map_from_arrays(
        lit(names).cast("array<string>"), col("filled").cast("array<bigint>")
    )
    completeness_stats = (
        aliased_table.agg(
            count("*").alias("stored_rows"),
            array(*map(count, aliases.values())).alias("filled"),
        )
        .select(
            "stored_rows", explode(non_null_counts).alias("column_name", "filled_rows")
        )
        .select(
            "column_name",
            "filled_rows",
            (col("stored_rows") - col("filled_rows")).alias("null_rows"),
        )
    )
    return (
        _header_names_by_run(
            read_layouts(files), aliased_table.select("origin.file_id")
        )
        .groupBy("column_name")
        .agg(count("*").alias("file_count"), F.min("run_date").alias("first_run_date"))
        .join(completeness_stats, "column_name")
    )


def _header_names_by_run(layouts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return run_date and column_name for each header column of each file that appears in ``lines``."""
    matched_layouts = layouts.join(lines.select("file_id").distinct(), "file_id")
    return matched_layouts.select(
        "run_date", explode("column_names").alias("column_name")
    )
