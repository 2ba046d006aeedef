"""Jobs that ingest delivered CSV files into the staging table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from fare_engine.operators import cleaning, layouts, wide_cells
from fare_engine.scaling.materialize import checkpoint, collect_bounded
from fare_engine.scaling.spreading import repartition_if_unsplittable
from fare_engine.sources.csv_feed import feed_faults, read_feed, read_header
from fare_engine.sources.tables import LOAD_ID, Store, Table
from fare_engine.sources.warehouse import staging_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedOptions:
    """Options for reading and cleaning a feed; see ``read_feed`` and ``clean_feed``.

    ``run_date`` is assigned to rows without a run date and defaults to today.
    """

    multiline: bool = True
    keep_sign: bool = False
    require_some_key: bool = False
    time_formats: Sequence[str] = ()
    run_date: date | None = None


@dataclass(frozen=True)
class Delivery:
    """A batch of mixed-layout CSV files, represented by the two tables described in ``layouts``."""

    files: DataFrame
    lines: DataFrame


def ingest_feed(
    input_path: str,
    staging: Table,
    options: FeedOptions = FeedOptions(),
    load_id: str | None = None,
) -> dict:
    """Overwrite the staging table with the cleaned feed, or raise ``InputError`` and leave it unchanged.

    Returns rows_read, rows_kept, rows_removed and ``columns``, which maps raw headers to normalized column names.
    """
    header = read_header(staging.spark, input_path)
    feed = read_feed(staging.spark, input_path, options.multiline, header)
    with feed_faults():
        counts = stage_feed(
            repartition_if_unsplittable(cleaning.with_record_ids(feed, load_id)),
            staging,
            options,
            load_id,
        )
    column_mapping = dict(zip(header, feed.columns))
    log.info("the header was read as %s", column_mapping)
    return {**counts, "columns": column_mapping}


def stage_feed(
    feed: DataFrame,
    staging: Table,
    options: FeedOptions = FeedOptions(),
    load_id: str | None = None,
) -> dict[str, int]:
    """Clean and stage a feed that is already parsed into string columns; see ``ingest_feed``."""
    cleaned = cleaning.clean_feed(
        feed, options.keep_sign, options.require_some_key, options.time_formats
    )
    staged = cleaning.with_staging_metadata(cleaned, options.run_date)
    rows_kept = staging.replace(_with_load_id(staged, load_id))
    # Only the require_some_key filter drops rows, so skip the second scan when it is disabled.
    rows_read = feed.count() if options.require_some_key else rows_kept
    counts = {
        "rows_read": rows_read,
        "rows_kept": rows_kept,
        "rows_removed": rows_read - rows_kept,
    }
    log.info("staged the feed in %s: %s", staging, counts)
    return counts


def ingest_files(
    files: DataFrame, lines: DataFrame, staging: Table, rejected_table: Table
) -> dict[str, int]:
    """Overwrite the staging table with the parseable lines of mixed-layout files, skipping malformed input.

    Files without a valid header are listed in ``rejected_table``. Returns rows_kept, lines_skipped and files_refused.
    """
    headers = checkpoint(layouts.read_layouts(files))
    rows_kept = staging.replace(
        cleaning.with_staging_metadata(layouts.clean_lines(headers, lines))
    )
    invalid_files = headers.where(isnotnull("header_fault")).select(
        "file_id", "run_date", "header_fault"
    )
    counts = {
        "rows_kept": rows_kept,
        "lines_skipped": lines.count() - rows_kept,
        "files_refused": rejected_table.replace(invalid_files),
    }
    log.info(
        "staged the files in %s and listed the refused ones in %s: %s",
        staging,
        rejected_table,
        counts,
    )
    return counts


def ingest_delivery(
    delivery: Delivery,
    store: Store,
    date_columns: Sequence[str] = layouts.DATE_COLUMNS,
    load_id: str | None = None,
) -> dict:
    """Overwrite the store's staging table with the parseable lines of files that pass schema validation.

    ``SEASON_DATE`` comes from the first of ``date_columns`` present in each line's file. Rejected files are listed
    in the refused_files table. Returns rows_kept, lines_skipped, files_refused (counts by status) and
    ``columns``, which maps raw headers to normalized column names.
    """
    schema_results = checkpoint(
        layouts.validate_schemas(delivery.files, delivery.lines)
    )
    is_valid = col("status") == "ok"
    headers = checkpoint(
        layouts.read_layouts(
            delivery.files.join(schema_results.where(is_valid), "file_id", "left_semi")
        )
    )
    staged = cleaning.with_staging_metadata(
        layouts.clean_lines(headers, delivery.lines, date_columns)
    )
    header_names = (
        layouts.header_columns(delivery.files)
        .select("raw_name", "column_name")
        .distinct()
    )
    column_mapping = dict(
        sorted(
            collect_bounded(header_names, wide_cells.MAX_COLUMNS, "header spellings")
        )
    )
    rows_kept = staging_table(store).replace(_with_load_id(staged, load_id))
    store.table("refused_files").replace(schema_results.where(~is_valid))
    rejected_counts = dict(
        schema_results.where(~is_valid).groupBy("status").count().collect()
    )
    counts = {
        "rows_kept": rows_kept,
        "lines_skipped": delivery.lines.count() - rows_kept,
        "files_refused": rejected_counts,
    }
    log.info(
        "staged the delivery in %s: %s; its headers were read as %s",
        store,
        counts,
        column_mapping,
    )
    return {**counts, "columns": column_mapping}


def quarantine_lines(files: DataFrame, lines: DataFrame, quarantine: Table) -> int:
    """Overwrite the quarantine table with lines that can't be parsed against their header. Returns the row count."""
    count = quarantine.replace(layouts.malformed_lines(files, lines))
    log.info("set %d malformed lines aside in %s", count, quarantine)
    return count


def archive_cells(
    files: DataFrame,
    lines: DataFrame,
    archive: Table,
    max_columns: int = wide_cells.MAX_COLUMNS,
) -> int:
    """Append the files' raw cells to a Parquet table, evolving its schema with a column per new header name."""
    count = archive.append(wide_cells.build_wide_table(files, lines, max_columns))
    log.info("archived %d lines in %s", count, archive)
    return count


def _with_load_id(staged: DataFrame, load_id: str | None) -> DataFrame:
    return staged.withColumn(LOAD_ID, lit(load_id)) if load_id else staged
