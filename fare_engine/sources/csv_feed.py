"""Readers for the fare feed: RFC 4180 files with a common header, read as string columns with normalised names."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    isnull,
    raise_error,
    size,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from fare_engine.errors import EmptyInputError, DuplicateHeaderError, MalformedFeedError
from fare_engine.functions.cells import named
from fare_engine.functions.csv_records import column_name_of, is_blank, split_cells
from fare_engine.sources.files import file_stream

# The header of the standard feed.
FEED_HEADER = (
    "Line Id",
    "Run Date",
    "Received At",
    "Airline",
    "Source",
    "Destination",
    "Departure Date & Time",
    "Arrival Date & Time",
    "Cabin",
    "Base Fare (BDT)",
    "Tax & Surcharge (BDT)",
    "Total Fare (BDT)",
    "Remarks",
)

# Quotes are escaped by doubling them, so backslashes are literal characters.
_CSV_OPTIONS = {"escape": '"', "recursiveFileLookup": True}
# Raw text of records with too few or too many fields. The space prevents collisions with normalised column names.
_CORRUPT_RECORD = "misfit record"
# Streaming only: the raw text of a line with too many fields.
MALFORMED_LINE = "malformed line"
# Matches the ``read_feed`` error for a line with too many fields and Spark's error for a header mismatch.
_CSV_ERROR_PATTERN = re.compile(
    r"(?s:the line that starts with '.*?' has more cells than its header)|CSV header does not.*(\n.*){4}"
)


def column_names(header: Sequence[str]) -> list[str]:
    """Return the normalised column names for a header. Raise ``DuplicateHeaderError`` on duplicates."""
    names = [column_name_of(cell) for cell in header]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise DuplicateHeaderError(duplicates)
    return names


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the raw header fields. Spark's own header handling would hide duplicates by renaming them."""
    header_row = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).first()
    if header_row is None:
        raise EmptyInputError(f"no CSV header in {path}")
    return [cell or "" for cell in header_row]


def read_feed(
    spark: SparkSession, path: str, multiline: bool = True, header: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file, directory or glob. ``header`` defaults to the header of one of the files.

    Blank lines are skipped and missing trailing fields are null. A line with too many fields or a header
    mismatch fails the job rather than loading amounts into the wrong columns; see ``feed_faults``.

    Fields may contain line breaks, which are read as LF in files with CRLF line endings. Multiline parsing makes
    files unsplittable, so if the feed has no such fields, pass ``multiline=False`` to let Spark split large files.
    """
    raw_df = _cells(spark.read, path, header or read_header(spark, path), multiline)
    # Spark rejects scans of only the corrupt record column. Referencing a data column lets even a bare count() work.
    first_column = named(raw_df.columns[0])
    error_message = format_string(
        "the line that starts with '%s' has more cells than its header", first_column
    )
    return raw_df.where(
        when(_has_extra_cells(raw_df), raise_error(error_message)).otherwise(
            _is_not_blank()
        )
    ).drop(_CORRUPT_RECORD)


@contextmanager
def feed_faults() -> Iterator[None]:
    """Wrap an action on a ``read_feed`` DataFrame, re-raising CSV format errors as ``MalformedFeedError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := _CSV_ERROR_PATTERN.search(str(error)):
            raise MalformedFeedError(match[0]) from error
        raise


def stream_feed(
    spark: SparkSession,
    input_dir: str,
    header: Sequence[str] = FEED_HEADER,
    files_per_batch: int | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Stream feed files from a directory, parsed as in ``read_feed``. Files must be moved into place atomically.

    A line with too many fields doesn't fail the stream. Its fields are null and its raw text is in ``MALFORMED_LINE``.
    """
    raw_df = _cells(file_stream(spark, files_per_batch), input_dir, header, multiline)
    flagged_df = raw_df.where(_is_not_blank()).withColumn(
        MALFORMED_LINE, when(_has_extra_cells(raw_df), col(_CORRUPT_RECORD))
    )
    data_columns = (
        when(isnull(MALFORMED_LINE), named(name)).alias(name)
        for name in column_names(header)
    )
    return flagged_df.select(*data_columns, MALFORMED_LINE)


def with_source_file(feed: DataFrame) -> DataFrame:
    """Add a source_file column with each record's file path to the output of ``read_feed`` or ``stream_feed``."""
    return feed.withColumn("source_file", feed.metadataColumn("_metadata")["file_path"])


def _cells(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    header: Sequence[str],
    multiline: bool,
) -> DataFrame:
    names = column_names(header)
    return (
        reader.schema(
            StructType(
                [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD)]
            )
        )
        .options(**_CSV_OPTIONS, multiLine=multiline, header=True)
        .options(
            enforceSchema=False,
            columnPruning=False,
            columnNameOfCorruptRecord=_CORRUPT_RECORD,
        )
        .csv(path)
        .toDF(*names, _CORRUPT_RECORD)
    )


def _has_extra_cells(raw_df: DataFrame) -> Column:
    return isnotnull(_CORRUPT_RECORD) & (
        size(split_cells(col(_CORRUPT_RECORD))) > len(raw_df.columns) - 1
    )


def _is_not_blank() -> Column:
    return isnull(_CORRUPT_RECORD) | ~is_blank(col(_CORRUPT_RECORD))
