"""Test data builders. Each row is defined as overrides of a valid template. All names and fares are synthetic."""

import csv
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from fare_engine.session import create_small_df
from fare_engine.sources.csv_feed import FEED_HEADER

NAN, INFINITY = float("nan"), float("inf")
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
WEDNESDAY = date(2025, 3, 5)
IN_APRIL = datetime(2025, 4, 10, 8)

FEED_LINE = {
    "line_id": 1,
    "run_date": MONDAY,
    "received_at": datetime(2025, 3, 3, 9, 30),
    "airline": "Air A",
    "source": "AAA",
    "destination": "BBB",
    "departure_date_and_time": "2025-05-01 08:00:00",
    "arrival_date_and_time": "2025-05-01 09:00:00",
    "cabin": "Economy",
    "base_fare": "100.00",
    "tax_and_surcharge": "20.00",
    "total_fare": "120.00",
    "remarks": "none given",
}
STAGED_RECORD = {
    "record_id": 1,
    "run_date": MONDAY,
    "airline": "Air A",
    "source": "AAA",
    "destination": "BBB",
    "departure_date_and_time": datetime(2025, 5, 1, 8),
    "arrival_date_and_time": datetime(2025, 5, 1, 9),
    "cabin": "Economy",
    "base_fare": 100.0,
    "tax_and_surcharge": 20.0,
    "total_fare": 120.0,
    "remarks": "none given",
    "created_at": datetime(2025, 3, 3, 0, 1),
}
FACT_ROW = STAGED_RECORD | {
    "season": "Regular",
    "is_peak_season": False,
    "processed_at": datetime(2025, 3, 3, 0, 5),
}
QUOTE = {
    "quote_id": 1,
    "requested_at": datetime(2025, 3, 3, 12),
    "airline": "Air A",
    "source": "AAA",
    "destination": "BBB",
    "base_fare": 100.0,
    "tax_and_surcharge": 20.0,
    "is_peak_season": False,
}

# Synthetic CSV with data quality issues: padding, currency text, a minus sign, null markers and malformed cells.
DIRTY_CSV = """\
Airline,Source,Destination,Departure Date & Time,Base Fare (BDT),Tax & Surcharge (BDT),Total Fare (BDT)
 A ,AAA,BBB,2025-04-10 08:00:00,1000.00,200.00,1200.00
A,AAA,BBB,2025-06-01 00:00:00,"BDT 1,000.00",200,0
,AAA,DDD,2025-12-15 23:59:59,-500,50,
B,"   ",CCC,2025-01-15 12:00:00,abc,50,75
B,NA,CCC,not a date,1.2.3,50,60
"",AAA,CCC,2025-12-14 00:00:00,100,x,130
\tC\t,EEE,CCC,2025-01-16 00:00:00,.5,5.,5.50
"""

_TYPES = {
    int: "bigint",
    str: "string",
    float: "double",
    bool: "boolean",
    date: "date",
    datetime: "timestamp_ntz",
}


def infer_schema(template: Mapping) -> str:
    """Infer a DDL schema string from the template's value types."""
    return ", ".join(
        f"{name} {_TYPES[type(value)]}" for name, value in template.items()
    )


def make_records(template: Mapping, overrides: Sequence[Mapping]) -> list[dict]:
    """Build one record from the template per override. The first column is a 1-based ID unless overridden."""
    id_column = next(iter(template))
    return [
        {**template, id_column: row_id, **override}
        for row_id, override in enumerate(overrides, 1)
    ]


def feed(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return create_small_df(
        spark, make_records(FEED_LINE, overrides), infer_schema(FEED_LINE)
    )


def staged(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return create_small_df(
        spark, make_records(STAGED_RECORD, overrides), infer_schema(STAGED_RECORD)
    )


def create_facts_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return create_small_df(
        spark, make_records(FACT_ROW, overrides), infer_schema(FACT_ROW)
    )


def quotes(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return create_small_df(spark, make_records(QUOTE, overrides), infer_schema(QUOTE))


def create_feed_dfs(
    spark: SparkSession, *files: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Build the files and lines DataFrames. Each input file is a list containing a header followed by data lines."""
    headers = [
        {"file_id": file_id, "run_date": MONDAY, "header_text": file[0]}
        for file_id, file in enumerate(files)
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file in enumerate(files)
        for line_no, text in enumerate(file[1:], 1)
    ]
    return (
        create_small_df(
            spark, headers, "file_id bigint, run_date date, header_text string"
        ),
        create_small_df(
            spark, lines, "file_id bigint, line_no bigint, line_text string"
        ),
    )


def write_feed_file(path: Path, *overrides: Mapping) -> str:
    """Write feed lines as a CSV file with the standard header, and return its path."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [
                FEED_HEADER,
                *(line.values() for line in make_records(FEED_LINE, overrides)),
            ]
        )
    return str(path)


def corrupt_partition(table_path: str, run_date: date) -> None:
    """Overwrite the Parquet files in a run_date partition with invalid bytes, so any job that reads them fails."""
    for file in Path(table_path, f"run_date={run_date}").glob("*.parquet"):
        file.write_bytes(b"not Parquet")


def collect_column(df: DataFrame, column: Column | str) -> list:
    """Collect a column's values into a list, preserving row order."""
    return [value for (value,) in df.select(column).collect()]
