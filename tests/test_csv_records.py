"""Tests for CSV record parsing and column name normalization. The malformed records are synthetic."""

import csv
from itertools import product

from pyspark.sql.functions import col, transform, when

from fare_engine.functions.csv_records import (
    column_name,
    column_name_of,
    is_well_quoted,
    split_cells,
    unquote,
)
from fare_engine.session import create_small_df
from tests.rows import collect_column


def parse_with_spark(spark, records: list[str]) -> list[list[str] | None]:
    text_col = col("text")
    df = create_small_df(spark, [{"text": record} for record in records], "text string")
    return collect_column(
        df, when(is_well_quoted(text_col), transform(split_cells(text_col), unquote))
    )


def read_in_python(record: str) -> list[str] | None:
    """Parse a record with the csv module. Return None if no valid quoting of its cells reproduces the input."""
    cells = next(csv.reader([record])) or [""]
    quoting_variants = [
        [
            '"' + cell.replace('"', '""') + '"',
            *([] if set(cell) & set('",') else [cell]),
        ]
        for cell in cells
    ]
    return cells if record in map(",".join, product(*quoting_variants)) else None


def test_parsing_matches_csv_module_for_all_short_records(spark):
    records = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\\', repeat=length)
    ]
    assert parse_with_spark(spark, records) == list(map(read_in_python, records))


def test_parses_long_cells_with_quotes_and_newlines(spark):
    cell = 'say "hi",\n' * 20_000
    record = 'first,"' + cell.replace('"', '""') + '",'
    assert parse_with_spark(spark, [record]) == [["first", cell, ""]]


def test_header_normalization_matches_between_spark_and_python(spark):
    expected = {
        "Tax & Surcharge (BDT)": "tax_and_surcharge",
        "Base (net) Fare(BDT)": "base_fare",
        "\xa0 AIRLINE\t": "airline",
        "Two  Spaces": "two__spaces",
        "Catégorie": "catégorie",
        "Open (bracket": "open_(bracket",
        "A (b (c) d)": "a_d)",
        "(BDT)": "",
    }
    headers_df = create_small_df(
        spark, [{"header": header} for header in expected], "header string"
    )
    assert collect_column(headers_df, column_name(col("header"))) == list(
        expected.values()
    )
    assert list(map(column_name_of, expected)) == list(expected.values())
