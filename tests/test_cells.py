"""Tests for parsing and cleaning individual cells. The malformed values are synthetic."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql.functions import col

from fare_engine.functions.calendar import is_peak, season_of
from fare_engine.functions.cells import (
    MISSING_MARKERS,
    clean_name,
    null_if_missing,
    parse_amount,
    parse_time,
)
from fare_engine.session import create_small_df
from tests.rows import collect_column


def apply_to_cells(spark, column_fn, cells, data_type="string") -> dict:
    df = create_small_df(spark, [{"cell": cell} for cell in cells], f"cell {data_type}")
    return dict(zip(cells, collect_column(df, column_fn(col("cell")))))


def test_only_exact_missing_markers_become_null(spark):
    expected = dict.fromkeys([*MISSING_MARKERS, None]) | {
        text: text for text in (" NA", "none", "Na", " ", "0")
    }
    assert (
        apply_to_cells(spark, lambda _: null_if_missing("cell"), expected) == expected
    )


def test_clean_name_trims_only_surrounding_whitespace(spark):
    expected = {
        " Air A ": "Air A",
        "\t\xa0air  a\u3000\n": "air  a",
        "\u200bA": "\u200bA",
        "  ": "",
        None: "Unknown",
    }
    assert apply_to_cells(spark, clean_name, expected) == expected


def test_parse_amount_uses_only_digits_and_decimal_point(spark):
    expected = {
        "1200.50": 1200.5,
        "BDT 1,000": 1000.0,
        "-500": 500.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e3": 13.0,
        "Tk. 500": 0.5,
        "1.2.3": None,
        ".": None,
        "free": None,
        "Infinity": None,
        "৫০": None,
        None: None,
    }
    assert apply_to_cells(spark, parse_amount, expected) == expected


def test_keep_sign_recognizes_only_ascii_minus_before_digits(spark):
    expected = {
        "BDT -500": -500.0,
        "- 5": -5.0,
        "-.5": -0.5,
        "500/-": 500.0,
        "(500)": 500.0,
        "\u2212500": 500.0,
    }
    assert (
        apply_to_cells(spark, partial(parse_amount, keep_sign=True), expected)
        == expected
    )


def test_parse_amount_normalizes_negative_zero(spark):
    assert (
        str(
            apply_to_cells(spark, partial(parse_amount, keep_sign=True), ["-0.00"])[
                "-0.00"
            ]
        )
        == "0.0"
    )


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-04-10 08:05": datetime(2025, 4, 10, 8, 5),
        "2025-04-10T23:59:59": datetime(2025, 4, 10, 23, 59, 59),
    }
    invalid_inputs = [
        "2025-02-29",
        "2025-13-01",
        "2025-4-1",
        "2025",
        "10/04/2025",
        "2025-04-10 24:00",
        "2025-04-10 08:05:60",
        "2025-04-10 08",
        "2025-04-10 08:05:00.5",
        "2025-04-10T08:05:00Z",
        " 2025-04-10",
        "2025-04-10\n",
        "now",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply_to_cells(spark, parse_time, expected) == expected


def test_parse_time_accepts_additional_formats(spark):
    expected = {
        "03/04/2025 10:00": datetime(2025, 4, 3, 10),
        "2025-04-03": datetime(2025, 4, 3),
        "31/04/2025": None,
    }
    assert (
        apply_to_cells(
            spark,
            partial(parse_time, formats=["dd/MM/yyyy HH:mm", "dd/MM/yyyy"]),
            expected,
        )
        == expected
    )


def test_every_day_of_leap_year_maps_to_expected_season(spark):
    season_by_start_date = {
        date(2024, 1, 1): "Winter_Holiday",
        date(2024, 1, 16): "Regular",
        date(2024, 4, 1): "Eid_ul_Fitr",
        date(2024, 5, 1): "Regular",
        date(2024, 6, 1): "Eid_ul_Adha_Summer",
        date(2024, 8, 1): "Regular",
        date(2024, 12, 15): "Winter_Holiday",
    }
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    expected = {
        day: season_by_start_date[
            max(start for start in season_by_start_date if start <= day)
        ]
        for day in days
    }
    assert apply_to_cells(spark, season_of, [*days, None], "date") == expected | {
        None: "Unknown"
    }


def test_non_peak_seasons_are_configurable(spark):
    seasons = ["Regular", "Off-Peak", "Eid_ul_Fitr", None]
    assert list(apply_to_cells(spark, is_peak, seasons).values()) == [
        False,
        False,
        True,
        None,
    ]
    assert list(
        apply_to_cells(spark, partial(is_peak, non_peak=["Regular"]), seasons).values()
    ) == [False, True, True, None]
