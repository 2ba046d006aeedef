"""Test catalog queries on small datasets against hand-calculated results. Invalid values are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyarrow import parquet

from fare_engine.columns import DEPARTURE_COLUMN
from fare_engine.queries.catalog import all_queries
from tests.comparing import assert_same_rows
from tests.rows import (
    IN_APRIL,
    MONDAY,
    NAN,
    QUOTE,
    TUESDAY,
    WEDNESDAY,
    create_feed_dfs,
    create_facts_df,
    feed,
    quotes,
    staged,
)

IN_MAY = datetime(2025, 5, 1, 8)
IN_JULY = datetime(2025, 7, 31, 23)
AIR_B = {"airline": "Air B"}
TO_CCC = {"destination": "CCC"}
PEAK_SEASON_FIELDS = {"season": "Eid_ul_Fitr", "is_peak_season": True}


def costing(total_fare: float | None, *changes: dict, **more) -> dict:
    fare = {"total_fare": None if total_fare is None else float(total_fare)}
    return (
        fare
        | {name: value for override in changes for name, value in override.items()}
        | more
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables to Parquet and runs the named query on them."""

    def run_query(query_name: str, feed_dfs=None, **tables):
        for table_name, df in (
            tables | dict(zip(("fare_files", "fare_file_lines"), feed_dfs or ()))
        ).items():
            parquet.write_table(df.toArrow(), tmp_path / f"{table_name}.parquet")
        return all_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_cleaning_audit(spark, run):
    raw_df = feed(
        spark,
        {
            "airline": " Air A",
            "base_fare": "BDT 100",
            "total_fare": "0",
            DEPARTURE_COLUMN: "soon",
        },
        {"airline": "NA", "source": None, "total_fare": "1.2.3"},
        {"tax_and_surcharge": "free", "total_fare": ""},
    )
    expected_counts = {
        "airline": (1, 0, 1, 0),
        "source": (1, 0, 0, 0),
        "destination": (0, 0, 0, 0),
        DEPARTURE_COLUMN: (0, 1, 0, 0),
        "arrival_date_and_time": (0, 0, 0, 0),
        "base_fare": (0, 0, 1, 0),
        "tax_and_surcharge": (0, 1, 0, 0),
        "total_fare": (1, 1, 0, 2),
    }
    assert_same_rows(
        run("cleaning_audit", raw_fares=raw_df),
        [(MONDAY, name, 3, *counts) for name, counts in expected_counts.items()],
    )


def test_unreadable_cell_values(spark, run):
    unparseable_rows = [
        {"base_fare": "free"},
        {"base_fare": "free", "run_date": WEDNESDAY},
        {DEPARTURE_COLUMN: "2025-02-30"},
    ]
    raw_df = feed(spark, *unparseable_rows, {"base_fare": "N/A"}, {"base_fare": "(7)"})
    assert_same_rows(
        run("unreadable_cell_values", raw_fares=raw_df),
        [
            ("base_fare", "free", 2, MONDAY, WEDNESDAY),
            (DEPARTURE_COLUMN, "2025-02-30", 1, MONDAY, MONDAY),
        ],
    )


def test_check_file_schemas(spark, run):
    key_headers = "Source,AIRLINE,Destination"
    fare_headers = "Base Fare (BDT),Tax & Surcharge,Total Fare"
    feed_dfs = create_feed_dfs(
        spark,
        [f"{fare_headers},{key_headers},Seat", "a", "  ", '"unclosed'],
        [f"{key_headers},{fare_headers}", ""],
        [fare_headers, "a"],
        [f"{key_headers},{fare_headers},airline"],
        [f'"{key_headers},{fare_headers}', "a"],
    )
    assert_same_rows(
        run("check_file_schemas", feed_dfs),
        [
            (0, 7, 2, "", "ok"),
            (1, 6, 0, "", "empty"),
            (2, 3, 1, "airline,source,destination", "missing_columns"),
            (3, 7, 0, "", "name_clash"),
            (
                4,
                0,
                1,
                "airline,source,destination,base_fare,tax_and_surcharge,total_fare",
                "no_header",
            ),
        ],
    )


def test_quarantine_malformed_csv_lines(spark, run):
    feed_dfs = create_feed_dfs(
        spark, ["a,b", "1", '"1,""2""",3', "1,2,", '1"2,3,4', " "], [None, "1", ""]
    )
    assert_same_rows(
        run("quarantine_malformed_csv_lines", feed_dfs),
        [
            (0, 3, "too_many_cells", "1,2,"),
            (0, 4, "bad_quoting", '1"2,3,4'),
            (1, 1, "no_header", "1"),
        ],
    )


def test_season_by_available_date_column(spark, run):
    feed_dfs = create_feed_dfs(
        spark,
        [
            "Booking Date,Departure Date & Time",
            "2025-04-01,2025-12-15T00:00",
            "2025-04-01,",
        ],
        ["Departure Date,Booking Date", "2025-04-01,2025-01-16"],
        ["Airline", "2025-04-01"],
    )
    assert_same_rows(
        run("season_by_available_date_column", feed_dfs),
        [
            (0, 1, DEPARTURE_COLUMN, "Winter_Holiday", True),
            (0, 2, DEPARTURE_COLUMN, "Unknown", False),
            (1, 1, "booking_date", "Regular", False),
            (2, 1, "none", "Unknown", False),
        ],
    )


def test_missing_value_profile(spark, run):
    staged_df = staged(
        spark,
        {"airline": None},
        {"airline": "", "source": " "},
        {"airline": "Unknown"},
        costing(NAN),
    )
    assert_same_rows(
        run("missing_value_profile", staged_fares=staged_df),
        [("airline", 4, 2, 50, 1), ("total_fare", 4, 1, 25, 0)]
        + [(name, 4, 0, 0, 0) for name in ("source", "destination", "base_fare")],
    )


def test_potential_duplicate_groups(spark, run):
    staged_df = staged(
        spark,
        AIR_B,
        {},
        {"run_date": TUESDAY},
        {DEPARTURE_COLUMN: IN_APRIL},
        costing(NAN),
        costing(None),
    )
    assert_same_rows(
        run("potential_duplicate_groups", staged_fares=staged_df),
        [
            (2, "Air A", "AAA", "BBB", 100, 120, 3, 2, 2),
            (5, "Air A", "AAA", "BBB", 100, None, 2, 1, 1),
        ],
    )


def test_quality_trend_by_run(spark, run):
    next_monday = MONDAY + timedelta(7)
    row_with_two_errors = {"airline": "", "source": None}
    staged_df = staged(
        spark,
        row_with_two_errors,
        *[{"run_date": TUESDAY}] * 3,
        costing(1, run_date=next_monday),
    )
    assert_same_rows(
        run("quality_trend_by_run", staged_fares=staged_df),
        [
            (MONDAY, 1, 2, 1, -100, False, None, -100),
            (TUESDAY, 3, 0, 0, 100, True, -100, 50),
            (next_monday, 1, 1, 1, 0, False, 100, 75),
        ],
    )


def test_quality_by_airline(spark, run):
    staged_df = staged(
        spark, {}, {}, costing(150), costing(-10), {"airline": None}, {"airline": ""}
    )
    assert_same_rows(
        run("quality_by_airline", staged_fares=staged_df),
        [("Air A", 4, 3, 2, 25, 2, 160), ("", 2, 2, 2, 0, 0, 0)],
    )


def test_fact_load_reconciliation(spark, run):
    rejected_rows = [
        costing(None, source=None),
        costing(None, base_fare=-1.0),
        costing(NAN),
        costing(-1),
    ]
    staged_df = staged(
        spark, *rejected_rows, costing(1, airline=""), {"tax_and_surcharge": None}
    )
    assert_same_rows(
        run("fact_load_reconciliation", staged_fares=staged_df),
        [(MONDAY, 6, 1, 1, 2, 2, 1)],
    )


def test_kpi_seasonal_variation(spark, run):
    non_peak_rows = [
        costing(50),
        costing(70),
        costing(180, {DEPARTURE_COLUMN: None}),
        costing(NAN),
    ]
    assert_same_rows(
        run(
            "kpi_seasonal_variation",
            staged_fares=staged(
                spark, costing(125, {DEPARTURE_COLUMN: IN_JULY}), *non_peak_rows
            ),
        ),
        [
            ("Eid_ul_Adha_Summer", True, 125, 1, 25),
            ("Regular", False, 60, 2, None),
            ("Unknown", False, 180, 1, None),
        ],
    )


def test_peak_premium_by_route(spark, run):
    excluded_rows = [costing(NAN, PEAK_SEASON_FIELDS), costing(1, is_peak_season=None)]
    facts_df = create_facts_df(
        spark,
        costing(100),
        costing(300),
        costing(500, PEAK_SEASON_FIELDS),
        costing(70, PEAK_SEASON_FIELDS, TO_CCC),
        *excluded_rows,
    )
    assert_same_rows(
        run("peak_premium_by_route", fare_facts=facts_df),
        [("AAA", "BBB", 1, 2, 500, 200, 2.5), ("AAA", "CCC", 1, 0, 70, None, None)],
    )


def test_top_routes_per_season(spark, run):
    single_booking_routes = [{"destination": code} for code in "kjihgfedcba"]
    facts_df = create_facts_df(
        spark,
        *single_booking_routes,
        *[costing(NAN, destination="z")] * 9,
        PEAK_SEASON_FIELDS,
        {"season": None},
    )
    expected_ties = [
        ("Regular", rank, "AAA", code, 1, 5, 120)
        for rank, code in enumerate("abcdefghi", 2)
    ]
    assert_same_rows(
        run("top_routes_per_season", fare_facts=facts_df),
        [
            ("Regular", 1, "AAA", "z", 9, 45, None),
            *expected_ties,
            ("Eid_ul_Fitr", 1, "AAA", "BBB", 1, 100, 120),
        ],
    )


def test_route_airline_comparison(spark, run):
    facts_df = create_facts_df(
        spark,
        costing(100),
        costing(300),
        costing(100, AIR_B),
        costing(500, airline="Air C"),
        costing(0),
    )
    assert_same_rows(
        run("route_airline_comparison", fare_facts=facts_df).drop(
            "source", "destination"
        ),
        [
            ("Air A", 2, 50, 200, 100, 0.8, 1),
            ("Air B", 1, 25, 100, 100, 0.4, 1),
            ("Air C", 1, 25, 500, 500, 2, 3),
        ],
    )


def test_monthly_route_trend(spark, run):
    may_rows = [costing(200), costing(10, TO_CCC), costing(NAN, TO_CCC)]
    facts_df = create_facts_df(
        spark,
        costing(100, {DEPARTURE_COLUMN: IN_APRIL}),
        *may_rows,
        costing(300, {DEPARTURE_COLUMN: IN_JULY}),
    )
    assert_same_rows(
        run("monthly_route_trend", fare_facts=facts_df).drop("source"),
        [
            ("BBB", date(2025, 4, 1), 1, 100, 1, None, None),
            ("BBB", date(2025, 5, 1), 1, 200, 2, 100, 1),
            ("CCC", date(2025, 5, 1), 2, 10, 1, None, None),
            ("BBB", date(2025, 7, 1), 1, 300, 1, None, None),
        ],
    )


def test_route_fare_outliers(spark, run):
    # Q1 and Q3 are the third and seventh of nine fares, so the IQR outlier bounds are 70 and 150.
    staged_df = staged(
        spark,
        *map(costing, (69, 70, 100, 105, 110, 115, 120, 150, 151)),
        costing(9_000, cabin="First"),
    )
    assert_same_rows(
        run("route_fare_outliers", staged_fares=staged_df).drop(
            "source", "destination"
        ),
        [(1, "Economy", 69, 100, 120, "low"), (9, "Economy", 151, 100, 120, "high")],
    )


def test_fare_by_weeks_ahead(spark, run):
    previous_sunday, sunday, next_monday = (
        {DEPARTURE_COLUMN: datetime(2025, 3, day, 23)} for day in (2, 9, 10)
    )
    facts_df = create_facts_df(
        spark,
        costing(300, previous_sunday),
        costing(200, sunday),
        costing(100, next_monday),
        costing(50, next_monday, TO_CCC),
    )
    assert_same_rows(
        run("fare_by_weeks_ahead", fare_facts=facts_df),
        [(False, -1, 1, 300, 1.5), (False, 0, 1, 200, 1), (False, 1, 2, 75, 0.75)],
    )


def test_approx_popular_routes(spark, run):
    facts_df = create_facts_df(
        spark,
        *[{}] * 397,
        *[TO_CCC] * 2,
        {"destination": "DDD"},
        *[{"source": None}] * 9,
    )
    assert_same_rows(
        run("approx_popular_routes", fare_facts=facts_df),
        [("AAA", "BBB", 397, 400), ("AAA", "CCC", 2, 400)],
    )


def test_airline_season_totals(spark, run):
    facts_df = create_facts_df(
        spark,
        costing(100),
        costing(-40, PEAK_SEASON_FIELDS, tax_and_surcharge=50.0),
        costing(NAN, AIR_B),
        {"season": None},
    )
    assert_same_rows(
        run("airline_season_totals", fare_facts=facts_df),
        [
            ("airline_season", "Air A", "Regular", 1, 100, 100, 20),
            ("airline_season", "Air A", "Eid_ul_Fitr", 1, -40, -40, 50),
            ("airline_season", "Air B", "Regular", 1, None, None, 20),
            ("airline", "Air A", None, 2, 60, 30, 35),
            ("airline", "Air B", None, 1, None, None, 20),
            ("season", None, "Regular", 2, 100, 100, 20),
            ("season", None, "Eid_ul_Fitr", 1, -40, -40, 50),
            ("total", None, None, 3, 60, 30, 30),
        ],
    )


def test_airline_kpi_history(spark, run):
    wednesday_rows = [
        costing(NAN, base_fare=300.0, run_date=WEDNESDAY),
        costing(None, AIR_B, run_date=WEDNESDAY),
    ]
    assert_same_rows(
        run(
            "airline_kpi_history",
            fare_facts=create_facts_df(
                spark, {}, {"airline": None, "run_date": TUESDAY}, *wednesday_rows
            ),
        ),
        [
            (MONDAY, "Air A", 1, 1, 100, 120),
            (TUESDAY, "Air A", 0, 1, 100, 120),
            (WEDNESDAY, "Air A", 1, 2, 200, 120),
            (WEDNESDAY, "Air B", 1, 1, 100, None),
        ],
    )


def test_baseline_fare_errors(spark, run):
    february = {"run_date": date(2025, 2, 28)}
    training_rows = [costing(100, february), costing(300, february, TO_CCC)]
    facts_df = create_facts_df(
        spark,
        *training_rows,
        costing(130),
        costing(250, PEAK_SEASON_FIELDS),
        costing(NAN, run_date=date(2025, 4, 1)),
    )
    assert_same_rows(
        run("baseline_fare_errors", fare_facts=facts_df),
        [("base_plus_tax", 2, 70), ("overall_mean", 2, 60), ("route_mean", 2, 40)],
    )


def test_unseen_quote_categories(spark, run):
    first_requested_at = datetime(2025, 3, 1)
    quotes_df = quotes(
        spark,
        AIR_B,
        AIR_B | {"requested_at": first_requested_at},
        {"source": "BBB"},
        {"airline": None},
    )
    assert_same_rows(
        run(
            "unseen_quote_categories",
            fare_facts=create_facts_df(spark, {}, costing(NAN, AIR_B)),
            fare_quotes=quotes_df,
        ),
        [
            ("airline", "Air B", 2, 50, first_requested_at),
            ("source", "BBB", 1, 25, QUOTE["requested_at"]),
        ],
    )


def test_reload_runs_with_late_lines(spark, run):
    late_row = {"received_at": datetime(2025, 3, 9)}
    invalid_row = {"base_fare": ""}
    thursday = date(2025, 3, 6)
    raw_df = feed(
        spark,
        invalid_row,
        *[late_row | {DEPARTURE_COLUMN: "2025-04-01"}] * 9,
        {"run_date": TUESDAY},
        late_row | invalid_row | {"run_date": TUESDAY},
        {"run_date": WEDNESDAY},
        late_row | {"run_date": thursday},
    )
    assert_same_rows(
        run("reload_runs_with_late_lines", raw_fares=raw_df),
        [
            (MONDAY, 9, 0, 90, "reloaded", 0, 9, 9, 1080),
            (TUESDAY, 1, 100, 50, "refused", 1, 1, 0, 120),
            (WEDNESDAY, 0, 100, 100, "untouched", 1, 1, 0, 120),
            (thursday, 1, None, 100, "reloaded", 0, 1, 0, 120),
        ],
    )
