"""Tests comparing the price index and connecting fares with brute-force reference implementations."""

import logging
import math
import random
import re
from itertools import product

import numpy
import pandas
import pytest
from pyspark.sql.functions import explode, lit, sequence

from fare_engine.errors import TooManyValuesError
from fare_engine.operators.connections import (
    find_cheapest_connections,
    build_route_legs,
)
from fare_engine.operators.price_index import airline_price_index
from fare_engine.queries import airlines, routes
from tests.comparing import assert_same_rows
from tests.rows import INFINITY, NAN, create_facts_df

INVALID_BOOKINGS = [
    {"total_fare": fare} for fare in (None, NAN, INFINITY, 0.0, -5.0)
] + [{"source": None}]


def booking(airline: str, route: str, fare: float) -> dict:
    return {
        "airline": airline,
        "source": route[0],
        "destination": route[1],
        "total_fare": float(fare),
    }


def filter_valid_fares(bookings_pdf: pandas.DataFrame) -> pandas.DataFrame:
    bookings_pdf = bookings_pdf.dropna(subset=["source", "destination"])
    return bookings_pdf[
        bookings_pdf.total_fare.between(0, math.inf, inclusive="neither")
    ]


def compute_reference_indexes(bookings_pdf: pandas.DataFrame) -> dict[str, float]:
    fares = (
        filter_valid_fares(bookings_pdf)
        .groupby(["source", "destination", "airline"])
        .total_fare
    )
    sums = fares.sum().unstack(fill_value=0)
    counts = fares.count().unstack(fill_value=0).to_numpy()
    route_sums = sums.to_numpy().sum(axis=1)
    airline_sums = sums.to_numpy().sum(axis=0)
    indexes = numpy.ones(len(sums.columns))
    previous_indexes = 0 * indexes
    while numpy.abs(previous_indexes / indexes - 1).max() > 1e-11:
        previous_indexes = indexes
        for _ in range(5_000):
            indexes = airline_sums / ((route_sums / (counts @ indexes)) @ counts)
    return dict(zip(sums.columns, indexes))


def compute_reference_connections(bookings_pdf: pandas.DataFrame) -> list[tuple]:
    mean_fares = (
        filter_valid_fares(bookings_pdf)
        .groupby(["source", "destination"])
        .total_fare.mean()
    )
    direct_fares = {
        route: fare
        for route, fare in mean_fares.items()
        if len(set(route) - {"", "Unknown"}) == 2
    }
    airports = {airport for route in direct_fares for airport in route}
    min_fares = dict(direct_fares)
    min_legs = dict.fromkeys(direct_fares, 1)
    for via, start, end in product(airports, repeat=3):
        for costs in (min_fares, min_legs):
            if start != end and (start, via) in costs and (via, end) in costs:
                costs[start, end] = min(
                    costs.get((start, end), math.inf),
                    costs[start, via] + costs[via, end],
                )
    return [
        (*route, min_fares[route], direct_fares.get(route), min_legs[route])
        for route in min_fares
    ]


def assert_indexes_match_reference(result_df, bookings_pdf: pandas.DataFrame):
    actual = {row.airline: row.price_index for row in result_df.collect()}
    assert actual == pytest.approx(compute_reference_indexes(bookings_pdf), rel=1e-7)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_price_indexes_match_reference_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bookings_pdf = pandas.read_parquet(f"{data_dir}/fare_facts.parquet")
    assert_indexes_match_reference(
        airlines.airline_price_index(spark, data_dir), bookings_pdf
    )


@pytest.mark.parametrize(
    ("copies", "most_passes"), [(30, 50), (300, 50), (3_000, 15), (30_000, 15)]
)
def test_price_indexes_converge_with_weakly_linked_and_isolated_markets(
    spark, caplog, copies, most_passes
):
    market_bookings = [
        booking("A", "ab", 100),
        booking("B", "ab", 150),
        booking("C", "cd", 900),
        booking("D", "cd", 800),
    ]
    replicated_df = create_facts_df(spark, *market_bookings).withColumn(
        "record_id", explode(sequence(lit(1), lit(copies)))
    )
    bookings_df = replicated_df.union(
        create_facts_df(
            spark, booking("A", "cd", 400), booking("E", "ef", 70), *INVALID_BOOKINGS
        )
    )
    with caplog.at_level(logging.INFO, "fare_engine"):
        assert_indexes_match_reference(
            airline_price_index(bookings_df), bookings_df.toArrow().to_pandas()
        )
    assert int(re.search(r"in (\d+) passes", caplog.text)[1]) <= most_passes


def test_price_index_enforces_max_airlines(spark):
    bookings_df = create_facts_df(
        spark, *map(booking, "AABB", ["ab", "cd"] * 2, [100, 1000, 300, 3000])
    )
    assert_same_rows(
        airline_price_index(bookings_df, max_airlines=2),
        [("A", 2, 550, 0.5), ("B", 2, 1650, 1.5)],
    )
    with pytest.raises(TooManyValuesError):
        airline_price_index(bookings_df, max_airlines=1)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_connections_match_reference_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = compute_reference_connections(
        pandas.read_parquet(f"{data_dir}/fare_facts.parquet")
    )
    assert_same_rows(routes.cheapest_connecting_fares(spark, data_dir), expected)


def test_connections_prefer_lower_total_fare_over_fewer_legs(spark):
    airports, rng = "abcdefghijkl", random.Random(3)
    cheap_legs = [
        booking("A", airports[i : i + 2], 1) for i in range(len(airports) - 1)
    ]
    expensive_legs = [
        booking("A", "".join(rng.sample(airports, 2)), 100) for _ in range(8)
    ]
    bookings_df = create_facts_df(
        spark,
        *cheap_legs,
        *expensive_legs,
        booking("A", "al", 500),
        booking("A", "xy", 9),
        *INVALID_BOOKINGS,
    )
    assert_same_rows(
        find_cheapest_connections(build_route_legs(bookings_df)),
        compute_reference_connections(bookings_df.toPandas()),
    )


def test_reports_are_empty_without_valid_bookings(spark):
    bookings_df = create_facts_df(spark, *INVALID_BOOKINGS)
    assert airline_price_index(bookings_df).count() == 0
    assert find_cheapest_connections(build_route_legs(bookings_df)).count() == 0
