"""Compute a price index for each airline, adjusted for its route mix.

A fare is modelled as its route's price level times its airline's index. Starting from indexes of 1, levels and
indexes are fitted alternately until they converge (iterative proportional fitting). The bookings are scanned
once; each iteration then runs in Spark on one row per route and airline.
"""

import logging
import math
from functools import partial

import numpy
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get

from fare_engine.columns import KEY_COLUMNS, ROUTE_COLUMNS
from fare_engine.functions.numbers import number_array
from fare_engine.operators.index_fit import PriceIndexSolver, PassResult
from fare_engine.operators.selection import filter_positive_total
from fare_engine.scaling.lookup import Lookup
from fare_engine.scaling.materialize import (
    cached,
    checkpoint_and_measure,
    collect_bounded,
)
from fare_engine.scaling.ranking import with_global_row_number

log = logging.getLogger(__name__)

MAX_AIRLINES = 1_000_000
# Spark doesn't coalesce small cached partitions, so they would add task overhead to every iteration.
_CELLS_PER_TASK = 50_000


def airline_price_index(
    facts: DataFrame, max_airlines: int = MAX_AIRLINES
) -> DataFrame:
    """Return each airline's booking_count, avg_fare and price_index (1.1 means 10% higher fares on the same routes).

    The indexes are sent to the tasks as a single array, like the coefficients of a linear model. Raises
    ``TooManyValuesError`` if there are more than ``max_airlines`` distinct names, which indicates corrupt data.
    """
    cells, metrics = checkpoint_and_measure(
        filter_positive_total(facts, *KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(count("*").alias("bookings"), F.sum("total_fare").alias("fare_sum")),
        count=count("*"),
    )
    airline_totals = cells.groupBy("airline").agg(
        F.sum("bookings").alias("booking_count"), F.sum("fare_sum").alias("fares")
    )
    airline_lookup = Lookup(
        with_global_row_number(airline_totals, ["airline"], "airline_no"), ["airline"]
    )
    fare_sums = sorted(
        collect_bounded(
            airline_lookup.rows.select("airline_no", "fares"), max_airlines, "airlines"
        )
    )
    encoded_cells = airline_lookup.attach_to(cells).select(
        *ROUTE_COLUMNS, "airline_no", "bookings", "fare_sum"
    )
    num_partitions = max(1, math.ceil(metrics["count"] / _CELLS_PER_TASK))
    with cached(
        encoded_cells.repartition(num_partitions, *ROUTE_COLUMNS).sortWithinPartitions(
            *ROUTE_COLUMNS
        )
    ) as cells_by_route:
        solver = PriceIndexSolver(
            partial(_one_pass, cells_by_route),
            numpy.array([airline.fares for airline in fare_sums]),
        )
        indexes = solver.limit() if fare_sums else numpy.zeros(0)
    log.info("fitted the price indexes in %d passes", solver.passes)
    avg_fare = (col("fares") / col("booking_count")).alias("avg_fare")
    price_index = _lookup_by_airline(indexes, "double").alias("price_index")
    return airline_lookup.rows.select("airline", "booking_count", avg_fare, price_index)


def _one_pass(
    cells: DataFrame, log_indexes: numpy.ndarray, markets: numpy.ndarray
) -> PassResult:
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    route_level = F.sum("fare_sum").over(route_window) / expr(
        "sum(bookings * price_index)"
    ).over(route_window)
    indexes = _lookup_by_airline(numpy.exp(log_indexes), "double")
    airline_updates = (
        cells.withColumns(
            {"price_index": indexes, "market": _lookup_by_airline(markets, "int")}
        )
        .withColumns(
            {
                "fitted": route_level * col("price_index"),
                "market": F.min("market").over(route_window),
            }
        )
        .groupBy("airline_no")
        .agg(
            expr("ln(sum(fare_sum) / sum(bookings * fitted)) AS change"),
            expr("-sum(fare_sum * ln(fitted)) / sum(fare_sum) AS loss"),
            F.min("market"),
        )
    )
    _, *columns = zip(*sorted(airline_updates.collect()))
    return PassResult(log_indexes, *map(numpy.array, columns))


def _lookup_by_airline(values: numpy.ndarray, element_type: str) -> Column:
    return get(
        number_array([0, *values.tolist()], element_type), col("airline_no").cast("int")
    )
