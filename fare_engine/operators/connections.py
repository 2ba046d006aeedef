"""Find the cheapest path between any two airports, treating each route as a leg weighted by its mean fare."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, equal_null, least, lit

from fare_engine.columns import ROUTE_COLUMNS, UNKNOWN
from fare_engine.functions.logic import all_of
from fare_engine.operators.selection import filter_positive_total
from fare_engine.scaling.lookup import Lookup
from fare_engine.scaling.materialize import checkpoint_and_measure


def build_route_legs(facts: DataFrame) -> DataFrame:
    """Return each route between two distinct, known airports with its mean fare as leg_fare."""
    has_known_airports = all_of(
        ~col(airport).isin("", UNKNOWN) for airport in ROUTE_COLUMNS
    )
    return (
        filter_positive_total(facts, *ROUTE_COLUMNS)
        .where(has_known_airports & (col("source") != col("destination")))
        .groupBy(*ROUTE_COLUMNS)
        .agg(avg("total_fare").alias("leg_fare"))
    )


def find_cheapest_connections(legs: DataFrame) -> DataFrame:
    """Return cheapest_fare, direct_fare and fewest_legs per connected airport pair, over paths of any length.

    Runs Bellman-Ford from all airports at once until no fare improves. Each iteration adds one leg to the paths
    found or improved by the previous one and keeps one row per pair, so full paths are never enumerated.
    """
    leg_lookup = Lookup(
        legs.withColumnsRenamed({"source": "via", "destination": "next_stop"}), ["via"]
    )
    best_paths = leg_lookup.rows.select(
        col("via").alias("source"),
        col("next_stop").alias("destination"),
        col("leg_fare").alias("cheapest_fare"),
        col("leg_fare").alias("direct_fare"),
        lit(1).alias("fewest_legs"),
        lit(True).alias("improved"),
    )
    while True:
        best_paths, metrics = checkpoint_and_measure(
            _extend_by_one_leg(best_paths, leg_lookup), improved=count_if("improved")
        )
        if not metrics["improved"]:
            return best_paths.drop("improved")


def _extend_by_one_leg(best_paths: DataFrame, leg_lookup: Lookup) -> DataFrame:
    extended_paths = (
        leg_lookup.attach_to(
            best_paths.where("improved").withColumnRenamed("destination", "via")
        )
        .where(col("source") != col("next_stop"))
        .select(
            "source",
            col("next_stop").alias("destination"),
            (col("cheapest_fare") + col("leg_fare")).alias("offered_fare"),
            (col("fewest_legs") + 1).alias("fewest_legs"),
        )
    )
    cheapest_fare = least(F.min("cheapest_fare"), F.min("offered_fare"))
    return (
        best_paths.unionByName(extended_paths, allowMissingColumns=True)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            cheapest_fare.alias("cheapest_fare"),
            F.min("direct_fare").alias("direct_fare"),
            F.min("fewest_legs").alias("fewest_legs"),
            (~equal_null(cheapest_fare, F.min("cheapest_fare"))).alias("improved"),
        )
    )
