"""Route-level reports. Each aggregates bookings to one row per group before computing ranks and shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    row_number,
    to_date,
    try_divide,
    when,
)

from fare_engine.columns import DEPARTURE_COLUMN, KEY_COLUMNS, ROUTE_COLUMNS
from fare_engine.functions.calendar import truncate_to_month
from fare_engine.functions.logic import alias_columns
from fare_engine.functions.numbers import mean, nan_to_null, percent
from fare_engine.operators.kpis import popularity_order, peak_split_aggregates
from fare_engine.operators.selection import (
    filter_positive_total,
    filter_finite_total,
    filter_not_null,
)
from fare_engine.scaling.lookup import Lookup
from fare_engine.scaling.materialize import checkpoint
from fare_engine.scaling.quartiles import QUARTILES, approximate_quartiles, describe
from fare_engine.scaling.ranking import with_group_row_number

# Margin a fare must exceed beyond a Tukey fence, so that rounding error in the fence causes no false positives.
_FENCE_TOLERANCE = 0.001


def peak_premium(facts: DataFrame) -> DataFrame:
    """Return each route's peak and non-peak fares, split by the stored flag, and the peak_ratio of their means."""
    return (
        filter_not_null(facts, *ROUTE_COLUMNS, "is_peak_season")
        .where(nan_to_null("total_fare").isNotNull())
        .groupBy(*ROUTE_COLUMNS)
        .agg(*peak_split_aggregates(col("is_peak_season")))
        .withColumn("peak_ratio", try_divide("avg_peak_fare", "avg_non_peak_fare"))
    )


def top_per_season(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most booked routes for each stored season, with their share of the season's total bookings."""
    route_stats = checkpoint(
        _bookings_and_fare(filter_not_null(facts, "season", *ROUTE_COLUMNS), "season")
    )
    season_bookings = route_stats.groupBy("season").agg(
        F.sum("booking_count").alias("season_bookings")
    )
    # Spark applies the row_number limit in each task before the shuffle, so no task receives a whole season.
    rank = row_number().over(Window.partitionBy("season").orderBy(*popularity_order()))
    share = percent("booking_count", "season_bookings")
    return (
        route_stats.withColumn("route_rank", rank)
        .where(col("route_rank") <= limit)
        .join(season_bookings, "season")
        .select(
            "season",
            "route_rank",
            *ROUTE_COLUMNS,
            "booking_count",
            share.alias("share_pct"),
            "avg_fare",
        )
    )


def compare_airlines(facts: DataFrame) -> DataFrame:
    """Compare airlines on each route by booking share, mean and lowest fare, ratio to the route mean and price rank."""
    airline_stats = (
        filter_positive_total(facts, *KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(
            count("*").alias("booking_count"),
            F.sum("total_fare").alias("fare_sum"),
            F.min("total_fare").alias("lowest_fare"),
        )
    )
    rank_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy("lowest_fare")
    route_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    route_bookings = F.sum("booking_count").over(route_window)
    avg_fare = col("fare_sum") / col("booking_count")
    return airline_stats.select(
        *ROUTE_COLUMNS,
        "airline",
        "booking_count",
        percent("booking_count", route_bookings).alias("share_pct"),
        avg_fare.alias("avg_fare"),
        "lowest_fare",
        (avg_fare / (F.sum("fare_sum").over(route_window) / route_bookings)).alias(
            "fare_ratio"
        ),
        F.rank().over(rank_window).alias("price_rank"),
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Return bookings, fare and rank per route and departure_month, with the prior calendar month's fare and rank."""
    facts_with_month = filter_not_null(
        facts, *ROUTE_COLUMNS, DEPARTURE_COLUMN
    ).withColumn("departure_month", truncate_to_month(DEPARTURE_COLUMN))
    monthly_stats = _bookings_and_fare(facts_with_month, "departure_month")
    ranked_routes = with_group_row_number(
        monthly_stats, ["departure_month"], popularity_order(), "route_rank"
    )
    month_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy("departure_month")
    is_consecutive_month = add_months(
        lag("departure_month").over(month_window), 1
    ) == col("departure_month")
    return ranked_routes.withColumn(
        "route_rank", col("route_rank").cast("int")
    ).withColumns(
        {
            "previous_avg_fare": when(
                is_consecutive_month, lag("avg_fare").over(month_window)
            ),
            "previous_rank": when(
                is_consecutive_month, lag("route_rank").over(month_window)
            ),
        }
    )


def fare_distribution(facts: DataFrame) -> DataFrame:
    """Return the count, min, max, exact quartiles and sample stddev of each route's finite total fares."""
    return describe(
        filter_finite_total(facts, *ROUTE_COLUMNS), ROUTE_COLUMNS, "total_fare"
    ).select(
        *ROUTE_COLUMNS,
        col("value_count").alias("fare_count"),
        col("min_value").alias("min_fare"),
        *QUARTILES,
        col("max_value").alias("max_fare"),
        col("std_value").alias("std_fare"),
    )


def approximate_fare_bands(facts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate the fare quartiles per route and season in one pass.

    Quartile rank error is at most ``relative_error`` times fare_count.
    """
    return (
        filter_finite_total(facts, *ROUTE_COLUMNS, "season")
        .groupBy(*ROUTE_COLUMNS, "season")
        .agg(
            count("*").alias("fare_count"),
            *alias_columns(approximate_quartiles("total_fare", relative_error)),
        )
    )


def find_fare_outliers(staged: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find fares more than ``iqr_multiplier`` IQRs outside the quartiles of their route and cabin (Tukey's fences)."""
    keys = (*ROUTE_COLUMNS, "cabin")
    fare = col("total_fare")
    records = (
        filter_finite_total(staged, *keys)
        .where(fare >= 0)
        .select("record_id", *keys, fare)
    )
    quartile_lookup = Lookup(
        describe(records, keys, "total_fare").select(*keys, "p25", "p75"), keys
    )
    fence_offset = iqr_multiplier * (col("p75") - col("p25"))
    is_low = (col("p25") - fence_offset) - fare > _FENCE_TOLERANCE
    is_high = fare - (col("p75") + fence_offset) > _FENCE_TOLERANCE
    return (
        quartile_lookup.attach_to(records)
        .where(is_low | is_high)
        .select(
            *records.columns,
            "p25",
            "p75",
            when(is_low, "low").otherwise("high").alias("side"),
        )
    )


def fares_by_weeks_ahead(facts: DataFrame) -> DataFrame:
    """Return bookings, mean fare and fare_index by peak flag and lead time (whole weeks from run date to departure).

    The index normalises each fare by its route's mean, so earlier booking of long routes isn't mistaken for a
    price change. Normalisation is applied to sums per route and week, which avoids a join and a second scan.
    """
    weeks_ahead = floor(datediff(to_date(DEPARTURE_COLUMN), "run_date") / 7).cast("int")
    lead_time_totals = (
        filter_positive_total(facts, *ROUTE_COLUMNS, DEPARTURE_COLUMN, "is_peak_season")
        .groupBy(*ROUTE_COLUMNS, "is_peak_season", weeks_ahead.alias("weeks_ahead"))
        .agg(count("*").alias("bookings"), F.sum("total_fare").alias("fare_sum"))
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    route_mean = F.sum("fare_sum").over(route_window) / F.sum("bookings").over(
        route_window
    )
    return (
        lead_time_totals.withColumn("index_sum", col("fare_sum") / route_mean)
        .groupBy("is_peak_season", "weeks_ahead")
        .agg(
            F.sum("bookings").alias("booking_count"),
            (F.sum("fare_sum") / F.sum("bookings")).alias("avg_fare"),
            (F.sum("index_sum") / F.sum("bookings")).alias("fare_index"),
        )
    )


def daily_route_totals(facts: DataFrame) -> DataFrame:
    """Return booking_count, fare_sum and fare_count per run_date and route. Supports streaming."""
    fare = nan_to_null("total_fare")
    return (
        filter_not_null(facts, *ROUTE_COLUMNS)
        .groupBy("run_date", *ROUTE_COLUMNS)
        .agg(
            count("*").alias("booking_count"),
            F.sum(fare).alias("fare_sum"),
            count(fare).alias("fare_count"),
        )
    )


def aggregate_sliding_weeks(daily_totals: DataFrame) -> DataFrame:
    """Roll up ``daily_route_totals`` into bookings and mean fare per route over 7-day windows that slide daily."""
    return (
        daily_totals.withColumn(
            "week_start",
            explode(array(*(date_sub("run_date", days) for days in range(7)))),
        )
        .groupBy("week_start", *ROUTE_COLUMNS)
        .agg(
            F.sum("booking_count").alias("booking_count"),
            try_divide(F.sum("fare_sum"), F.sum("fare_count")).alias("avg_fare"),
        )
    )


def find_frequent_routes(facts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return routes with at least ``min_share`` of all bookings, with their booking_estimate and total_bookings.

    The estimates are exact, since shuffling per-route counts costs no more than shuffling a frequency sketch.
    """
    route_counts = checkpoint(
        filter_not_null(facts, *ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("booking_estimate"))
    )
    counts_with_total = route_counts.withColumn(
        "total_bookings", route_counts.agg(F.sum("booking_estimate")).scalar()
    )
    return counts_with_total.where(
        col("booking_estimate") / col("total_bookings") >= min_share
    )


def _bookings_and_fare(facts: DataFrame, period_column: str) -> DataFrame:
    return facts.groupBy(*ROUTE_COLUMNS, period_column).agg(
        count("*").alias("booking_count"), mean("total_fare").alias("avg_fare")
    )
