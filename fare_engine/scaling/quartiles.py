"""Exact quartiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module uses a histogram
to locate the value range containing each target rank, then refines only those ranges. Every step is a count
with partial aggregation before the shuffle, and no task sorts more than a fixed number of rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    var_pop,
)

from fare_engine.functions.numbers import log_scale_bucket
from fare_engine.scaling.lookup import Lookup

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Ranges with up to this many values are sorted directly; larger ones are first split into this many subranges.
MAX_SORTED_VALUES = 100_000
_BAND_RESOLUTION = 16
_SUMMARY = ("value_count", "mean_value", "std_value", "min_value", "max_value")
# A range holds _size values from _low to _high; _offset is the zero-based position of the target _rank within it.
_RANK_RANGE_COLUMNS = ("_band", "_rank", "_offset", "_size", "_low", "_high")


def describe(
    df: DataFrame, keys: Sequence[str], column: str, max_sorted: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Compute value_count, mean_value, std_value (sample), min_value, p25, p50, p75 and max_value per group.

    Quartiles are linearly interpolated between adjacent values. Keys and values must not be null or NaN.
    """
    values_df = df.select(
        *keys,
        col(column).alias("_value"),
        log_scale_bucket(column, _BAND_RESOLUTION).alias("_band"),
    )
    needs_split = f"_size > {max_sorted} AND _low < _high"
    subrange_key = expr(
        f"IF({needs_split}, floor((_value - _low) / (_high - _low) * {max_sorted}), _value)"
    )

    def build_range_lookup(ranges_df: DataFrame) -> Lookup:
        return Lookup(ranges_df, [*keys, "_band"], too_full=count_if(expr(needs_split)))

    buckets = ranges = build_range_lookup(_find_quartile_bands(values_df, keys))
    while ranges.measures["too_full"]:
        ranges = build_range_lookup(
            _narrow_rank_ranges(ranges.attach_to(values_df), keys, subrange_key)
        )
    ranked_df = _narrow_rank_ranges(
        ranges.attach_to(values_df), keys, subrange_key
    ).select(*keys, "_rank", "_low")
    summary_df = buckets.rows.select(*keys, "_rank", *_SUMMARY)
    return (
        summary_df.join(ranked_df, [*keys, "_rank"])
        .groupBy(*keys, *_SUMMARY)
        .agg(
            *(
                _interpolate(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            )
        )
        .select(
            *keys,
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def approximate_quartiles(column: str, rank_error: float) -> dict[str, Column]:
    """Return quartile aggregates from one bounded-size sketch, with a relative rank error of at most ``rank_error``."""
    # Merging sketches from many tasks can exhaust the error budget, so request twice the accuracy.
    sketch = percentile_approx(
        column, list(QUARTILES.values()), math.ceil(2 / rank_error)
    )
    return {name: sketch[index] for index, name in enumerate(QUARTILES)}


def _find_quartile_bands(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and rank adjacent to a quartile, with the group's statistics and the rank's bucket."""
    buckets_df = values_df.groupBy(*keys, "_band").agg(
        *_range_aggregates(),
        avg("_value").alias("_mean"),
        var_pop("_value").alias("_variance"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = ", ".join(
        f"{round_fn}({_quantile_position(quantile)})"
        for quantile in QUARTILES.values()
        for round_fn in ("floor", "ceil")
    )
    candidates_df = (
        buckets_df.withColumns(
            {
                "_through": F.sum("_size").over(cumulative_window),
                "value_count": F.sum("_size").over(group_window),
                "mean_value": expr("sum(_size * _mean)").over(group_window)
                / F.sum("_size").over(group_window),
                "min_value": F.min("_low").over(group_window),
                "max_value": F.max("_high").over(group_window),
            }
        )
        .withColumn(
            "_squares",
            expr("sum(_size * (_variance + pow(_mean - mean_value, 2)))").over(
                group_window
            ),
        )
        # When all values are equal, rounding error in the mean must not produce a nonzero standard deviation.
        .withColumn(
            "std_value",
            expr(
                "sqrt(try_divide(IF(min_value = max_value, 0, _squares), value_count - 1))"
            ),
        )
        .withColumn("_rank", expr(f"explode(array_distinct(array({ranks})))"))
        .withColumn("_offset", col("_rank"))
    )
    return _filter_ranges_containing_rank(candidates_df).select(
        *keys, *_RANK_RANGE_COLUMNS, *_SUMMARY
    )


def _narrow_rank_ranges(
    candidates_df: DataFrame, keys: Sequence[str], subrange_key: Column
) -> DataFrame:
    """Split each range into subranges and keep the one containing the target rank."""
    subranges_df = (
        candidates_df.where("_value BETWEEN _low AND _high")
        .groupBy(*keys, "_band", "_rank", "_offset", subrange_key.alias("_part"))
        .agg(*_range_aggregates())
        .withColumn(
            "_through",
            F.sum("_size").over(Window.partitionBy(*keys, "_rank").orderBy("_part")),
        )
    )
    return _filter_ranges_containing_rank(subranges_df).select(
        *keys, *_RANK_RANGE_COLUMNS
    )


def _range_aggregates() -> list[Column]:
    return [
        count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _filter_ranges_containing_rank(ranges_df: DataFrame) -> DataFrame:
    """Rebase ``_offset`` to each range and keep the ranges containing it; ``_through`` is the inclusive running count."""
    return ranges_df.withColumn("_offset", expr("_offset - (_through - _size)")).where(
        "_offset >= 0 AND _offset < _size"
    )


def _quantile_position(quantile: float) -> str:
    return f"((value_count - 1) * double({quantile}))"


def _interpolate(quantile: float) -> Column:
    position = _quantile_position(quantile)
    lower, upper = (
        f"max(IF(_rank = {round_fn}({position}), _low, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(
        f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({position} % 1))"
    )
