"""Arithmetic that treats NaN as a missing value and never raises under ANSI mode."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    isnan,
    lit,
    log1p,
    nanvl,
    signum,
    split,
    try_divide,
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark otherwise treats NaN as greater than every number."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null input."""
    return F.abs(value) < math.inf


def is_non_negative(name: str) -> Column:
    """Check that the column is ``>= 0`` and not NaN, in a form that allows predicate pushdown."""
    return (col(name) >= 0) & ~isnan(name)


def is_valid_price(name: str) -> Column:
    """Check that the amount is positive and finite."""
    return (col(name) > 0) & is_finite(name)


def mean(value: Column | str) -> Column:
    """Return an aggregate expression for the mean, ignoring null and NaN."""
    return avg(nan_to_null(value))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percentage change from ``baseline`` to ``value``, or null if the baseline is 0."""
    return percent(value - baseline, baseline)


def log_scale_bucket(value: Column | str, resolution: int) -> Column:
    """Return the value's log-scale bucket index. Each bucket has a relative width of about ``1 / resolution``.

    The mapping is monotonically non-decreasing, and all doubles fit in fewer than ``1500 * resolution`` buckets.
    """
    return floor(signum(value) * log1p(F.abs(value)) * resolution)


def number_array(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array from a single string, avoiding the per-element JVM calls of ``F.lit``."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
