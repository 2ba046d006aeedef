"""Row filters shared by several reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from fare_engine.functions.logic import all_of
from fare_engine.functions.numbers import is_finite, is_valid_price


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.where(all_of(map(isnotnull, columns)))


def filter_finite_total(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with non-null ``columns`` and a finite total_fare, including zero and negative fares."""
    return filter_not_null(df, *columns).where(is_finite("total_fare"))


def filter_positive_total(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with non-null ``columns`` and a finite, positive total_fare."""
    return filter_not_null(df, *columns).where(is_valid_price("total_fare"))
