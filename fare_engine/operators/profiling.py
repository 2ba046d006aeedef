"""Profile a staging table: sample rows, missing values, fare statistics and most frequent values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, desc, lit

from fare_engine.columns import FARE_COLUMNS, KEY_COLUMNS, UNKNOWN
from fare_engine.functions.logic import alias_columns, explode_records
from fare_engine.functions.numbers import nan_to_null, percent
from fare_engine.operators.cleaning import replace_nans_with_null
from fare_engine.operators.selection import filter_not_null
from fare_engine.scaling.quartiles import approximate_quartiles, describe
from fare_engine.scaling.ranking import rank_top_n
from fare_engine.session import create_small_df


def preview(
    df: DataFrame, limit: int = 5, order_by: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return the first ``limit`` rows, sorted by ``order_by`` so that the result is deterministic."""
    return replace_nans_with_null(df.orderBy(*order_by).limit(limit))


def most_frequent_values(
    df: DataFrame, keys: Sequence[str], rank_column: str, limit: int = 10
) -> DataFrame:
    """Return the most frequent non-null values of ``keys`` with their record_count, breaking ties by key."""
    counts = (
        filter_not_null(df, *keys).groupBy(*keys).agg(count("*").alias("record_count"))
    )
    return rank_top_n(counts, [desc("record_count"), *keys], limit, rank_column)


def count_missing_values(
    df: DataFrame,
    text_columns: Sequence[str] = KEY_COLUMNS,
    amount_columns: Sequence[str] = ("base_fare", "total_fare"),
) -> DataFrame:
    """Count each column's missing values (null, '' or NaN) and, separately, its 'Unknown' placeholders."""
    conditions = {
        name: (coalesce(name, lit("")) == "", col(name) == UNKNOWN)
        for name in text_columns
    }
    conditions |= {
        name: (nan_to_null(name).isNull(), lit(False)) for name in amount_columns
    }
    column_stats = [
        {
            "column_name": lit(name),
            "total_rows": count("*"),
            "missing_rows": count_if(is_missing),
            "missing_pct": percent(count_if(is_missing), count("*")),
            "unknown_rows": count_if(is_unknown),
        }
        for name, (is_missing, is_unknown) in conditions.items()
    ]
    return df.agg(explode_records(column_stats))


def fare_statistics(df: DataFrame, columns: Sequence[str] = FARE_COLUMNS) -> DataFrame:
    """Return each column's count, mean, sample stddev, min, max and exact quartiles, ignoring null and NaN."""
    values = df.unpivot([], list(columns), "column_name", "value").where(
        nan_to_null("value").isNotNull()
    )
    column_stats = describe(
        values.withColumn("value", col("value").cast("double")),
        ["column_name"],
        "value",
    )
    column_names = create_small_df(
        df.sparkSession,
        [{"column_name": name} for name in columns],
        "column_name string",
    )
    return column_names.join(column_stats, "column_name", "left").fillna(
        {"value_count": 0}
    )


def approximate_fare_statistics(
    df: DataFrame, columns: Sequence[str] = FARE_COLUMNS, relative_error: float = 0.001
) -> DataFrame:
    """Approximate ``fare_statistics`` in one pass. Quartile rank error is at most ``relative_error`` times the count."""
    column_stats = [
        {
            "column_name": lit(name),
            "value_count": count(name),
            "mean_value": avg(name),
            "min_value": F.min(name),
            **approximate_quartiles(name, relative_error),
            "max_value": F.max(name),
        }
        for name in columns
    ]
    return df.select(*alias_columns({name: nan_to_null(name) for name in columns})).agg(
        explode_records(column_stats)
    )
