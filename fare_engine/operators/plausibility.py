"""Cross-record plausibility checks for anomalies that row-level validation can't detect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collate, count, when

from fare_engine.columns import KEY_COLUMNS, ROUTE_COLUMNS, TIME_COLUMNS
from fare_engine.functions.cells import strip
from fare_engine.operators.duplicates import deduplicate_by_keys
from fare_engine.operators.selection import filter_not_null
from fare_engine.scaling.lookup import Lookup
from fare_engine.scaling.materialize import checkpoint
from fare_engine.scaling.quartiles import describe


def find_spelling_variants(
    df: DataFrame, columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Find case, padding and Unicode variants of a name, each paired with its most frequent form as usual_spelling.

    The KPIs and the model match strings exactly, so each variant causes the intended name to be undercounted.
    """
    spelling_counts = checkpoint(
        filter_not_null(
            df.unpivot([], list(columns), "column_name", "spelling"), "spelling"
        )
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
    ).withColumn("name", collate(strip(col("spelling")), "UNICODE_CI"))
    join_keys = ["column_name", "name"]
    canonical_spellings = deduplicate_by_keys(
        spelling_counts, join_keys, [-col("row_count"), "spelling"]
    ).withColumnsRenamed({"spelling": "usual_spelling", "row_count": "usual_row_count"})
    return (
        spelling_counts.join(canonical_spellings, join_keys)
        .where(col("spelling") != col("usual_spelling"))
        .drop("name")
    )


def find_implausible_durations(staged: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find records whose duration is non-positive, or over ``factor`` times longer or shorter than the route median.

    usual_minutes is the exact median of the route's positive durations.
    """
    minutes = col("minutes")
    median_minutes = col("usual_minutes")
    departure, arrival = map(col, TIME_COLUMNS)
    # timestamp_diff would apply the session time zone's DST rules to these timezone-naive timestamps.
    seconds = (arrival - departure).cast("bigint")
    durations = filter_not_null(staged, *ROUTE_COLUMNS, *TIME_COLUMNS).select(
        "record_id", *ROUTE_COLUMNS, (seconds / 60).alias("minutes")
    )
    medians = describe(durations.where(minutes > 0), ROUTE_COLUMNS, "minutes").select(
        *ROUTE_COLUMNS, col("p50").alias("usual_minutes")
    )
    problem = (
        when(minutes <= 0, "not_after_departure")
        .when(minutes < median_minutes / factor, "too_short")
        .when(minutes > median_minutes * factor, "too_long")
    )
    flagged_durations = (
        Lookup(medians, ROUTE_COLUMNS)
        .attach_to(durations, "left")
        .select(*durations.columns, median_minutes, problem.alias("problem"))
    )
    return filter_not_null(flagged_durations, "problem")
