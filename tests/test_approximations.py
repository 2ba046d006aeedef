"""Check that sketches stay within their error bounds on datasets large enough to force approximation."""

import numpy
import pandas
import pytest
from pyspark.sql.functions import col, date_add, exp, least, lit, randn, when
from fare_engine.operators.duplicates import estimate_duplicates_over_time
from fare_engine.queries import routes, staging
from tests.comparing import assert_same_rows
from tests.rows import MONDAY, NAN, create_facts_df


@pytest.fixture(scope="module")
def many_fares(spark, tmp_path_factory) -> str:
    """Create a data directory with 120,000 bookings. A third share one fare, and some have a null or NaN fare."""
    row_id = col("id")
    fare = (
        when(row_id % 3 == 0, 500.0)
        .when(row_id % 100 == 1, NAN)
        .when(row_id % 100 > 2, exp(randn(1) + 6))
    )
    bookings_df = spark.range(0, 120_000, numPartitions=8).select(
        date_add(lit(MONDAY), (row_id % 5).cast("int")).alias("run_date"),
        *(lit("A").alias(name) for name in ("airline", "source", "season")),
        least(row_id % 7, lit(2)).cast("string").alias("destination"),
        *(
            fare.alias(name)
            for name in ("base_fare", "tax_and_surcharge", "total_fare")
        ),
    )
    data_dir = tmp_path_factory.mktemp("many_fares")
    for table_name in ("staged_fares", "fare_facts"):
        bookings_df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


@pytest.fixture(params=["many_fares", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quartiles_within(rank_error: float, row, values: pandas.Series):
    sorted_values = numpy.sort(values.dropna())
    assert sorted_values[0] <= row.p25 <= row.p50 <= row.p75 <= sorted_values[-1]
    for probability, quartile in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        assert (
            sorted_values.searchsorted(quartile, "left")
            <= (probability + rank_error) * len(sorted_values) + 1
        )
        assert (
            sorted_values.searchsorted(quartile, "right")
            >= (probability - rank_error) * len(sorted_values) - 1
        )


def test_fare_summary_is_within_rank_error_bound(spark, folder):
    records = pandas.read_parquet(f"{folder}/staged_fares.parquet")
    summary = staging.approx_fare_summary(spark, folder).collect()
    assert len(summary) == 3
    for row in summary:
        values = records[row.column_name]
        exact_stats = [values.count(), values.mean(), values.min(), values.max()]
        assert [
            row.value_count,
            row.mean_value,
            row.min_value,
            row.max_value,
        ] == pytest.approx(exact_stats)
        assert_quartiles_within(0.001, row, values)


def test_route_fare_quartiles_are_within_rank_error_bound(spark, folder):
    bookings = pandas.read_parquet(f"{folder}/fare_facts.parquet").dropna(
        subset="total_fare"
    )
    groups = bookings.groupby(["source", "destination", "season"]).total_fare
    quartile_rows = routes.approx_route_fare_quartiles(spark, folder).collect()
    assert {
        row[:3]: row.fare_count for row in quartile_rows
    } == groups.count().to_dict()
    for row in quartile_rows:
        assert_quartiles_within(0.01, row, groups.get_group(row[:3]))


def test_duplicate_estimate_respects_null_position_and_normalizes_nan_and_negative_zero(
    spark,
):
    duplicate_rows = [
        {"base_fare": None},
        {"base_fare": NAN},
        {"total_fare": 0.0},
        {"total_fare": -0.0},
    ]
    distinct_rows = [
        {"source": "X", "destination": None},
        {"source": None, "destination": "X"},
    ]
    assert_same_rows(
        estimate_duplicates_over_time(
            create_facts_df(spark, *duplicate_rows, *distinct_rows)
        ),
        [(MONDAY, 6, 4, 2)],
    )
