"""Tests for the built-in model queries, run with their default settings on the sample tables."""

import math

import numpy
import pandas
import pytest

from fare_engine.columns import FARE_COLUMNS, KEY_COLUMNS
from fare_engine.queries import fare_model


def usable_rows(data_dir: str, fare_columns=FARE_COLUMNS) -> pandas.DataFrame:
    pdf = pandas.read_parquet(f"{data_dir}/fare_facts.parquet").dropna(
        subset=[*KEY_COLUMNS, "is_peak_season"]
    )
    return pdf[numpy.isfinite(pdf[list(fare_columns)]).all(axis=1)]


def collect_as_pandas(df, expected_schema: str) -> pandas.DataFrame:
    assert ", ".join(map(" ".join, df.dtypes)) == expected_schema
    return df.toPandas()


def test_model_without_fare_inputs_beats_mean_baseline(spark, medium_tables):
    schema = "usable_rows bigint, train_rows bigint, test_rows bigint, mae double, baseline_mae double"
    (report,) = collect_as_pandas(
        fare_model.fare_model_without_fare_inputs(spark, medium_tables), schema
    ).itertuples()
    assert (
        report.usable_rows
        == report.train_rows + report.test_rows
        == len(usable_rows(medium_tables, ["total_fare"]))
    )
    assert abs(report.test_rows - report.usable_rows / 5) <= 2 * math.sqrt(
        report.usable_rows
    )
    assert report.mae < report.baseline_mae


def test_predictions_cover_usable_rows_and_stay_within_training_label_range(
    spark, small_tables
):
    schema = (
        "record_id bigint, airline string, source string, destination string, is_peak_season boolean, "
        "base_fare double, tax_and_surcharge double, total_fare double, "
        "is_test boolean, predicted_fare double, abs_error double"
    )
    pdf = collect_as_pandas(
        fare_model.holdout_fare_predictions(spark, small_tables), schema
    )
    train, test = pdf[~pdf.is_test], pdf[pdf.is_test]
    assert sorted(pdf.record_id) == sorted(usable_rows(small_tables).record_id)
    assert abs(len(test) - len(pdf) / 5) <= 2 * math.sqrt(len(pdf))
    assert pdf.predicted_fare.between(
        train.total_fare.min(), train.total_fare.max()
    ).all()
    assert (
        pdf.groupby(
            [*KEY_COLUMNS, "is_peak_season", *FARE_COLUMNS[:2]]
        ).predicted_fare.nunique()
        == 1
    ).all()
    assert (
        test.abs_error.mean()
        <= (test.total_fare - train.total_fare.mean()).abs().mean() / 2
    )


def test_base_fare_and_tax_dominate_feature_importance(spark, medium_tables):
    schema = (
        "input_column string, feature_count int, importance double, importance_rank int"
    )
    pdf = collect_as_pandas(
        fare_model.fare_model_feature_importance(spark, medium_tables), schema
    ).set_index("input_column")
    one_hot_sizes = {
        name: usable_rows(medium_tables)[name].nunique() - 1 for name in KEY_COLUMNS
    }
    assert pdf.feature_count.to_dict() == one_hot_sizes | dict.fromkeys(
        [*FARE_COLUMNS[:2], "is_peak_season"], 1
    )
    assert (
        pdf.importance.sum() == pytest.approx(1)
        and pdf.importance[list(FARE_COLUMNS[:2])].sum() > 0.5
    )
    assert pdf.sort_values("importance_rank").importance.is_monotonic_decreasing


def test_depth_search_scores_every_row_at_three_depths(spark, small_tables):
    schema = "max_depth int, scored_rows bigint, mae double, chosen boolean"
    pdf = collect_as_pandas(
        fare_model.fare_model_depth_search(spark, small_tables), schema
    )
    total_fares = usable_rows(small_tables).total_fare
    assert pdf[["max_depth", "scored_rows"]].values.tolist() == [
        [depth, len(total_fares)] for depth in (3, 6, 9)
    ]
    assert pdf.index[pdf.chosen].tolist() == [pdf.mae.idxmin()]
    assert pdf.mae.min() <= (total_fares - total_fares.mean()).abs().mean() / 2


def test_backtest_covers_all_months_except_first(spark, medium_tables):
    schema = "test_month date, train_rows bigint, test_rows bigint, mae double, baseline_mae double"
    pdf = collect_as_pandas(
        fare_model.fare_model_monthly_backtest(spark, medium_tables), schema
    )
    bookings = usable_rows(medium_tables)
    months = bookings.run_date.map(lambda run_date: run_date.replace(day=1))
    assert sorted(pdf.test_month) == sorted(set(months))[1:]
    for row in pdf.itertuples():
        train = bookings.total_fare[months < row.test_month]
        test = bookings.total_fare[months == row.test_month]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.baseline_mae == pytest.approx((test - train.mean()).abs().mean())
        assert row.mae <= row.baseline_mae / 2


def test_promotion_selects_model_with_lower_mae(spark, small_tables):
    schema = "model string, train_rows bigint, test_rows bigint, mae double, baseline_mae double, in_service boolean"
    current, candidate = collect_as_pandas(
        fare_model.promote_retrained_model(spark, small_tables), schema
    ).itertuples()
    assert len(usable_rows(small_tables)) == current.train_rows < candidate.train_rows
    assert current.test_rows == candidate.test_rows > 0
    assert candidate.in_service == (candidate.mae < current.mae) != current.in_service
