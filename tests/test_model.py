"""Tests for the fare model, evaluated by its error on held-out data."""

import math
import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, isnotnull, lit, when, xxhash64

from fare_engine.errors import EmptyInputError, TooManyValuesError
from fare_engine.model import evaluation
from fare_engine.model.drift import measure_input_drift
from fare_engine.model.encoding import Encoding
from fare_engine.model.evaluation import (
    Holdout,
    fit_on_all,
    measure_errors,
    run_monthly_backtest,
)
from fare_engine.model.features import filter_trainable_rows
from fare_engine.model.forest import WITHOUT_FARE_INPUTS, FareModel, ForestSettings
from fare_engine.plans.retrain import (
    promote_if_better,
    retrain,
    retrain_at_best_depth,
    score_quotes,
)
from fare_engine.queries import fare_model
from fare_engine.queries.inputs import fare_facts, fare_quotes
from tests.comparing import assert_same_rows
from tests.rows import INFINITY, NAN, create_facts_df, quotes, collect_column

SMALL_FOREST_SETTINGS = ForestSettings(tree_count=5)
INVALID_FEATURE_ROWS = [
    {"airline": None},
    {"is_peak_season": None},
    {"base_fare": NAN},
    {"tax_and_surcharge": INFINITY},
]
VALID_ROW_COUNT = 1_500


@pytest.fixture(scope="module")
def bookings(spark):
    """Three months of bookings whose fares depend on the destination, plus a few invalid rows."""
    rng = random.Random(5)

    def make_booking(index: int) -> dict:
        destination, fare_level = rng.choice(
            [("BBB", 3_000), ("CCC", 10_000), ("", 40_000)]
        )
        base = fare_level * rng.uniform(0.7, 1.3)
        tax = fare_level * rng.uniform(0.1, 0.2)
        month = index % 3 + 1
        return {
            "run_date": date(2025, month, 1 + index % 28),
            "airline": rng.choice(["Air A", "Air B", f"Air of month {month}"]),
            "destination": destination,
            "is_peak_season": rng.random() < 0.3,
            "base_fare": base,
            "tax_and_surcharge": tax,
            "total_fare": base + tax,
        }

    return create_facts_df(
        spark,
        *map(make_booking, range(VALID_ROW_COUNT)),
        *INVALID_FEATURE_ROWS,
        {"total_fare": None},
    )


@pytest.fixture(scope="module")
def holdout(bookings):
    return Holdout.fit(bookings, SMALL_FOREST_SETTINGS)


def test_first_and_unseen_categories_encode_as_zeros(spark):
    encoding = Encoding.of(
        create_facts_df(
            spark, *({"airline": name} for name in ("b", "\U0001f6eb", "", "\uff5e"))
        )
    )
    assert encoding.categories["airline"] == ["", "b", "\uff5e", "\U0001f6eb"]
    quotes_df = quotes(
        spark,
        {"airline": ""},
        {"airline": "\uff5e", "is_peak_season": True},
        {"airline": "B", "source": "X"},
    )
    vectors = [
        list(vector.toArray())
        for vector in collect_column(encoding.encoder.transform(quotes_df), "features")
    ]
    assert vectors == [
        [0, 0, 0, 100, 20, 0],
        [0, 1, 0, 100, 20, 1],
        [0, 0, 0, 100, 20, 0],
    ]


def test_reported_errors_match_holdout_predictions(holdout):
    pdf = holdout.predictions().toPandas()
    train, test = pdf[~pdf.is_test], pdf[pdf.is_test]
    assert len(pdf) == VALID_ROW_COUNT
    assert pdf.predicted_fare.between(
        train.total_fare.min(), train.total_fare.max()
    ).all()
    assert (pdf.abs_error == (pdf.total_fare - pdf.predicted_fare).abs()).all()
    mae = test.abs_error.mean()
    baseline_mae = (test.total_fare - train.total_fare.mean()).abs().mean()
    expected = {
        "train_rows": len(train),
        "test_rows": len(test),
        "mae": mae,
        "baseline_mae": baseline_mae,
    }
    assert holdout.errors() == pytest.approx(expected)
    assert mae < baseline_mae / 10


def test_holdout_labels_do_not_leak_into_training(holdout):
    corrupted_label = when(col("is_test"), 1e9).otherwise(col("total_fare"))
    refitted = Holdout.fit(
        holdout.rows.withColumn("total_fare", corrupted_label).drop("is_test"),
        SMALL_FOREST_SETTINGS,
    )
    assert_same_rows(
        *(
            fit.predictions().select("record_id", "predicted_fare")
            for fit in (refitted, holdout)
        )
    )


def test_fit_receives_all_training_rows_unchanged(bookings, monkeypatch):
    captured_dfs, original_fit = [], FareModel.fit
    monkeypatch.setattr(
        FareModel,
        "fit",
        lambda training, *args: captured_dfs.append(training.rows)
        or original_fit(training, *args),
    )
    split_df = Holdout.fit(bookings, ForestSettings(tree_count=1, max_depth=1)).rows
    assert_same_rows(
        captured_dfs[0], split_df.where("NOT is_test").select(captured_dfs[0].columns)
    )


def test_model_distinguishes_fares_within_five_percent(spark):
    base_fares = [9_800 + i * 0.2 for i in range(2_000)]
    facts_df = create_facts_df(
        spark, *({"base_fare": base, "total_fare": base + 20} for base in base_fares)
    )
    errors = Holdout.fit(facts_df, SMALL_FOREST_SETTINGS).errors()
    assert errors["mae"] <= errors["baseline_mae"] / 20


def test_feature_importances_are_ranked_and_negligible_for_noise_features(holdout):
    rows = {row.input_column: row for row in holdout.importances().collect()}
    assert {name: row.feature_count for name, row in rows.items()} == {
        "airline": 4,
        "source": 0,
        "destination": 2,
        "base_fare": 1,
        "tax_and_surcharge": 1,
        "is_peak_season": 1,
    }
    ranked_importances = [
        row.importance
        for row in sorted(rows.values(), key=lambda row: row.importance_rank)
    ]
    assert ranked_importances == sorted(ranked_importances, reverse=True)
    assert sum(ranked_importances) == pytest.approx(1)
    assert rows["airline"].importance + rows["is_peak_season"].importance < 0.01


def test_saved_model_predictions_match_fitted_model(spark, holdout, store, tmp_path):
    quotes_df = quotes(
        spark, {}, {"airline": "New Air", "destination": "NEW"}, *INVALID_FEATURE_ROWS
    )
    holdout.model.save(spark, str(tmp_path / "model"))
    scored_table = store.table("scored")
    assert score_quotes(quotes_df, str(tmp_path / "model"), scored_table) == 6
    assert_same_rows(scored_table.read(), holdout.model.predict(quotes_df))
    assert_same_rows(scored_table.read().select(quotes_df.columns), quotes_df)
    outcomes_df = scored_table.read().select("scorable", isnotnull("predicted_fare"))
    assert_same_rows(outcomes_df, [(True, True)] * 2 + [(False, False)] * 4)


def test_model_is_replaced_only_after_successful_save(
    spark, bookings, holdout, tmp_path, monkeypatch
):
    path = str(tmp_path / "model")
    holdout.model.save(spark, path)
    retrain(bookings, path, ForestSettings(tree_count=2, max_depth=2))
    monkeypatch.setattr(Encoding, "to_json", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        holdout.model.save(spark, path)
    assert FareModel.load(spark, path).forest.getNumTrees == 2


def test_retrain_without_fare_inputs_beats_mean_baseline(spark, bookings, tmp_path):
    report = retrain(
        bookings, str(tmp_path / "model"), replace(WITHOUT_FARE_INPUTS, tree_count=10)
    )
    assert report["usable_rows"] == VALID_ROW_COUNT + 2
    assert report["mae"] < report["baseline_mae"] / 2
    quotes_df = quotes(spark, {}).drop("base_fare", "tax_and_surcharge")
    assert (
        FareModel.load(spark, str(tmp_path / "model"))
        .predict(quotes_df)
        .first()
        .predicted_fare
        > 0
    )


def test_depth_search_saves_model_with_lowest_mae(spark, bookings, tmp_path):
    errors_df = retrain_at_best_depth(bookings, str(tmp_path / "model"), depths=(4, 1))
    assert_same_rows(
        errors_df.drop("mae"), [(1, VALID_ROW_COUNT, False), (4, VALID_ROW_COUNT, True)]
    )
    assert FareModel.load(spark, str(tmp_path / "model")).forest.getMaxDepth() == 4


def test_backtest_trains_only_on_earlier_months(bookings):
    surcharge = when(col("run_date") >= date(2025, 3, 1), 1e6).otherwise(0)
    february, march = run_monthly_backtest(
        bookings.withColumn("total_fare", col("total_fare") + surcharge)
    ).collect()
    assert (february[:3], march[:3]) == (
        (date(2025, 2, 1), 500, 500),
        (date(2025, 3, 1), 1_000, 500),
    )
    assert february.mae < february.baseline_mae / 10
    assert march.mae == pytest.approx(1e6, rel=0.01)


def test_backtest_date_filters_prune_partitions(
    spark, bookings, tmp_path, monkeypatch, capsys
):
    bookings.where("run_date < '2025-03-01'").write.parquet(
        str(tmp_path / "facts"), partitionBy="run_date"
    )
    monkeypatch.setattr(evaluation, "fit_on_all", lambda df, _: df.explain("formatted"))
    monkeypatch.setattr(
        evaluation, "measure_errors", lambda _, df: df.explain("formatted") or {}
    )
    run_monthly_backtest(spark.read.parquet(str(tmp_path / "facts")))
    train_filters, test_filters = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    )
    assert (
        "< 2025-02-01" in train_filters
        and ">= 2025-02-01" in test_filters
        and "< 2025-03-01" in test_filters
    )


@pytest.mark.parametrize(
    ("surcharged_until", "winner"),
    [("2025-03-31", "candidate"), ("2025-03-27", "current")],
)
def test_candidate_is_promoted_only_if_better_on_latest_run(
    spark, bookings, tmp_path, surcharged_until, winner
):
    path = str(tmp_path / "model")
    history_df = bookings.where("run_date < '2025-03-01'")
    surcharged_total = expr(
        f"total_fare + if(run_date <= '{surcharged_until}', 9000, 0)"
    )
    march_df = bookings.where("run_date >= '2025-03-01'").withColumn(
        "total_fare", surcharged_total
    )
    fit_on_all(history_df, SMALL_FOREST_SETTINGS).save(spark, path)
    rows = {
        row.model: row
        for row in promote_if_better(
            history_df, march_df, path, SMALL_FOREST_SETTINGS
        ).collect()
    }
    latest_run_df = march_df.where("run_date = '2025-03-28'")
    test_count = latest_run_df.count()
    assert (rows["current"][1:3], rows["candidate"][1:3]) == (
        (1_000, test_count),
        (VALID_ROW_COUNT - test_count, test_count),
    )
    assert [name for name, row in rows.items() if row.in_service] == [winner]
    assert measure_errors(FareModel.load(spark, path), latest_run_df)[
        "mae"
    ] == pytest.approx(rows[winner].mae)


def test_current_model_is_kept_without_new_rows(spark, bookings, holdout, tmp_path):
    holdout.model.save(spark, str(tmp_path / "model"))
    report_df = promote_if_better(
        bookings,
        create_facts_df(spark),
        str(tmp_path / "model"),
        ForestSettings(tree_count=1),
    )
    assert_same_rows(
        report_df.drop("train_rows"),
        [("current", 0, None, None, True), ("candidate", 0, None, None, False)],
    )


@pytest.mark.parametrize(
    ("quote_count", "verdict"), [(0, None), (1, False), (12, False), (150, False)]
)
def test_no_drift_reported_for_empty_or_small_sample_of_facts(
    spark, small_tables, quote_count, verdict
):
    history_df = fare_facts(spark, small_tables)
    sample_df = (
        filter_trainable_rows(history_df)
        .orderBy(xxhash64("record_id"))
        .limit(quote_count)
    )
    assert_same_rows(
        measure_input_drift(history_df, sample_df).select("quote_rows", "drifted"),
        [(quote_count, verdict)] * 6,
    )


def test_drift_is_flagged_only_for_shifted_features(bookings):
    quotes_df = bookings.withColumns(
        {"base_fare": col("base_fare") * 5, "source": lit("NEW")}
    )
    drifted = {
        row.input_column: row.unseen_pct
        for row in measure_input_drift(bookings, quotes_df).where("drifted").collect()
    }
    assert drifted.keys() == {"base_fare", "source"}
    assert drifted["source"] == 100


@pytest.mark.parametrize("settings", [ForestSettings(), WITHOUT_FARE_INPUTS])
@pytest.mark.parametrize("count", [1, 10])
def test_fits_small_dataset_with_unique_airline_per_row(spark, settings, count):
    facts_df = create_facts_df(
        spark, *({"airline": f"Air {number}"} for number in range(count))
    )
    predictions_df = Holdout.fit(
        facts_df, replace(settings, tree_count=20)
    ).predictions()
    assert collect_column(predictions_df, "predicted_fare") == pytest.approx(
        [120] * count
    )


def test_training_without_usable_rows_fails(spark):
    with pytest.raises(EmptyInputError):
        Holdout.fit(create_facts_df(spark, *INVALID_FEATURE_ROWS))


def test_exceeding_max_categories_fails(bookings):
    with pytest.raises(TooManyValuesError, match="more than 3 airlines"):
        Holdout.fit(bookings, ForestSettings(max_categories=3))


def test_default_forest_halves_baseline_mae_on_sample_tables(spark, small_tables):
    report = fare_model.retrain_fare_model(spark, small_tables).first()
    assert report.tree_count == 100
    assert (
        report.usable_rows
        == report.train_rows + report.test_rows
        == filter_trainable_rows(fare_facts(spark, small_tables)).count()
    )
    assert abs(report.test_rows - report.usable_rows / 5) <= 2 * math.sqrt(
        report.usable_rows
    )
    assert report.mae < report.baseline_mae / 2


def test_scoring_preserves_edge_case_quotes_and_predicts_only_scorable_rows(
    spark, odd_tables
):
    scored_df = fare_model.score_quotes_with_saved_model(spark, odd_tables)
    assert_same_rows(
        *(
            df.select("quote_id", "requested_at")
            for df in (scored_df, fare_quotes(spark, odd_tables))
        )
    )
    for row in scored_df.collect():
        assert (
            math.isfinite(row.predicted_fare)
            if row.scorable
            else row.predicted_fare is None
        )
