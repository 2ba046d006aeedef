"""Tests for training random forests on large datasets from per-column aggregates. All bookings are synthetic."""

from dataclasses import replace

import numpy
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, lit

from fare_engine.model import forest, growing
from fare_engine.model.binning import Bins
from fare_engine.model.evaluation import (
    Holdout,
    fit_on_all,
    measure_errors,
    tune_max_depth,
)
from fare_engine.model.forest import FareModel, ForestSettings
from fare_engine.model.training import TrainingSet
from fare_engine.plans.daily_run import DailyRun
from fare_engine.plans.retrain import promote_if_better, retrain, score_quotes
from fare_engine.sources.tables import BY_LOAD, LOAD_ID
from fare_engine.streaming.facts import start_quote_scoring
from fare_engine.streaming.sinks import StreamConfig
from tests.comparing import assert_same_rows
from tests.rows import NAN, create_facts_df, quotes, collect_column, write_feed_file

SMALL_FOREST_SETTINGS = ForestSettings(tree_count=2, max_depth=3)


def generate_bookings(spark, num_rows: int, start_id: int = 0):
    """Generate bookings across four run dates.

    The total fare is base fare plus tax, with added noise and surcharges for one airline and for peak season.
    """
    return (
        spark.range(start_id, start_id + num_rows, numPartitions=3)
        .selectExpr(
            "id AS record_id",
            "date'2025-03-01' + int(id % 4) AS run_date",
            "'Air ' || pmod(xxhash64(id, 1), 7) AS airline",
            "'AAA' AS source",
            "'To ' || pmod(xxhash64(id, 2), 300) AS destination",
            "pmod(xxhash64(id, 3), 3) = 0 AS is_peak_season",
            "pmod(xxhash64(id, 4), 200) * 50d AS base_fare",
            "pmod(xxhash64(id, 5), 40) * 25d AS tax_and_surcharge",
        )
        .selectExpr(
            "*",
            "base_fare + tax_and_surcharge + if(airline = 'Air 3', 2000, 0) + if(is_peak_season, 700, 0)"
            " + pmod(xxhash64(record_id, 6), 100000) / 300 AS total_fare",
        )
    )


def dense_fit(*_):
    pytest.fail("every indicator of every row is visited")


@pytest.fixture
def no_dense_fit(monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "fit", dense_fit)


@pytest.fixture(scope="module")
def holdout(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RandomForestRegressor, "fit", dense_fit)
        return Holdout.fit(generate_bookings(spark, 70_000), SMALL_FOREST_SETTINGS)


@pytest.fixture
def any_size(monkeypatch):
    monkeypatch.setattr(forest, "_MAX_DENSE_ROWS", 0)


def test_trees_match_mllib_on_same_bootstrap_samples(spark, any_size):
    settings = ForestSettings(tree_count=2, max_depth=8)
    training_set = TrainingSet.of(generate_bookings(spark, 4_000), settings.amounts)
    encoding = settings.encoding_of(training_set.rows)
    model = FareModel.fit(training_set, encoding, settings)
    bins = Bins.of(training_set, encoding, settings.max_bins, settings.seed)
    blocks = [
        bins.unpack(block) for block in bins.blocks(training_set, encoding).collect()
    ]
    centered_pdf = training_set.rows.withColumn(
        "total_fare", col("total_fare") - training_set.mean_fare
    ).toPandas()
    for tree_index, tree in enumerate(model.forest.trees):
        bits = [
            growing._random_bits(settings.seed, tree_index, block_id, len(labels))
            for block_id, _, labels in blocks
        ]
        bootstrap_pdf = centered_pdf.loc[
            centered_pdf.index.repeat(
                growing._POISSON_WEIGHT_TABLE[numpy.concatenate(bits)]
            )
        ]
        sample_df = encoding.encoder.transform(spark.createDataFrame(bootstrap_pdf))
        (mllib_tree,) = (
            settings.regressor(encoding)
            .setNumTrees(1)
            .setBootstrap(False)
            .fit(sample_df)
            .trees
        )
        actual, expected = (
            collect_column(tree_model.transform(sample_df), "prediction")
            for tree_model in (tree, mllib_tree)
        )
        assert tree.depth == 8
        assert actual == pytest.approx(expected, abs=1e-6)
        assert tree.featureImportances.toArray() == pytest.approx(
            mllib_tree.featureImportances.toArray(), abs=1e-3
        )


def test_poisson_weights_are_independent_across_trees_and_blocks():
    weights = [
        growing._POISSON_WEIGHT_TABLE[growing._random_bits(42, *key, 200_001)]
        for key in ((0, 0), (0, 1), (1, 0))
    ]
    assert numpy.bincount(weights[0])[:4] / 200_001 == pytest.approx(
        [0.368, 0.368, 0.184, 0.061], abs=0.004
    )
    assert numpy.corrcoef(weights) == pytest.approx(numpy.eye(3), abs=0.01)


def test_bin_assignments_match_split_thresholds(spark):
    training_set = TrainingSet.of(
        generate_bookings(spark, 2_000), SMALL_FOREST_SETTINGS.amounts
    )
    encoding = SMALL_FOREST_SETTINGS.encoding_of(training_set.rows)
    bins = Bins.of(training_set, encoding, 16, SMALL_FOREST_SETTINGS.seed)
    bin_ids = numpy.hstack(
        [
            bins.unpack(block)[1]
            for block in bins.blocks(training_set, encoding).collect()
        ]
    )
    vectors = numpy.array(
        encoding.encoder.transform(training_set.rows)
        .select(vector_to_array("features"))
        .collect()
    )[:, 0]
    assert numpy.bincount(bin_ids[3]) == pytest.approx([125] * 16, abs=25)
    for column, num_bins in enumerate(bins.widths):
        for bin_id in range(1, num_bins):
            feature, threshold = bins.feature_and_threshold(column, bin_id)
            goes_right = (
                bin_ids[column] == bin_id if column < 3 else bin_ids[column] >= bin_id
            )
            assert (goes_right == (vectors[:, feature] > threshold)).all()


@pytest.mark.parametrize("count", [1, 10])
def test_constant_labels_produce_no_splits_even_with_empty_bootstrap_samples(
    spark, any_size, count
):
    facts_df = create_facts_df(spark, *({"airline": f"Air {i}"} for i in range(count)))
    model = fit_on_all(facts_df, replace(SMALL_FOREST_SETTINGS, tree_count=20))
    assert model.forest.totalNumNodes == 20
    assert collect_column(model.predict(facts_df), "predicted_fare") == pytest.approx(
        [120] * count
    )


def test_large_candidate_is_promoted_without_dense_fit(spark, no_dense_fit, tmp_path):
    model_path = str(tmp_path / "model")
    history_df = generate_bookings(spark, 60_000)
    higher_fares_df = generate_bookings(spark, 40_000, 60_000).withColumn(
        "total_fare", col("total_fare") + 900
    )
    fit_on_all(history_df, SMALL_FOREST_SETTINGS).save(spark, model_path)
    current, candidate = promote_if_better(
        history_df, higher_fares_df, model_path, SMALL_FOREST_SETTINGS
    ).collect()
    assert (current.train_rows, candidate.train_rows, candidate.test_rows) == (
        60_000,
        90_000,
        10_000,
    )
    assert candidate.in_service and candidate.mae < candidate.baseline_mae / 2
    saved_model_metrics = measure_errors(
        FareModel.load(spark, model_path),
        higher_fares_df.where("run_date = '2025-03-04'"),
    )
    assert saved_model_metrics["mae"] == pytest.approx(candidate.mae)


def test_max_depth_tuning_trains_once_per_fold(spark, no_dense_fit, monkeypatch):
    grow_calls = []
    monkeypatch.setattr(
        forest,
        "grow_trees",
        lambda *args: grow_calls.append(args) or growing.grow_trees(*args),
    )
    metrics_df, _ = tune_max_depth(
        generate_bookings(spark, 80_000), (1, 2), settings=SMALL_FOREST_SETTINGS
    )
    assert metrics_df.drop("mae").collect() == [(1, 80_000, False), (2, 80_000, True)]
    assert len(grow_calls) == 3 + 1


def test_truncated_deep_forest_matches_shallow_forest(spark, any_size):
    training_set = TrainingSet.of(
        generate_bookings(spark, 1_000), SMALL_FOREST_SETTINGS.amounts
    )
    encoding = SMALL_FOREST_SETTINGS.encoding_of(training_set.rows)
    truncated_model, _ = FareModel.fit_depths(
        training_set, encoding, SMALL_FOREST_SETTINGS, (1, 2)
    )
    shallow_model = FareModel.fit(
        training_set, encoding, replace(SMALL_FOREST_SETTINGS, max_depth=1)
    )
    assert (
        truncated_model.forest.toDebugString.splitlines()[1:]
        == shallow_model.forest.toDebugString.splitlines()[1:]
    )


def test_streaming_predictions_match_batch_predictions(spark, holdout, store, tmp_path):
    quotes_df = quotes(spark, {}, {"airline": "Air 3"}, {"base_fare": NAN})
    scored_table = store.table("scored", BY_LOAD)
    quotes_df.write.parquet(str(tmp_path / "quotes"))
    holdout.model.save(spark, str(tmp_path / "model"))
    stream_df = spark.readStream.schema(quotes_df.schema).parquet(
        str(tmp_path / "quotes")
    )
    start_quote_scoring(
        stream_df,
        str(tmp_path / "model"),
        scored_table,
        StreamConfig(str(tmp_path / "run")),
    ).awaitTermination()
    assert_same_rows(
        scored_table.read().drop(LOAD_ID), holdout.model.predict(quotes_df)
    )


def test_retraining_on_large_dataset_is_deterministic_and_saves_all_trees(
    spark, holdout, no_dense_fit, tmp_path
):
    report = retrain(
        generate_bookings(spark, 70_000), str(tmp_path / "model"), SMALL_FOREST_SETTINGS
    )
    expected_counts = {
        "usable_rows": 70_000,
        "feature_count": 6 + 299 + 3,
        "tree_count": 2,
    }
    assert report == pytest.approx(expected_counts | holdout.errors())
    assert report["mae"] < report["baseline_mae"] / 2


def test_predictions_allow_column_pruning(spark, holdout, tmp_path, capsys):
    bookings_df = generate_bookings(spark, 10).withColumns(
        {"remarks": lit("unused"), "seat.no": lit(7)}
    )
    bookings_df.write.parquet(str(tmp_path / "facts"))
    predictions_df = replace(
        holdout, rows=spark.read.parquet(str(tmp_path / "facts"))
    ).predictions()
    assert predictions_df.columns == [
        *bookings_df.columns,
        "scorable",
        "predicted_fare",
        "abs_error",
    ]
    predictions_df.select("record_id", "abs_error").explain("formatted")
    assert "remarks" not in capsys.readouterr().out


def test_daily_run_trains_forest_from_column_aggregates(
    spark, store, any_size, no_dense_fit, tmp_path
):
    feed_path = write_feed_file(tmp_path / "feed.csv", *[{}] * 12)
    outcomes = DailyRun(
        "monday",
        feed_path,
        store,
        store,
        str(tmp_path / "model"),
        forest=SMALL_FOREST_SETTINGS,
        retries=0,
    ).run()
    assert outcomes["retrain"]["usable_rows"] == 12
    assert FareModel.load(spark, str(tmp_path / "model")).forest.getNumTrees == 2


def test_saved_model_scores_unseen_airline_as_reference_category(
    spark, holdout, store, tmp_path
):
    quotes_df = quotes(spark, {"airline": "Air 0"}, {"airline": "New Air"})
    scored_table = store.table("scored")
    holdout.model.save(spark, str(tmp_path / "model"))
    assert score_quotes(quotes_df, str(tmp_path / "model"), scored_table) == 2
    assert (
        collect_column(scored_table.read(), "predicted_fare")
        == [holdout.model.predict(quotes_df).first().predicted_fare] * 2
    )


def test_feature_importance_ranks_base_fare_first_and_airline_second(holdout):
    importances = holdout.importances().orderBy("importance_rank").collect()
    assert [(row.input_column, row.feature_count) for row in importances[:2]] == [
        ("base_fare", 1),
        ("airline", 6),
    ]
    assert importances[0].importance > 0.5 > importances[1].importance > 0
    assert sum(row.importance for row in importances) == pytest.approx(1)
