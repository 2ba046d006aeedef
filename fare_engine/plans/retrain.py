"""Data preparation, training and batch scoring jobs for the fare model."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fare_engine.model.encoding import Encoding
from fare_engine.model.evaluation import (
    DEPTHS,
    Holdout,
    fit_on_all,
    measure_errors,
    tune_max_depth,
)
from fare_engine.model.features import filter_trainable_rows
from fare_engine.model.forest import FareModel, ForestSettings
from fare_engine.model.splits import SEED, TEST_FRACTION, with_test_flag
from fare_engine.scaling.spreading import repartition_if_small
from fare_engine.session import run_concurrently, create_small_df
from fare_engine.sources.tables import Table

log = logging.getLogger(__name__)


def retrain(
    facts: DataFrame, model_path: str, settings: ForestSettings = ForestSettings()
) -> dict:
    """Fit the model on 80% of the trainable facts and overwrite the saved model.

    Returns usable_rows, feature_count, tree_count, train_rows, test_rows, mae and baseline_mae. Metrics are
    computed on the reloaded model, since that is the one used for scoring.
    """
    spark = facts.sparkSession
    holdout = Holdout.fit(facts, settings)
    holdout.model.save(spark, model_path)
    saved_model = FareModel.load(spark, model_path)
    metrics = replace(holdout, model=saved_model).errors()
    report = {
        "usable_rows": metrics["train_rows"] + metrics["test_rows"],
        "feature_count": saved_model.forest.numFeatures,
        "tree_count": saved_model.forest.getNumTrees,
        **metrics,
    }
    log.info("saved the fare model to %s: %s", model_path, report)
    return report


def retrain_at_best_depth(
    facts: DataFrame, model_path: str, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Tune the maximum tree depth by cross-validation and save the best model. Returns the error per depth."""
    metrics, model = tune_max_depth(facts, depths)
    model.save(facts.sparkSession, model_path)
    log.info(
        "saved a fare model of depth %d to %s", model.forest.getMaxDepth(), model_path
    )
    return metrics


def promote_if_better(
    history: DataFrame,
    new_facts: DataFrame,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a candidate with the latest new run held out, and promote it only if it beats the saved model on that run.

    Returns one row each for the 'current' and 'candidate' models, with the ``measure_errors`` metrics and in_service.
    """
    spark = history.sparkSession
    new_rows = filter_trainable_rows(new_facts, settings.amounts)
    is_test = col("run_date") == new_rows.agg(F.max("run_date")).first()[0]
    current = FareModel.load(spark, model_path)
    candidate = fit_on_all(
        history.unionByName(new_rows.where(~is_test), allowMissingColumns=True),
        settings,
    )
    current_metrics, candidate_metrics = (
        measure_errors(model, new_rows.where(is_test)) for model in (current, candidate)
    )
    is_better = (
        None not in (current_metrics["mae"], candidate_metrics["mae"])
        and candidate_metrics["mae"] < current_metrics["mae"]
    )
    if is_better:
        candidate.save(spark, model_path)
    log.info(
        "the candidate %s %s the model in %s, %s",
        candidate_metrics,
        "replaces" if is_better else "loses to",
        model_path,
        current_metrics,
    )
    return create_small_df(
        spark,
        [
            {"model": "current", **current_metrics, "in_service": not is_better},
            {"model": "candidate", **candidate_metrics, "in_service": is_better},
        ],
        "model string, train_rows bigint, test_rows bigint, mae double, baseline_mae double, in_service boolean",
    )


def score_quotes(quotes: DataFrame, model_path: str, scored_table: Table) -> int:
    """Score the quotes with the saved model and overwrite ``scored_table``. Returns the row count."""
    count = scored_table.replace(
        FareModel.load(quotes.sparkSession, model_path).predict(
            repartition_if_small(quotes)
        )
    )
    log.info("wrote %d scored quotes to %s", count, scored_table)
    return count


def export_features(
    facts: DataFrame, features_table: Table, category_index_table: Table
) -> int:
    """Write the encoded training table and the category indexes needed to apply the same encoding when scoring."""
    trainable_df = filter_trainable_rows(facts)
    encoding = Encoding.of(trainable_df)
    category_index_table.replace(encoding.numbering(facts.sparkSession))
    return features_table.replace(
        encoding.training_table(repartition_if_small(trainable_df))
    )


def export_split(
    facts: DataFrame,
    train: Table,
    test: Table,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> dict[str, int]:
    """Write a train/test split of the trainable facts. Each record's assignment is stable across exports."""
    flagged_df = with_test_flag(filter_trainable_rows(facts), test_fraction, seed)
    writes = (
        partial(train.replace, flagged_df.where(~col("is_test"))),
        partial(test.replace, flagged_df.where("is_test")),
    )
    return dict(
        zip(("train_rows", "test_rows"), run_concurrently(facts.sparkSession, writes))
    )
