"""Feature preparation, training, evaluation and scoring queries for the fare model."""

from pyspark.sql import DataFrame, SparkSession

from fare_engine.columns import FARE_COLUMNS, KEY_COLUMNS
from fare_engine.model import drift, evaluation, features
from fare_engine.model.encoding import FEATURES_COLUMN
from fare_engine.model.forest import WITHOUT_FARE_INPUTS
from fare_engine.operators.facts import to_facts
from fare_engine.plans import retrain
from fare_engine.queries import sql_parts as sql
from fare_engine.queries.inputs import fare_facts, fare_quotes, staged_fares
from fare_engine.session import new_work_folder, create_small_df
from fare_engine.sources.warehouse import create_work_store

_TRAINING_REPORT = (
    "usable_rows bigint, feature_count int, tree_count int, train_rows bigint, test_rows bigint, "
    "mae double, baseline_mae double"
)
_HAS_INPUTS = f"{sql.HAS_KEYS} AND is_peak_season IS NOT NULL AND isfinite(base_fare) AND isfinite(tax_and_surcharge)"
_USABLE = (
    f"WITH usable AS (FROM fare_facts WHERE {_HAS_INPUTS} AND isfinite(total_fare))"
)


def encode_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model's training table, with airlines and airports indexed for one-hot encoding."""
    store = create_work_store(spark, "features")
    features_table = store.table("model_features")
    retrain.export_features(
        fare_facts(spark, data_dir), features_table, store.table("model_categories")
    )
    return features_table.read().drop(FEATURES_COLUMN)


ENCODE_MODEL_FEATURES_SQL = f"""{_USABLE}
SELECT record_id, dense_rank() OVER (ORDER BY airline)::INT - 1 AS airline_index,
    dense_rank() OVER (ORDER BY source)::INT - 1 AS source_index,
    dense_rank() OVER (ORDER BY destination)::INT - 1 AS destination_index,
    is_peak_season::INT AS peak_feature, base_fare, tax_and_surcharge, total_fare,
    (SELECT count(DISTINCT airline) + count(DISTINCT source) + count(DISTINCT destination) FROM usable)::INT
        AS feature_count
FROM usable
"""


def unseen_quote_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airlines and airports that appear in quote requests but not in the training data."""
    return features.find_unseen_categories(
        fare_facts(spark, data_dir), fare_quotes(spark, data_dir)
    )


UNSEEN_QUOTE_CATEGORIES_SQL = _USABLE + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS category, count(*) AS quote_count,
        count(*) / (SELECT count(*) FROM fare_quotes) * 100 AS quote_pct, min(requested_at) AS first_requested_at
    FROM fare_quotes WHERE {name} IS NOT NULL AND {name} NOT IN (SELECT {name} FROM usable) GROUP BY {name}"""
    for name in KEY_COLUMNS
)


def quote_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training data and quote requests for each model input."""
    return drift.measure_input_drift(
        fare_facts(spark, data_dir), fare_quotes(spark, data_dir)
    )


QUOTE_INPUT_DRIFT_SQL = f"""{_USABLE},
bucketed AS (
    SELECT quote_id IS NOT NULL AS is_quote, airline, source, destination, is_peak_season::VARCHAR AS is_peak_season,
        floor(sign(base_fare) * ln(1 + abs(base_fare)) * 2)::BIGINT::VARCHAR AS base_fare,
        floor(sign(tax_and_surcharge) * ln(1 + abs(tax_and_surcharge)) * 2)::BIGINT::VARCHAR AS tax_and_surcharge
    FROM (FROM usable UNION ALL BY NAME FROM fare_quotes WHERE {_HAS_INPUTS})),
counts AS (
    SELECT input_column, bucket, count(*) FILTER (is_quote) AS quotes, count(*) FILTER (NOT is_quote) AS facts
    FROM bucketed UNPIVOT (bucket FOR input_column IN (
        airline, source, destination, is_peak_season, base_fare, tax_and_surcharge))
    GROUP BY ALL),
shares AS (
    SELECT *, (quotes + 0.5) / sum(quotes + 0.5) OVER one_input AS asked,
        (facts + 0.5) / sum(facts + 0.5) OVER one_input AS learned
    FROM counts WINDOW one_input AS (PARTITION BY input_column))
SELECT input_column, sum(quotes)::BIGINT AS quote_rows, sum(facts)::BIGINT AS fact_rows, count(*) AS bucket_count,
    CASE WHEN least(quote_rows, fact_rows) > 0 THEN sum((asked - learned) * ln(asked / learned)) END AS stability_index,
    (bucket_count - 1 + 3 * sqrt(2 * (bucket_count - 1))) * (1 / nullif(quote_rows, 0) + 1 / nullif(fact_rows, 0))
        AS chance_index,
    coalesce(sum(quotes) FILTER (facts = 0), 0) / nullif(quote_rows, 0) * 100 AS unseen_pct,
    stability_index > 0.2 + chance_index AS drifted
FROM shares GROUP BY input_column
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 train/test split of the trainable facts, keeping all copies of a record in the same set."""
    store = create_work_store(spark, "split")
    train = store.table("train")
    test = store.table("test")
    retrain.export_split(fare_facts(spark, data_dir), train, test)
    return (
        train.read()
        .unionByName(test.read())
        .select("record_id", "run_date", "airline", "total_fare", "is_test")
    )


def baseline_fare_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three baseline fare predictors on the latest month, for comparison with the model."""
    return evaluation.evaluate_baselines(fare_facts(spark, data_dir))


BASELINE_FARE_ERRORS_SQL = f"""{_USABLE},
marked AS (SELECT *, date_trunc('month', run_date) = date_trunc('month', max(run_date) OVER ()) AS is_test FROM usable),
test AS (
    SELECT *, avg(total_fare) FILTER (NOT is_test) OVER () AS overall_mean,
        avg(total_fare) FILTER (NOT is_test) OVER (PARTITION BY source, destination, is_peak_season) AS route_mean
    FROM marked QUALIFY is_test)
SELECT 'base_plus_tax' AS predictor, count(*) AS test_rows,
    avg(abs(total_fare - (base_fare + tax_and_surcharge))) AS mae
FROM test
UNION ALL SELECT 'overall_mean', count(*), avg(abs(total_fare - overall_mean)) FROM test
UNION ALL SELECT 'route_mean', count(*), avg(abs(total_fare - coalesce(route_mean, overall_mean))) FROM test
"""


def retrain_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the total-fare model, save it and report its error on held-out rows."""
    report = retrain.retrain(
        fare_facts(spark, data_dir), new_work_folder(spark, "model")
    )
    return create_small_df(spark, [report], _TRAINING_REPORT)


def fare_model_without_fare_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model using only airline, route and peak flag as features, and report its error."""
    report = retrain.retrain(
        fare_facts(spark, data_dir),
        new_work_folder(spark, "model"),
        WITHOUT_FARE_INPUTS,
    )
    return create_small_df(spark, [report], _TRAINING_REPORT).drop(
        "feature_count", "tree_count"
    )


def holdout_fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trainable booking with its predicted fare, absolute error and test-set flag."""
    predictions = evaluation.Holdout.fit(fare_facts(spark, data_dir)).predictions()
    return predictions.select(
        "record_id",
        *KEY_COLUMNS,
        "is_peak_season",
        *FARE_COLUMNS,
        "is_test",
        "predicted_fare",
        "abs_error",
    )


def fare_model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importance of each model input."""
    return evaluation.Holdout.fit(fare_facts(spark, data_dir)).importances()


def score_quotes_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model, then write a predicted fare for every quote request."""
    model_path = new_work_folder(spark, "model")
    scored_table = create_work_store(spark, "quotes").table("scored_quotes")
    evaluation.Holdout.fit(fare_facts(spark, data_dir)).model.save(spark, model_path)
    retrain.score_quotes(fare_quotes(spark, data_dir), model_path, scored_table)
    return scored_table.read().select(
        "quote_id", "requested_at", "scorable", "predicted_fare"
    )


def fare_model_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three tree depths by cross-validation and save the best model."""
    return retrain.retrain_at_best_depth(
        fare_facts(spark, data_dir), new_work_folder(spark, "model")
    )


def fare_model_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, evaluating each month with a model trained only on earlier runs."""
    return evaluation.run_monthly_backtest(fare_facts(spark, data_dir))


def promote_retrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model fit on the fact history, retrain with the staged runs, and keep the better one on the latest run."""
    history = fare_facts(spark, data_dir)
    model_path = new_work_folder(spark, "model")
    evaluation.fit_on_all(history).save(spark, model_path)
    return retrain.promote_if_better(
        history, to_facts(staged_fares(spark, data_dir)), model_path
    )
