"""Evaluate the fare model and simple baselines on held-out data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, coalesce, col, lit

from fare_engine.columns import ROUTE_COLUMNS
from fare_engine.functions.calendar import truncate_to_month
from fare_engine.functions.logic import explode_records
from fare_engine.model.features import PEAK_INPUT, TARGET, filter_trainable_rows
from fare_engine.model.forest import FareModel, ForestSettings
from fare_engine.model.splits import TEST_FRACTION, with_holdout_flag, with_folds
from fare_engine.model.training import TrainingSet
from fare_engine.scaling.lookup import Lookup
from fare_engine.scaling.materialize import partition_values
from fare_engine.scaling.spreading import repartition_if_small
from fare_engine.session import run_concurrently, create_small_df

# For comparisons that need many fits. More trees smooth the predictions but rarely change the best setting.
SMALL_FOREST = ForestSettings(tree_count=10)
DEPTHS = (3, 6, 9)


@dataclass(frozen=True)
class Holdout:
    """A fitted model and all trainable rows, with is_test marking those held out from training."""

    model: FareModel
    rows: DataFrame

    @classmethod
    def fit(
        cls,
        facts: DataFrame,
        settings: ForestSettings = ForestSettings(),
        share: float = TEST_FRACTION,
    ) -> "Holdout":
        """Hold out ``share`` of the trainable rows and fit on the rest. One-hot categories come from both splits."""
        split_df = with_holdout_flag(
            filter_trainable_rows(facts, settings.amounts), share, settings.seed
        )
        training = TrainingSet.of(split_df.where(~col("is_test")), settings.amounts)
        # Spark rejects a categorical feature that has more values than there are training rows.
        encoding = settings.encoding_of(
            split_df if settings.indicators else training.rows
        )
        return cls(FareModel.fit(training, encoding, settings), split_df)

    def errors(self) -> dict:
        """Return the ``measure_errors`` metrics for the held-out rows."""
        return measure_errors(self.model, self.rows.where("is_test"))

    def predictions(self) -> DataFrame:
        """Return all trainable rows with is_test, predicted_fare and abs_error."""
        scored_df = self.model.predict(repartition_if_small(self.rows))
        return scored_df.withColumn("abs_error", _absolute_error(col("predicted_fare")))

    def importances(self) -> DataFrame:
        """Return each input_column's share of the squared error reduction, summed over its one-hot features."""
        feature_importances = iter(
            self.model.forest.featureImportances.toArray().tolist()
        )
        counts = self.model.encoding.feature_counts
        gains = {
            name: sum(next(feature_importances) for _ in range(count))
            for name, count in counts.items()
        }
        # Fall back to uniform importances if the forest has no splits.
        shares = gains if any(gains.values()) else dict.fromkeys(gains, 1 / len(gains))
        records = [
            {
                "input_column": name,
                "feature_count": counts[name],
                "importance": shares[name],
                "importance_rank": rank,
            }
            for rank, name in enumerate(
                sorted(shares, key=lambda name: (-shares[name], name)), 1
            )
        ]
        schema = "input_column string, feature_count int, importance double, importance_rank int"
        return create_small_df(self.rows.sparkSession, records, schema)


def fit_on_all(
    facts: DataFrame, settings: ForestSettings = ForestSettings()
) -> FareModel:
    """Fit a model on all trainable rows, without a holdout set."""
    training = TrainingSet.of(
        filter_trainable_rows(facts, settings.amounts), settings.amounts
    )
    return FareModel.fit(training, settings.encoding_of(training.rows), settings)


def measure_errors(model: FareModel, test_df: DataFrame) -> dict:
    """Return train_rows, test_rows, mae and baseline_mae (always predicting the training mean) for ``test_df``."""
    metrics_df = model.predict(repartition_if_small(test_df)).agg(
        F.count("*").alias("test_rows"),
        avg(_absolute_error(col("predicted_fare"))).alias("mae"),
        avg(_absolute_error(lit(model.mean_fare))).alias("baseline_mae"),
    )
    return {"train_rows": model.train_rows, **metrics_df.first().asDict()}


def tune_max_depth(
    facts: DataFrame,
    depths: Sequence[int] = DEPTHS,
    num_folds: int = 3,
    settings: ForestSettings = SMALL_FOREST,
) -> tuple[DataFrame, FareModel]:
    """Cross-validate ``depths``. Return one row per max_depth and the best model refitted on all trainable rows.

    Each fold's training data is prepared once for all depths, and its validation data is scored in a single scan.
    """
    spark = facts.sparkSession
    df = with_folds(
        filter_trainable_rows(facts, settings.amounts), num_folds, settings.seed
    )
    full_training = TrainingSet.of(df, settings.amounts)
    encoding = settings.encoding_of(full_training.rows)

    def sum_fold_errors(fold: int) -> Row:
        training = TrainingSet.of(df.where(col("fold") != fold), settings.amounts)
        scored_df = encoding.encoder.transform(
            repartition_if_small(df.where(col("fold") == fold))
        )
        for depth, model in zip(
            depths, FareModel.fit_depths(training, encoding, settings, depths)
        ):
            scored_df = model.predict_encoded(scored_df).withColumnRenamed(
                "prediction", f"at_{depth}"
            )
        return scored_df.agg(
            *(F.sum(_absolute_error(col(f"at_{depth}"))) for depth in depths)
        ).first()

    fold_errors = run_concurrently(
        spark, [partial(sum_fold_errors, fold) for fold in partition_values(df, "fold")]
    )
    records = [
        {
            "max_depth": depth,
            "scored_rows": full_training.row_count,
            "mae": sum(error_sums) / full_training.row_count,
        }
        for depth, *error_sums in sorted(zip(depths, *fold_errors))
    ]
    best = min(records, key=lambda record: record["mae"])
    report = [{**record, "chosen": record is best} for record in records]
    schema = "max_depth int, scored_rows bigint, mae double, chosen boolean"
    model = FareModel.fit(
        full_training, encoding, replace(settings, max_depth=best["max_depth"])
    )
    return create_small_df(spark, report, schema), model


def run_monthly_backtest(
    facts: DataFrame, settings: ForestSettings = SMALL_FOREST
) -> DataFrame:
    """Return ``measure_errors`` metrics for each test_month after the first, training only on earlier months' runs."""
    spark = facts.sparkSession
    df = filter_trainable_rows(facts, settings.amounts)
    run_date = col("run_date")

    def evaluate_month(test_month: date) -> dict:
        model = fit_on_all(facts.where(run_date < test_month), settings)
        test_df = df.where(
            (run_date >= test_month) & (run_date < add_months(lit(test_month), 1))
        )
        return {"test_month": test_month, **measure_errors(model, test_df)}

    test_months = sorted(
        partition_values(
            df.select(truncate_to_month("run_date").alias("month")).dropna(), "month"
        )
    )[1:]
    records = run_concurrently(
        spark, [partial(evaluate_month, test_month) for test_month in test_months]
    )
    schema = "test_month date, train_rows bigint, test_rows bigint, mae double, baseline_mae double"
    return create_small_df(spark, records, schema)


def evaluate_baselines(facts: DataFrame) -> DataFrame:
    """Fit three simple baselines on earlier months and return their MAE on the latest month of runs."""
    df = filter_trainable_rows(facts)
    latest_month = lit(df.agg(truncate_to_month(F.max("run_date"))).first()[0])
    train_df = df.where(col("run_date") < latest_month)
    test_df = df.where(col("run_date") >= latest_month)
    join_keys = (*ROUTE_COLUMNS, PEAK_INPUT)
    route_lookup = Lookup(
        train_df.groupBy(*join_keys).agg(
            F.sum(TARGET).alias("fares"), F.count("*").alias("bookings")
        ),
        join_keys,
        overall_mean=F.sum("fares") / F.sum("bookings"),
    )
    overall_mean = lit(route_lookup.measures["overall_mean"]).cast("double")
    predictors = {
        "base_plus_tax": col("base_fare") + col("tax_and_surcharge"),
        "overall_mean": overall_mean,
        "route_mean": coalesce(col("fares") / col("bookings"), overall_mean),
    }
    report = [
        {
            "predictor": lit(name),
            "test_rows": F.count("*"),
            "mae": avg(_absolute_error(predicted)),
        }
        for name, predicted in predictors.items()
    ]
    return route_lookup.attach_to(test_df, "left").agg(explode_records(report))


def _absolute_error(predicted: Column) -> Column:
    return F.abs(col(TARGET) - predicted)
