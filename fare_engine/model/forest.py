"""Random forest model for predicting a booking's total fare, bundled with its feature encoding."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fare_engine.model.binning import Bins
from fare_engine.model.encoding import MAX_CATEGORIES, Encoding
from fare_engine.model.features import AMOUNT_INPUTS, TARGET, has_inputs
from fare_engine.model.growing import HISTOGRAM_MEGABYTES, grow_trees
from fare_engine.model.mllib_model import to_mllib_model
from fare_engine.model.splits import SEED
from fare_engine.model.training import TrainingSet
from fare_engine.sources import files

# MLlib caches and scans every one-hot feature of every row, including zeros. That is affordable up to this row count.
_MAX_DENSE_ROWS = 50_000
_VERSION_PREFIX = "version-"
# Contents of a version directory, in write order.
_FOREST = "forest"
_ENCODING = "encoding.json"
_TRAINING = "training.json"
_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class ForestSettings:
    """Feature settings and hyperparameters for the forest. Each level of depth adds a pass over the data.

    Fitting fails if airlines and airports together exceed ``max_categories``, to avoid exhausting task resources.
    """

    amounts: Sequence[str] = AMOUNT_INPUTS
    indicators: bool = True
    tree_count: int = 100
    max_depth: int = 6
    max_bins: int = 256
    features_per_split: str = "all"
    seed: int = SEED
    max_categories: int = MAX_CATEGORIES

    def encoding_of(self, rows: DataFrame) -> Encoding:
        """Build an encoding from the categories in the given trainable rows."""
        return Encoding.of(rows, self.amounts, self.indicators, self.max_categories)

    def regressor(self, encoding: Encoding) -> RandomForestRegressor:
        """Create an MLlib regressor with these settings."""
        return RandomForestRegressor(
            labelCol=TARGET,
            numTrees=self.tree_count,
            maxDepth=self.max_depth,
            maxBins=max(self.max_bins, encoding.bins_needed),
            featureSubsetStrategy=self.features_per_split,
            maxMemoryInMB=HISTOGRAM_MEGABYTES,
            seed=self.seed,
        )


# The total is nearly always base plus tax, so the default inputs leak the target. Without them, trees must separate
# cheap airports from expensive ones, which takes one split on a categorical feature but many on one-hot features.
WITHOUT_FARE_INPUTS = ForestSettings(amounts=(), indicators=False)


@dataclass(frozen=True)
class FareModel:
    """A fitted forest with its feature encoding, training row count and mean training fare.

    The target is centered on that mean, so a tree with an empty bootstrap sample predicts the mean instead of 0.
    """

    encoding: Encoding
    forest: RandomForestRegressionModel
    train_rows: int
    mean_fare: float

    @classmethod
    def fit(
        cls, training: TrainingSet, encoding: Encoding, settings: ForestSettings
    ) -> "FareModel":
        """Fit the forest on a training set."""
        return cls.fit_depths(training, encoding, settings, [settings.max_depth])[0]

    @classmethod
    def fit_depths(
        cls,
        training: TrainingSet,
        encoding: Encoding,
        settings: ForestSettings,
        depths: Sequence[int],
    ) -> list["FareModel"]:
        """Fit one model per depth. For large datasets, grow only the deepest forest and truncate it for the others."""
        regressors = [
            replace(settings, max_depth=depth).regressor(encoding) for depth in depths
        ]
        if _should_train_by_column(training, encoding, settings):
            bins = Bins.of(
                training, encoding, regressors[0].getMaxBins(), settings.seed
            )
            trees = grow_trees(
                training,
                encoding,
                bins,
                settings.tree_count,
                max(depths),
                settings.seed,
            )
            forests = [
                to_mllib_model(training.rows.sparkSession, trees, bins, regressor)
                for regressor in regressors
            ]
        else:
            centered_df = training.ordered_rows.withColumn(
                TARGET, col(TARGET) - training.mean_fare
            )
            forests = [
                regressor.fit(encoding.encoder.transform(centered_df))
                for regressor in regressors
            ]
        return [
            cls(encoding, forest, training.row_count, training.mean_fare)
            for forest in forests
        ]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FareModel":
        """Load the latest complete model version from ``path``."""
        for version in reversed(_list_versions(spark, path)):
            version_dir = f"{path}/{version}"
            if files.exists(spark, f"{version_dir}/{_COMPLETE_MARKER}"):
                encoding = Encoding.from_json(
                    files.read_text(spark, f"{version_dir}/{_ENCODING}")
                )
                training_stats = json.loads(
                    files.read_text(spark, f"{version_dir}/{_TRAINING}")
                )
                return cls(
                    encoding,
                    RandomForestRegressionModel.load(f"{version_dir}/{_FOREST}"),
                    **training_stats,
                )
        raise LookupError(f"no model has been saved to {path}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``.

        The version becomes active only after its completion marker is written, so a failed save leaves the
        previous model in service and readers never load a mix of two versions.
        """
        latest_version = max(
            (int(version.split("-")[1]) for version in _list_versions(spark, path)),
            default=0,
        )
        version_dir = (
            f"{path}/{_VERSION_PREFIX}{latest_version + 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        self.forest.save(f"{version_dir}/{_FOREST}")
        files.write_text(spark, f"{version_dir}/{_ENCODING}", self.encoding.to_json())
        training_stats = {"train_rows": self.train_rows, "mean_fare": self.mean_fare}
        files.write_text(
            spark, f"{version_dir}/{_TRAINING}", json.dumps(training_stats)
        )
        files.write_text(spark, f"{version_dir}/{_COMPLETE_MARKER}", "")

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add scorable (the row has all inputs) and predicted_fare (null if not). Supports streaming DataFrames.

        Unscorable rows get placeholder values instead of a separate branch, so the input is read only once.
        """
        scorable = has_inputs(self.encoding.amounts)
        placeholders = self.encoding.stand_ins
        # Alias the original columns to avoid collisions with the encoder's. Unused columns are still pruned.
        original_names = {
            f"original_{index}": name for index, name in enumerate(rows.columns)
        }
        input_df = rows.select(
            *(
                col(f"`{name.replace('`', '``')}`").alias(alias)
                for alias, name in original_names.items()
            ),
            scorable.alias("scorable"),
            *(
                when(scorable, col(name)).otherwise(value).alias(name)
                for name, value in placeholders.items()
            ),
        )
        scored_df = self.predict_encoded(self.encoding.encoder.transform(input_df))
        predicted = when(col("scorable"), col("prediction"))
        restored_cols = (
            col(alias).alias(name) for alias, name in original_names.items()
        )
        return scored_df.select(
            *restored_cols, "scorable", predicted.alias("predicted_fare")
        )

    def predict_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Add the predicted total fare as ``prediction`` to rows that are already encoded."""
        return self.forest.transform(encoded_df).withColumn(
            "prediction", col("prediction") + self.mean_fare
        )


def _should_train_by_column(
    training: TrainingSet, encoding: Encoding, settings: ForestSettings
) -> bool:
    return (
        encoding.indicators
        and settings.features_per_split == "all"
        and training.row_count > _MAX_DENSE_ROWS
    )


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, path)
        if name.startswith(_VERSION_PREFIX)
    ]
