"""Encode airlines, airports and the other inputs as the model's feature vector."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fare_engine.columns import KEY_COLUMNS
from fare_engine.model.features import (
    AMOUNT_INPUTS,
    PEAK_INPUT,
    TARGET,
    distinct_categories,
)
from fare_engine.scaling.materialize import collect_bounded
from fare_engine.session import create_small_df

FEATURES_COLUMN = "features"
# All category labels are serialized with every task. A higher cardinality indicates corrupt keys.
MAX_CATEGORIES = 100_000


@dataclass(frozen=True)
class Encoding:
    """The categories of each string column, in code point order, and the amount columns passed through unchanged.

    With ``indicators``, each string column is one-hot encoded with its first category dropped. Otherwise, it becomes
    a single categorical feature. In both cases, unseen categories are encoded as the first category.
    """

    categories: Mapping[str, Sequence[str]]
    amounts: Sequence[str] = AMOUNT_INPUTS
    indicators: bool = True

    @classmethod
    def of(
        cls,
        df: DataFrame,
        amounts: Sequence[str] = AMOUNT_INPUTS,
        indicators: bool = True,
        max_categories: int = MAX_CATEGORIES,
    ) -> "Encoding":
        """Build an encoding from trainable rows. Raise ``TooManyValuesError`` if ``max_categories`` is exceeded."""
        pairs = sorted(
            collect_bounded(
                distinct_categories(df), max_categories, "airlines and airports"
            )
        )
        categories = {
            name: [category for column, category in pairs if column == name]
            for name in KEY_COLUMNS
        }
        return cls(categories, amounts, indicators)

    @classmethod
    def from_json(cls, text: str) -> "Encoding":
        """Deserialize an encoding produced by ``to_json``."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize the encoding to JSON for storage with a model."""
        return json.dumps(asdict(self))

    @property
    def feature_counts(self) -> dict[str, int]:
        """The number of features per input column, in feature vector order."""
        encoded_sizes = {
            name: len(self.categories[name]) - 1 if self.indicators else 1
            for name in self._varied
        }
        return (
            dict.fromkeys(KEY_COLUMNS, 0)
            | encoded_sizes
            | dict.fromkeys((*self.amounts, PEAK_INPUT), 1)
        )

    @property
    def bins_needed(self) -> int:
        """The maximum cardinality of any categorical feature."""
        return 2 if self.indicators else max(map(len, self.categories.values()))

    @property
    def stand_ins(self) -> dict[str, str | float | bool]:
        """Placeholder values accepted by the encoder, keyed by input column."""
        return (
            dict.fromkeys(KEY_COLUMNS, "")
            | dict.fromkeys(self.amounts, 0.0)
            | {PEAK_INPUT: False}
        )

    @cached_property
    def encoder(self) -> PipelineModel:
        """The pipeline that adds the sparse ``features`` vector. It is fitted on the schema without reading data."""
        encoded_cols = [f"{name}_slot" for name in self._varied]
        # Values without a label map to an extra last index, which the one-hot encoder drops.
        stages = [
            StringIndexerModel.from_labels(
                list(self.categories[name][1:]), name, index_col, handleInvalid="keep"
            )
            for name, index_col in zip(self._varied, encoded_cols)
        ]
        if encoded_cols and self.indicators:
            index_cols, encoded_cols = encoded_cols, [
                f"{name}_indicators" for name in self._varied
            ]
            stages.append(
                OneHotEncoder(
                    inputCols=index_cols, outputCols=encoded_cols, dropLast=True
                )
            )
        stages.append(
            VectorAssembler(
                inputCols=[*encoded_cols, *self.amounts, PEAK_INPUT],
                outputCol=FEATURES_COLUMN,
            )
        )
        inputs = (lit(value).alias(name) for name, value in self.stand_ins.items())
        return Pipeline(stages=stages).fit(
            SparkSession.active().range(0).select(*inputs)
        )

    def numbering(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table of column_name, category and zero-based category_index."""
        records = [
            {"column_name": name, "category": category, "category_index": index}
            for name, categories in self.categories.items()
            for index, category in enumerate(categories)
        ]
        return create_small_df(
            spark, records, "column_name string, category string, category_index int"
        )

    def training_table(self, df: DataFrame) -> DataFrame:
        """Return the ``features`` vector, its components as readable columns, and the target for each trainable row."""
        return self.encoder.transform(df).select(
            "record_id",
            *(self.category_index(name).alias(f"{name}_index") for name in KEY_COLUMNS),
            col(PEAK_INPUT).cast("int").alias("peak_feature"),
            *self.amounts,
            TARGET,
            lit(sum(self.feature_counts.values())).alias("feature_count"),
            FEATURES_COLUMN,
        )

    def category_index(self, name: str) -> Column:
        """Return the zero-based category index of a string column. Requires rows that are already encoded."""
        if name not in self._varied:
            return lit(0)
        return (col(f"{name}_slot").cast("int") + 1) % len(self.categories[name])

    @property
    def _varied(self) -> list[str]:
        """The string columns with more than one category."""
        return [name for name in KEY_COLUMNS if len(self.categories[name]) > 1]
