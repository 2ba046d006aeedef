"""Fitting the quality classifier to a corpus, and scoring documents with it."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, floor, lit

from fare_engine.llm.batches import (
    make_sliced_arrow_udf,
    flatten_list_array,
    to_list_array,
)
from fare_engine.llm.frames import lot, scratch_tables, bottom_k_sample
from fare_engine.llm.learning import sigmoid
from fare_engine.llm.quality.features import NUM_FEATURES, extract_text_features
from fare_engine.llm.quality.pu_learning import (
    CrossFittedRanker,
    MultilayerPerceptron,
    estimate_prior,
    fit_non_negative_pu,
)

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.3
_RANK_BINS = 1000


@dataclass(frozen=True)
class QualityClassifier:
    """Scores quality from 0 to 1 using only the text. ``prior`` is the estimated fraction of good documents."""

    network: MultilayerPerceptron | None
    prior: float | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        trusted: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train with the documents whose doc_id is in ``trusted`` as positives, and all documents as unlabelled.

        The network is fitted on at most ``max_training_rows`` rows from each set, sampled by hash; the prior is
        estimated from all rows. Null ids are never trusted, and trusted ids are deduplicated. If no document is
        trusted, no model is trained: the prior is None and every text scores 0.5.
        """
        features = make_sliced_arrow_udf(_extract_feature_lists, "array<float>")(
            col("text")
        )
        sample_key = lot("quality", "doc_id", "text")
        features_df = documents.select(
            "doc_id", features.alias("features"), sample_key.alias("lot")
        )
        with scratch_tables(documents.sparkSession) as materialize:
            trusted_ids = materialize(
                trusted.select("doc_id", lit(True).alias("is_trusted")).distinct()
            )
            training_df = materialize(
                features_df.join(trusted_ids, "doc_id", "left").drop("doc_id")
            )
            positive = _sample_features(
                training_df.where("is_trusted"), max_training_rows
            )
            if not len(positive):
                return cls(None, None)
            unlabelled = _sample_features(training_df, max_training_rows)
            rng = np.random.default_rng(seed)
            prior = estimate_prior(
                *_counts_by_rank(
                    training_df, CrossFittedRanker(positive, unlabelled, rng)
                )
            )
        return cls(fit_non_negative_pu(positive, unlabelled, prior, rng), prior)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column computed from the full ``text``, without a shuffle. Null text is scored as empty."""
        return documents.withColumn("score", self._score())

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the rows scoring at least ``min_score``, unchanged. Duplicate rows are all kept or all dropped."""
        return documents.where(self._score() >= min_score)

    def _score(self) -> Column:
        network = self.network
        if network is None:
            return lit(0.5)
        score_udf = make_sliced_arrow_udf(
            lambda texts: pa.array(
                sigmoid(network.logits(extract_text_features(texts)))
            ),
            "double",
        )
        return score_udf(col("text"))


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    return to_list_array(
        extract_text_features(texts).ravel(), np.arange(len(texts) + 1) * NUM_FEATURES
    )


def _to_feature_matrix(feature_lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_list_array(feature_lists)[0].reshape(-1, NUM_FEATURES)


def _sample_features(df: DataFrame, sample_size: int) -> np.ndarray:
    return _to_feature_matrix(
        bottom_k_sample(df, col("lot"), sample_size)
        .toArrow()
        .sort_by("lot")["features"]
    )


def _counts_by_rank(
    df: DataFrame, ranker: CrossFittedRanker
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trusted and total row counts for each bin of the ranker's output."""
    rank_udf = make_sliced_arrow_udf(
        lambda features: pa.array(ranker.ranks(_to_feature_matrix(features))), "double"
    )
    binned = df.select(
        floor(rank_udf(col("features")) * _RANK_BINS).alias("bin"), "is_trusted"
    )
    counts = binned.groupBy("bin").agg(
        count("is_trusted").alias("trusted"), count("*").alias("all")
    )
    histogram = counts.toArrow().sort_by("bin")
    return histogram["trusted"].to_numpy(), histogram["all"].to_numpy()
