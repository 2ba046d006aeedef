"""Train the toxicity classifier on labelled documents, calibrate per-language thresholds and score documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from fare_engine.llm.batches import make_sliced_arrow_udf
from fare_engine.llm.frames import (
    join_derived_columns,
    lot,
    scratch_tables,
    bottom_k_sample,
    stored,
)
from fare_engine.llm.toxicity.network import TextCnn, word_buckets
from fare_engine.scaling.sieve import BloomFilter

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_WORDS = 12_000_000
CALIBRATION_FRACTION = 0.1
DEFAULT_THRESHOLD = 0.3
# Minimum number of calibration documents per class for a language to get its own threshold.
MIN_CALIBRATION_ROWS = 10
_SCORE_BINS = 100
_NUM_FOLDS = 5


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted classifier: a broadcast network with a fixed size of 32 MB and a (lang, threshold) table."""

    network: Broadcast
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        max_training_words: int = MAX_TRAINING_WORDS,
        calibration_share: float = CALIBRATION_FRACTION,
    ) -> "ToxicityClassifier":
        """Train on documents (doc_id, text, lang) and labels (doc_id, toxic as 0 or 1).

        The network is trained on full texts, capped at ``max_training_rows`` (half per class) and
        ``max_training_words`` in total. A ``calibration_share`` fraction of the ids, selected by hash, is held out.
        All labelled documents are used to calibrate the thresholds: training documents with their out-of-fold
        scores, and the rest with the final network's scores. Rows with a null label or id are ignored, and an id
        with conflicting labels is treated as toxic. If the training data has only one class, every text gets that
        label as its score. With no training data, every score is 0.
        """
        is_held_out = lot("calibration", "doc_id") < calibration_share
        valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        with scratch_tables(documents.sparkSession) as materialise:
            unique_labels = materialise(
                valid_labels.groupBy("doc_id").agg(
                    F.max("toxic").cast("int").alias("toxic")
                )
            )
            matched_labels = materialise(
                unique_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
            )
            training_labels = matched_labels.where(~is_held_out)
            sample_df = materialise(
                _balanced_sample(documents, training_labels, max_training_rows)
            )
            sample = _collect_bounded_sample(
                sample_df, max_training_rows, max_training_words
            )
            toxic_fraction = training_labels.agg(avg("toxic")).first()[0]
            out_of_fold_df = documents.sparkSession.createDataFrame(
                _out_of_fold_scores(sample, toxic_fraction)
            )
            broadcast_network = documents.sparkSession.sparkContext.broadcast(
                _fit_network(sample, toxic_fraction)
            )
            scored_df = _calibration_scores(
                documents, matched_labels, broadcast_network, out_of_fold_df
            )
            return cls(broadcast_network, stored(thresholds_by_language(scored_df)))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add the ``score`` of each full ``text``, the ``threshold`` for its ``lang``, and whether it is ``flagged``.

        The score depends only on the text, and null text is treated as empty. Null or uncalibrated languages fall
        back to ``DEFAULT_THRESHOLD``. Duplicate rows are scored independently, and empty input gives empty output.
        """

        def apply_threshold(calibration: Column) -> dict[str, Column]:
            threshold = coalesce(calibration.threshold, lit(DEFAULT_THRESHOLD))
            return {"threshold": threshold, "flagged": col("score") >= threshold}

        scored_df = documents.withColumn("score", _score(self.network))
        return join_derived_columns(
            scored_df,
            col("lang"),
            self.thresholds.withColumnRenamed("lang", "key"),
            apply_threshold,
        )


def thresholds_by_language(
    scored_df: DataFrame, min_rows: int = MIN_CALIBRATION_ROWS
) -> DataFrame:
    """Return the threshold that maximises F1 per language, in steps of 0.01, given (lang, score, toxic) rows.

    Ties are broken by choosing the threshold closest to ``DEFAULT_THRESHOLD``.
    """
    counts = scored_df.groupBy(
        "lang", "toxic", floor(col("score") * _SCORE_BINS).alias("bin")
    ).count()
    candidates = counts.withColumn(
        "step", explode(sequence(lit(1), lit(_SCORE_BINS - 1)))
    )
    is_toxic = col("toxic") == 1
    is_flagged = col("bin") >= col("step")

    def count_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    metrics = candidates.groupBy(
        "lang", (col("step") / _SCORE_BINS).alias("threshold")
    ).agg(
        try_divide(
            2 * count_if(is_toxic & is_flagged),
            count_if(is_toxic) + count_if(is_flagged),
        ).alias("f1"),
        least(count_if(is_toxic), count_if(~is_toxic)).alias("rarer_label"),
    )
    distance_from_default = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    rank_window = Window.partitionBy("lang").orderBy(
        desc("f1"), distance_from_default, "threshold"
    )
    ranked_df = metrics.where(col("rarer_label") >= min_rows).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked_df.where((col("place") == 1) & col("lang").isNotNull()).select(
        "lang", "threshold"
    )


def _score(network: Broadcast) -> Column:
    score_udf = make_sliced_arrow_udf(
        lambda texts: pa.array(network.value.probabilities(word_buckets(texts))),
        "double",
    )
    return score_udf(make_valid_utf8("text"))


def _fit_network(sample: pa.Table, toxic_fraction: float) -> TextCnn:
    network = TextCnn()
    network.fit(
        sample["words"].combine_chunks(), sample["toxic"].to_numpy(), toxic_fraction
    )
    return network


def _out_of_fold_scores(sample: pa.Table, toxic_fraction: float) -> pa.Table:
    """Return each row's sampling key (``lot``) and its ``fold_score`` from a network trained on the other folds."""
    folds = sample["fold"].to_numpy()
    scores = np.zeros(len(sample))
    for fold in np.unique(folds):
        is_held_out = folds == fold
        network = _fit_network(sample.filter(~is_held_out), toxic_fraction)
        scores[is_held_out] = network.probabilities(
            sample["words"].filter(is_held_out).combine_chunks()
        )
    return pa.table({"lot": sample["lot"].to_numpy(), "fold_score": scores})


def _calibration_scores(
    documents: DataFrame,
    labels: DataFrame,
    network: Broadcast,
    out_of_fold_df: DataFrame,
) -> DataFrame:
    """Return (lang, score, toxic) for each labelled document. Scoring precedes the join to avoid shuffling text."""
    doc_id_hash = xxhash64(col("doc_id").cast(documents.schema["doc_id"].dataType))
    candidates = BloomFilter(labels.select(doc_id_hash)).possible(
        documents, doc_id_hash
    )
    scored_df = candidates.select(
        "doc_id", "lang", _row_sampling_key(), _score(network).alias("score")
    )
    joined_df = scored_df.join(broadcast(out_of_fold_df), "lot", "left").join(
        labels, "doc_id"
    )
    return joined_df.select(
        "lang", coalesce("fold_score", "score").alias("score"), "toxic"
    )


def _row_sampling_key() -> Column:
    return lot("order", "doc_id", "text").alias("lot")


def _balanced_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Build a class-balanced sample. At most ``max_rows`` ids are sampled, then broadcast to avoid shuffling text."""
    sampling_key = lot("training", "doc_id")
    non_toxic_df, toxic_df = (
        bottom_k_sample(
            labels.where(col("toxic") == label), sampling_key, max_rows // 2
        )
        for label in (0, 1)
    )
    texts = documents.select("doc_id", "text").join(
        broadcast(non_toxic_df.union(toxic_df)), "doc_id"
    )
    words = make_sliced_arrow_udf(word_buckets, "array<int>")(make_valid_utf8("text"))
    # Assign duplicate texts to the same fold to prevent data leakage into the out-of-fold scores.
    fold = floor(lot("fold", "text") * _NUM_FOLDS)
    sample_df = texts.select(
        _row_sampling_key(), fold.alias("fold"), "toxic", words.alias("words")
    )
    return sample_df.dropDuplicates(["lot"])


def _collect_bounded_sample(
    sample_df: DataFrame, max_rows: int, max_words: int
) -> pa.Table:
    word_counts = (
        sample_df.select("lot", size("words").alias("words"))
        .orderBy("lot")
        .limit(max_rows)
        .toArrow()
        .sort_by("lot")
    )
    selected_keys = word_counts["lot"].to_numpy()[
        np.cumsum(word_counts["words"].to_numpy(), dtype=np.int64) <= max_words
    ]
    return (
        sample_df.where(col("lot") <= float(selected_keys.max(initial=-1)))
        .toArrow()
        .sort_by("lot")
    )
