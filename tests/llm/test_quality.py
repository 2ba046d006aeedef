"""Tests for the quality classifier's accuracy on unlabelled documents. The junk texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fare_engine.llm.learning import sigmoid
from fare_engine.llm.quality.classifier import QualityClassifier
from fare_engine.llm.quality.features import extract_text_features
from fare_engine.llm.quality.pu_learning import estimate_prior, risk_gradients
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    table,
    with_extra_columns,
    random_words,
)

GOOD, JUNK = 1_400, 600


def random_junk_text(rng: random.Random) -> str:
    words = random_words(rng, rng.randint(20, 200))
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * len(words))]
    )


def ids(spark, doc_ids):
    return table(spark, ((doc_id,) for doc_id in doc_ids), "doc_id bigint")


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts = [
        *(random_prose(rng, rng.randint(20, 200)) for _ in range(GOOD)),
        *(random_junk_text(rng) for _ in range(JUNK)),
    ]
    return with_extra_columns(
        documents(spark, [*enumerate(texts), (None, None)]),
        "features",
        "lot",
        "is_trusted",
    )


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    return QualityClassifier.fit(
        corpus, ids(spark, [*range(GOOD // 2), 0, 0, None, -1]), max_training_rows=1_500
    )


def test_separates_good_from_junk_without_negative_labels(corpus, classifier):
    scored_pdf = classifier.score(corpus.where(f"doc_id >= {GOOD // 2}")).toPandas()
    assert classifier.prior == pytest.approx(GOOD / (GOOD + JUNK), abs=0.05)
    assert ((scored_pdf.score >= 0.3) == (scored_pdf.doc_id < GOOD)).mean() > 0.97


def test_scores_edge_cases_and_long_texts_without_truncation(spark, classifier):
    clean_prefix = random_prose(random.Random(1), 150)
    texts = [clean_prefix, f"{clean_prefix} {'ba | ' * 200_000}", *EDGE_CASE_TEXTS]
    docs_df = with_extra_columns(
        documents(spark, [(None, text) for text in texts * 2]), "score"
    )
    scores = [row.score for row in classifier.score(docs_df).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] > 0.3 > scores[1]
    assert scores[: len(texts)] == pytest.approx(scores[len(texts) :])
    assert_same_rows(
        classifier.keep_good(docs_df),
        [row for row, score in zip(docs_df.collect(), scores) if score >= 0.3],
    )


@pytest.mark.parametrize("rows", [[], [(1, "lone text")], [(2, None)]])
def test_keeps_all_documents_when_training_data_is_insufficient(spark, rows):
    docs_df = documents(spark, rows)
    assert_same_rows(
        QualityClassifier.fit(docs_df, ids(spark, [1])).keep_good(docs_df), rows
    )


def test_features_are_independent_of_other_rows_in_batch():
    texts = [*EDGE_CASE_TEXTS, "one one\none one", "one"]
    unbatched_features = np.concatenate(
        [extract_text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert np.array_equal(extract_text_features(pa.array(texts)), unbatched_features)


def test_estimates_class_prior_from_positive_only_bins():
    positive_counts = np.array([0, 0, 10, 490, 500])
    assert estimate_prior(
        positive_counts, 6 * positive_counts + np.array([3_000, 500, 500, 0, 0])
    ) == pytest.approx(0.6)


@pytest.mark.parametrize("unlabelled_logit", [2.0, -3.0])
def test_non_negative_pu_risk_gradients_match_finite_differences(unlabelled_logit):
    def objective(positive: float, unlabelled: float) -> float:
        negative_risk = sigmoid(unlabelled) - 0.7 * sigmoid(positive)
        return (
            0.7 * sigmoid(-positive) + negative_risk
            if negative_risk >= 0
            else -negative_risk
        )

    logits = np.array([0.5, unlabelled_logit])
    expected = [
        (objective(*logits + step) - objective(*logits - step)) / 2e-6
        for step in np.eye(2) * 1e-6
    ]
    assert np.concatenate(risk_gradients(logits[:1], logits[1:], 0.7)) == pytest.approx(
        expected
    )
