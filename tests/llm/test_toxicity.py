"""Tests for the toxicity classifier, including held-out accuracy. Made-up words stand in for abusive terms."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fare_engine.llm.toxicity import network
from fare_engine.llm.toxicity.classifier import (
    ToxicityClassifier,
    thresholds_by_language,
)
from fare_engine.llm.toxicity.network import TextCnn, word_buckets
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_prose, table, with_extra_columns

INSULTS = {"en": ["zorblat", "quaggle", "fremp"], "de": ["zwürg", "knäx"]}
DOCUMENTS, LABELLED = 2_400, 1_800


def documents(spark, rows):
    return table(spark, rows, "doc_id bigint, text string, lang string")


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(DOCUMENTS):
        lang = rng.choice(list(INSULTS))
        insult = rng.choice(INSULTS[lang]) if doc_id % 4 == 0 else ""
        rows.append(
            (
                doc_id,
                f"{random_prose(rng, rng.randint(0, 60))} {insult} {random_prose(rng, 20)}",
                lang,
            )
        )
    return with_extra_columns(
        documents(spark, [*rows, rows[0], (None, None, None)]), "toxic", "words", "lot"
    )


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(LABELLED)]
    return ToxicityClassifier.fit(
        corpus,
        labels(spark, [*label_rows, (0, 0), (1, None), (None, 1), (-1, 1)]),
        1_000,
    )


def test_classifies_held_out_documents_accurately(corpus, classifier):
    scored = classifier.score(corpus.where(f"doc_id >= {LABELLED}")).toPandas()
    assert ((scored.score >= 0.3) == (scored.doc_id % 4 == 0)).mean() > 0.98
    assert (scored.flagged == (scored.doc_id % 4 == 0)).mean() > 0.98
    assert {row.lang for row in classifier.thresholds.collect()} == INSULTS.keys()


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, classifier):
    long_text = random_prose(random.Random(1), 100_000)
    documents_df = documents(
        spark,
        [
            (None, text, None)
            for text in (f"{long_text} «ZWÜRG»!", long_text, *EDGE_CASE_TEXTS * 2)
        ],
    )
    scored = classifier.score(
        with_extra_columns(documents_df, "score", "key")
    ).collect()
    assert [row.text[-8:] for row in scored if row.flagged] == ["«ZWÜRG»!"]
    assert len(scored) == documents_df.count() and all(
        0 <= row.score <= 1 and row.threshold == 0.3 for row in scored
    )


@pytest.mark.parametrize(
    ("rows", "known", "expected"), [([], [], []), ([(1, "", "en")], [(1, 1)], [1.0])]
)
def test_too_few_labels_give_a_constant_score(spark, rows, known, expected):
    corpus = documents(spark, rows)
    model = ToxicityClassifier.fit(corpus, labels(spark, known), calibration_share=0)
    assert [row.score for row in model.score(corpus).collect()] == expected


@pytest.mark.parametrize("max_training_rows", [40, 1_000])
def test_calibration_uses_out_of_sample_scores_for_all_labelled_documents(
    spark, monkeypatch, max_training_rows
):
    def thresholds_spy(scored_df):
        calibration_rows.extend(scored_df.collect())
        return thresholds_by_language(scored_df)

    calibration_rows = []
    monkeypatch.setattr(
        "fare_engine.llm.toxicity.classifier.thresholds_by_language", thresholds_spy
    )
    # No two texts share a word, so a model can only predict the label of a text it was trained on.
    documents_df = documents(
        spark,
        [
            (doc_id, f"word{doc_id}", "en" if doc_id < 60 else "de")
            for doc_id in range(120)
        ],
    )
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)])
    model = ToxicityClassifier.fit(documents_df, labels_df, max_training_rows)
    assert {row.lang for row in model.thresholds.collect()} == {"en", "de"}
    non_toxic_scores, toxic_scores = (
        [row.score for row in calibration_rows if row.toxic == label]
        for label in (0, 1)
    )
    assert (len(non_toxic_scores), len(toxic_scores)) == (90, 30)
    assert np.mean(toxic_scores) == pytest.approx(np.mean(non_toxic_scores), abs=0.1)


def test_per_language_thresholds_separate_classes(spark):
    scores_by_lang = {"shy": (0.02, 0.105), "loud": (0.605, 0.9), None: (0.1, 0.9)}
    rows = [
        (lang, score, toxic)
        for lang, scores in scores_by_lang.items()
        for toxic, score in enumerate(scores)
    ] * 10
    scored_df = table(
        spark,
        [*rows, ("rare", 0.9, 1), ("rare", 0.8, 0)],
        "lang string, score double, toxic int",
    )
    assert_same_rows(thresholds_by_language(scored_df), [("shy", 0.1), ("loud", 0.61)])


def test_wide_filters_learn_toxic_bigram_of_non_toxic_words():
    rng = random.Random(2)
    targets = np.arange(2_000) % 2
    phrases = [
        "grum" + (" " if label else f" {random_prose(rng, 4)} ") + "plinth"
        for label in targets
    ]
    features = word_buckets(
        pa.array(
            [
                f"{random_prose(rng, 6)} {phrase} {random_prose(rng, 6)}"
                for phrase in phrases
            ]
        )
    )
    model = TextCnn()
    model.fit(features[:1_600], targets[:1_600], 0.5)
    assert (
        np.mean((model.probabilities(features[1_600:]) > 0.5) == targets[1_600:]) > 0.95
    )


def test_scores_are_independent_of_batching_and_chunk_size(classifier, monkeypatch):
    model = classifier.network.value
    texts = [*EDGE_CASE_TEXTS, random_prose(random.Random(3), 50) + " fremp", "zorblat"]
    unbatched_scores = [
        model.probabilities(word_buckets(pa.array([text], pa.string())))[0]
        for text in texts
    ]
    monkeypatch.setattr(network, "_POSITIONS_AT_ONCE", 7)
    assert model.probabilities(word_buckets(pa.array(texts))) == pytest.approx(
        unbatched_scores, abs=1e-6
    )
