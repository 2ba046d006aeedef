"""Positive-unlabelled (PU) learning.

Uses the non-negative variant of the unbiased risk estimator from Kiryo et al. (NeurIPS 2017). The class prior
comes from the best-bin estimator of Garg et al. (NeurIPS 2021).
"""

from collections.abc import Callable

import numpy as np

from fare_engine.llm.learning import Adam, sigmoid

_HIDDEN_UNITS = 32
_STEPS = 600
_BATCH_ROWS = 512
_RATE = 0.01
_DECAY = 0.3
# Confidence margin in standard errors. Penalises thresholds that retain few positives.
_CONFIDENCE_MULTIPLIER = 2.0


class MultilayerPerceptron:
    """A perceptron with one hidden layer. Input features are centred by subtracting ``centre``."""

    def __init__(self, centre: np.ndarray, rng: np.random.Generator):
        self.centre = centre
        self.hidden = rng.normal(0, len(centre) ** -0.5, (len(centre), _HIDDEN_UNITS))
        self.output = rng.normal(0, _HIDDEN_UNITS**-0.5, (_HIDDEN_UNITS, 1))
        self.hidden_bias = np.zeros(_HIDDEN_UNITS)
        self.bias = np.zeros(1)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each row."""
        return self._activations(features) @ self.output[:, 0] + self.bias

    def fit(
        self,
        positive: np.ndarray,
        unlabelled: np.ndarray,
        grad_fn: Callable,
        rng: np.random.Generator,
    ) -> None:
        """Train on mini-batches of both samples. ``grad_fn`` maps their two logit arrays to loss gradients."""
        optimiser = Adam(
            [self.hidden, self.hidden_bias, self.output, self.bias], _RATE, _DECAY
        )
        for _ in range(_STEPS):
            batch = np.concatenate(
                [rng.choice(rows, _BATCH_ROWS) for rows in (positive, unlabelled)]
            )
            activations = self._activations(batch)
            logit_grad = (
                np.concatenate(
                    grad_fn(*np.split(activations @ self.output + self.bias, 2))
                )
                / _BATCH_ROWS
            )
            hidden_grad = logit_grad @ self.output.T * (activations > 0)
            weight_grad = (batch - self.centre).T @ hidden_grad
            optimiser.step(
                [
                    weight_grad,
                    hidden_grad.sum(axis=0),
                    activations.T @ logit_grad,
                    logit_grad.sum(axis=0),
                ]
            )

    def _activations(self, features: np.ndarray) -> np.ndarray:
        return np.maximum((features - self.centre) @ self.hidden + self.hidden_bias, 0)


def fit_ranker(
    positive: np.ndarray, unlabelled: np.ndarray, rng: np.random.Generator
) -> MultilayerPerceptron:
    """Fit a positive-vs-unlabelled model with logistic loss. It ranks rows like a supervised model at any prior."""
    network = MultilayerPerceptron(positive.mean(axis=0), rng)
    network.fit(
        positive,
        unlabelled,
        lambda p_logits, u_logits: (sigmoid(p_logits) - 1, sigmoid(u_logits)),
        rng,
    )
    return network


class CrossFittedRanker:
    """Two rankers, each trained on one of two folds and applied to the other.

    A ranker scores its own training positives too highly, which would bias the prior estimate downwards.
    """

    def __init__(
        self, positive: np.ndarray, unlabelled: np.ndarray, rng: np.random.Generator
    ):
        def exclude_fold(rows: np.ndarray, fold: int) -> np.ndarray:
            training_rows = rows[_assign_folds(rows) != fold]
            return training_rows if len(training_rows) else rows

        self._rankers = [
            fit_ranker(
                exclude_fold(positive, fold), exclude_fold(unlabelled, fold), rng
            )
            for fold in (0, 1)
        ]

    def ranks(self, features: np.ndarray) -> np.ndarray:
        """Return an out-of-fold score from 0 to 1 for each row. Higher means more likely positive."""
        return sigmoid(
            np.choose(
                _assign_folds(features),
                [ranker.logits(features) for ranker in self._rankers],
            )
        )


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives among unlabelled rows from histograms in ascending score order.

    Above a threshold that only positives exceed, the unlabelled tail fraction is the prior times the positive one.
    Lower thresholds overestimate the prior and higher ones are noisy, so the one with the lowest upper bound is used.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    margin = (
        _CONFIDENCE_MULTIPLIER
        * 0.5
        * (positive_counts.sum() ** -0.5 + unlabelled_counts.sum() ** -0.5)
    )
    best_bin = np.argmax(positive_tail / (unlabelled_tail + margin))
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1))


def fit_non_negative_pu(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, rng: np.random.Generator
) -> MultilayerPerceptron:
    """Minimise the non-negative PU risk, starting from a ranker whose predicted positive rate matches the prior."""
    network = fit_ranker(positive, unlabelled, rng)
    network.bias -= np.quantile(network.logits(unlabelled), 1 - prior)
    network.fit(
        positive,
        unlabelled,
        lambda p_logits, u_logits: risk_gradients(p_logits, u_logits, prior),
        rng,
    )
    return network


def risk_gradients(
    positive_logits: np.ndarray, unlabelled_logits: np.ndarray, prior: float
) -> tuple[np.ndarray, ...]:
    """Return gradients of ``prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive))`` for sigmoid loss.

    The second term estimates the loss on negatives, so it only drops below zero through overfitting. In that case
    the update is gradient ascent on that term alone.
    """
    positive_probs = sigmoid(positive_logits)
    unlabelled_probs = sigmoid(unlabelled_logits)
    positive_grad = prior * positive_probs * (1 - positive_probs)
    unlabelled_grad = unlabelled_probs * (1 - unlabelled_probs)
    if unlabelled_probs.mean() - prior * positive_probs.mean() < 0:
        return positive_grad, -unlabelled_grad
    return -2 * positive_grad, unlabelled_grad


def _assign_folds(features: np.ndarray) -> np.ndarray:
    """Assign each row to fold 0 or 1 using its features' lowest bits, so duplicate documents share a fold."""
    return np.bitwise_xor.reduce(features.astype(np.float32).view(np.int32), axis=1) & 1
