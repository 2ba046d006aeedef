"""A convolutional text classifier in NumPy: hashed word embeddings, filters of several widths, and max pooling."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fare_engine.llm.batches import flatten_list_array, to_list_array
from fare_engine.llm.learning import Adam, sigmoid
from fare_engine.llm.spans import (
    byte_class,
    hash_spans,
    look_up,
    find_runs,
    flatten_text_bytes,
)

BUCKETS = 2**20
DIMENSIONS = 8
FILTER_WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 8
_REACH = max(FILTER_WIDTHS)
# Padding index, appended to each text. No word hashes to this bucket, and its embedding stays zero.
_BLANK = 0
_IS_IN_WORD = byte_class(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
)
_POSITIONS_AT_ONCE = 16_384
_BATCH_TEXTS = 32
_EPOCHS = 2
_MIN_STEPS = 300
_RATE = 0.01
_EMBEDDING_RATE = 0.5


def word_buckets(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into lowercase alphanumeric words and return their hash bucket ids."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, text_offsets = flatten_text_bytes(normalized)
    words = find_runs(look_up(_IS_IN_WORD, data), text_offsets)
    return to_list_array(
        (hash_spans(data, words) % np.uint64(BUCKETS - 1)).astype(np.int32) + 1,
        words.offsets,
    )


class TextCnn:
    """A binary CNN classifier over sequences of word bucket ids. An untrained model predicts 0 for every text."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        # All filters share one weight matrix; narrower filters are masked to zero beyond their width.
        self._is_tap = np.repeat(np.arange(_REACH), DIMENSIONS) < widths[:, None]
        self.embeddings = np.zeros((BUCKETS, DIMENSIONS), np.float32)
        self.filters = (
            self._random.normal(0, 0.2, self._is_tap.shape) * self._is_tap
        ).astype(np.float32)
        self.filter_bias = np.zeros(len(widths))
        self.output = np.zeros(len(widths))
        self.bias = np.full(1, -np.inf)

    def probabilities(self, texts: pa.ListArray) -> np.ndarray:
        """Predict the probability of label 1 for each text, convolving in chunks to bound memory on long texts."""
        windows, offsets = _build_convolution_windows(texts)
        pooled = np.full((len(texts), len(self.filters)), -np.inf)
        for start in range(0, len(windows), _POSITIONS_AT_ONCE):
            feature_maps = self._convolve(windows[start : start + _POSITIONS_AT_ONCE])
            first_text = np.searchsorted(offsets, start, "right") - 1
            text_slice = slice(
                first_text, np.searchsorted(offsets, start + feature_maps.shape[1])
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], chunk_max.T)
        return sigmoid(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.bias
        )

    def fit(
        self, texts: pa.ListArray, labels: np.ndarray, positive_rate: float
    ) -> None:
        """Train on class-balanced batches, then correct the bias for the true class prior ``positive_rate``."""
        indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, indices_by_label)):
            self.bias[:] = np.inf if len(indices_by_label[1]) else -np.inf
            return
        self._start_from_word_counts(texts, labels)
        optimizer = Adam(
            [self.filters, self.filter_bias, self.output, self.bias], _RATE
        )
        for _ in range(max(_MIN_STEPS, _EPOCHS * len(texts) // _BATCH_TEXTS)):
            batch = np.concatenate(
                [
                    self._random.choice(indices, _BATCH_TEXTS // 2)
                    for indices in indices_by_label
                ]
            )
            self._step(texts.take(batch), labels[batch], optimizer)
        self.bias += np.log(positive_rate / (1 - positive_rate))

    def _start_from_word_counts(self, texts: pa.ListArray, labels: np.ndarray) -> None:
        """Initialize the weights from per-label document frequencies.

        Max pooling propagates gradients only to the argmax words, which are arbitrary under random initialization.
        One embedding dimension is therefore seeded with each bucket's evidence for label 1: how far a lower
        confidence bound on its positive rate exceeds the rate of an average word.
        """
        buckets, offsets = flatten_list_array(texts)
        doc_counts = np.zeros((2, BUCKETS), np.float32)
        for label, (start, end) in zip(labels, pairwise(offsets)):
            doc_counts[label, buckets[start:end]] += 1
        seen = np.flatnonzero(doc_counts.any(axis=0))
        positive = doc_counts[1, seen]
        total = doc_counts[:, seen].sum(axis=0)
        base_rate = positive.sum() / max(total.sum(), 1)
        self.embeddings[seen, 0] = 4 * np.maximum(
            _wilson_lower_bound(positive, total) - base_rate, 0
        )
        self.filters[:, 0] = np.abs(self.filters[:, 0]) + 0.3
        self.output[:], self.bias[:] = 0.2, -1

    def _step(self, texts: pa.ListArray, labels: np.ndarray, optimizer: Adam) -> None:
        windows, offsets = _build_convolution_windows(texts)
        max_positions = [
            start + self._convolve(windows[start:end]).argmax(axis=1)
            for start, end in pairwise(offsets)
        ]
        max_windows = windows[np.array(max_positions)]
        inputs = self.embeddings[max_windows].reshape(len(texts), *self.filters.shape)
        features = np.maximum((inputs * self.filters).sum(axis=2) + self.filter_bias, 0)
        logit_grad = (sigmoid(features @ self.output + self.bias) - labels) / len(texts)
        feature_grad = np.outer(logit_grad, self.output) * (features > 0)
        embedding_grad = (feature_grad[:, :, None] * self.filters).reshape(
            -1, DIMENSIONS
        )
        np.subtract.at(
            self.embeddings,
            max_windows.ravel(),
            (_EMBEDDING_RATE * embedding_grad).astype(np.float32),
        )
        self.embeddings[_BLANK] = 0
        filter_grad = (feature_grad[:, :, None] * inputs).sum(axis=0) * self._is_tap
        optimizer.step(
            [
                filter_grad,
                feature_grad.sum(axis=0),
                logit_grad @ features,
                logit_grad.sum(keepdims=True),
            ]
        )

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        return (
            self.filters
            @ self.embeddings.take(windows, axis=0).reshape(len(windows), -1).T
        )


def _build_convolution_windows(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows of bucket ids, sized for the widest filter, and each text's offset into them.

    Padding around each text lets every filter cover all of it, and ensures that empty texts also have windows.
    """
    buckets, offsets = flatten_list_array(texts)
    padded = np.insert(buckets, np.repeat(offsets, _REACH - 1), _BLANK)
    return sliding_window_view(padded, _REACH), offsets + (_REACH - 1) * np.arange(
        len(offsets)
    )


def _wilson_lower_bound(
    successes: np.ndarray, trials: np.ndarray, z_score: float = 3.0
) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = z_score * np.sqrt(
        successes * (trials - successes) / trials + z_score**2 / 4
    )
    return (successes + z_score**2 / 2 - margin) / (trials + z_score**2)
