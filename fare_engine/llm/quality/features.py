"""Language-independent text composition and repetition features."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fare_engine.llm.batches import offsets_to_segment_ids, segment_sums
from fare_engine.llm.spans import (
    WHITESPACE,
    Spans,
    byte_class,
    hash_spans,
    look_up,
    splitmix64_mix,
    find_runs,
    flatten_text_bytes,
)

_PROSE_PUNCTUATION = b".,;:'\"()-"
_BYTE_CLASSES = [
    byte_class(members)
    for members in (
        string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
        string.ascii_uppercase.encode(),
        string.digits.encode(),
        WHITESPACE,
        b"\n",
        _PROSE_PUNCTUATION,
        b"!?",
        string.punctuation.encode().translate(None, _PROSE_PUNCTUATION + b"!?"),
    )
]
_IS_WORD_BYTE = ~byte_class(WHITESPACE)
_WORD_LENGTH_BINS = [(1, 1), (2, 3), (4, 6), (7, 12), (13, 24), (25, np.inf)]
NUM_FEATURES = len(_BYTE_CLASSES) + len(_WORD_LENGTH_BINS) + 6


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_FEATURES`` values from 0 to about 1 for each full text; all are 0 for null or empty text.

    The features are the fractions of each byte class and word length bin, the repetition ratios of words, bigrams
    and lines, and the log-scaled word count. Ratios are square-rooted to better separate small values.
    """
    data, text_offsets = flatten_text_bytes(texts)
    words = find_runs(look_up(_IS_WORD_BYTE, data), text_offsets)
    lines = find_runs(data != ord("\n"), text_offsets)
    word_hashes = hash_spans(data, words)
    word_lengths = words.ends - words.starts
    prev_hashes = np.concatenate([np.zeros(1, np.uint64), word_hashes])
    prev_hashes[words.offsets] = 0
    duplicate_word_ratios, top_word_ratios = _repetition_ratios(word_hashes, words)
    ratios = [
        *(
            _segment_fractions(look_up(class_table, data), text_offsets)
            for class_table in _BYTE_CLASSES
        ),
        *(
            _segment_fractions(
                (word_lengths >= low) & (word_lengths <= high), words.offsets
            )
            for low, high in _WORD_LENGTH_BINS
        ),
        _segment_fractions(word_hashes == prev_hashes[:-1], words.offsets),
        duplicate_word_ratios,
        top_word_ratios,
        _repetition_ratios(splitmix64_mix(prev_hashes[:-1]) + word_hashes, words)[0],
        _repetition_ratios(hash_spans(data, lines), lines)[0],
    ]
    return np.column_stack(
        [*np.sqrt(ratios), np.log1p(np.diff(words.offsets)) / 10]
    ).astype(np.float32)


def _segment_fractions(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(mask, offsets) / np.maximum(np.diff(offsets), 1)


def _repetition_ratios(
    hashes: np.ndarray, spans: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of spans that duplicate any earlier span and the most frequent span."""
    sorted_hashes = hashes.copy()
    for start, end in pairwise(spans.offsets.tolist()):
        sorted_hashes[start:end].sort()
    is_run_start = np.ones(len(sorted_hashes) + 1, bool)
    is_run_start[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_run_start[spans.offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    max_repeats = np.zeros(len(spans.offsets) - 1, np.int64)
    np.maximum.at(
        max_repeats,
        offsets_to_segment_ids(spans.offsets)[run_starts[:-1]],
        np.diff(run_starts) - 1,
    )
    return _segment_fractions(
        ~is_run_start[:-1], spans.offsets
    ), max_repeats / np.maximum(np.diff(spans.offsets), 1)
