import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fare_engine.llm.batches import segment_sums, iter_slices
from fare_engine.llm.spans import (
    WHITESPACE,
    byte_class,
    hash_spans,
    look_up,
    find_runs,
    flatten_text_bytes,
)

TEXTS = st.lists(
    st.none()
    | st.text("ab\0é \n", max_size=20)
    | st.text("ab", min_size=30, max_size=70),
    max_size=8,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_spans_respect_text_boundaries_and_hash_without_collisions(texts):
    data, offsets = flatten_text_bytes(
        pa.array(["sliced off", *texts], pa.string())[1:]
    )
    spans = find_runs(look_up(~byte_class(WHITESPACE), data), offsets)
    words = [
        data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    for index, text in enumerate(texts):
        assert words[spans.offsets[index] : spans.offsets[index + 1]] == re.findall(
            r"[^ \n]+", text or ""
        )
    hashes = hash_spans(data, spans).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_slices_preserve_texts_and_exceed_size_limit_by_at_most_one_text(texts):
    batches = [
        batch.to_pylist() for batch in iter_slices(pa.array(texts, pa.string()), 25)
    ]
    assert sum(batches, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in batch[:-1]) < 25 for batch in batches
    )


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
