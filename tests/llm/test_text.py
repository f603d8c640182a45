"""Tests for vectorized word splitting and hashing against a per-text reference."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.text import Words, slice_batch, hash_windows, build_word_rule
from tests.llm.texts import ascii_lower, split_words

batches = st.lists(
    st.none() | st.text() | st.text("aAé\x00 \n", max_size=40), max_size=8
)


@settings(deadline=None, database=None)
@given(batches)
def test_splitting_matches_regex_and_only_equal_words_share_a_hash(texts):
    expected = [split_words(ascii_lower(text or "")) for text in texts]
    flat_words = [word for doc_words in expected for word in doc_words]

    words = Words.of(
        pa.array(["skipped", *texts], pa.string())[1:], build_word_rule(lower_case=True)
    )

    assert words.strings().to_pylist() == flat_words
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_window_hash_depends_on_every_word_and_word_order():
    windows = [
        np.array(window, np.uint64)
        for width in range(2, 8)
        for window in product([1, 2, 3], repeat=width)
    ]

    assert len({hash_windows(window, len(window)).item() for window in windows}) == len(
        windows
    )


def test_slice_batch_never_splits_a_text():
    texts = ["a" * size for size in (3, 50, 0, 4, 4, 4, 1)] + [None]

    chunks = [chunk.to_pylist() for chunk in slice_batch(pa.array(texts), size=10)]

    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) < 10 for chunk in chunks)
