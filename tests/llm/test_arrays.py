"""Test the vectorized text operations against Python's built-in string operations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lawloom.llm import arrays
from lawloom.llm.fitting import SparseFeatures, fit_logistic, sigmoid

TEXTS = st.lists(st.text("abÉé😀민 \n\u00a0._", max_size=25), min_size=1, max_size=6)


def assert_hashes_one_to_one(hashes, rows):
    assert hashes.lengths().tolist() == [len(row) for row in rows]
    pairs = set(
        zip(
            hashes.values.tolist(),
            (value for row in rows for value in row),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans(), st.integers(1, 4))
def test_word_and_ngram_hashes_are_one_to_one(texts, keep_punctuation, n):
    expected = [
        re.findall(r"\S+" if keep_punctuation else r"[^\W_]+", text.lower())
        for text in texts
    ]
    word_hashes = arrays.words(pa.array(texts), keep_punctuation)
    assert_hashes_one_to_one(word_hashes, expected)
    ngrams = [
        [tuple(row[start : start + n]) for start in range(len(row) - n + 1)]
        for row in expected
    ]
    assert_hashes_one_to_one(arrays.hash_ngrams(word_hashes, n), ngrams)


def test_word_hash_is_independent_of_position_in_long_text():
    word_hashes = arrays.words(pa.array(["one " * 50_000 + "x" * 300_000 + " ONE"]))
    assert (
        len(word_hashes.values) == 50_002
        and len(arrays.distinct(word_hashes.values)) == 2
    )


def test_chunking_keeps_every_text_intact():
    texts = ["a" * length for length in (0, 900, 5, 3000, 70, 70)]
    chunks = list(arrays.iter_chunks(pa.array([None, *texts]), size=500))
    assert len(chunks) > 2 and [
        text for chunk in chunks for text in chunk.to_pylist()
    ] == ["", *texts]


def test_logistic_regression_recovers_positive_rate_per_group():
    features = SparseFeatures(20, np.arange(20), np.repeat([0, 1], 10), np.ones(20))
    weights, intercept = fit_logistic(
        features, np.array([1] * 8 + [0] * 9 + [1] * 3), width=2, penalty=1e-6
    )
    assert sigmoid(weights + intercept) == pytest.approx([0.8, 0.3], abs=1e-3)
