"""Score text quality using ordinal regression with a cumulative logit link.

A single weight vector over hashed features gives each text a score ``s``. Ordered thresholds map the score to a
distribution over the grades: the probability of a grade above the ``k``-th is ``sigmoid(s - thresholds[k])``.
Scoring is a single pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lawloom.llm import arrays
from lawloom.llm.cluster import map_texts, with_struct_fields
from lawloom.llm.fitting import (
    SparseFeatures,
    collect_features,
    dot,
    sample_labelled_documents,
    minimize,
    sigmoid,
)

_HASH_BITS = 17
_NUM_FEATURES = 1 << _HASH_BITS
_LONG_WORD_LENGTH = 24


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the sorted training ``grades``, thresholds between adjacent grades, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: SparseFeatures) -> np.ndarray:
        """Return ``P(grade >= g)`` for each row and grade ``g``. Rows without features get the lowest grade."""
        scores = features.times(self.weights)
        scores[np.bincount(features.rows, minlength=features.height) == 0] = -np.inf
        return np.column_stack(
            [np.ones(features.height), sigmoid(scores[:, None] - self.thresholds)]
        )


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
    max_rows: int = 8_000,
    max_entries: int = 4_000_000,
    l2_penalty: float = 0.05,
) -> OrdinalModel:
    """Fit weights and thresholds to numeric document ``ratings``, where higher is better.

    Training uses a sample, selected by ID hash, of at most ``max_rows`` ratings and ``max_entries`` feature values.
    Null ratings and ratings with no matching document are ignored. Ratings are not deduplicated.
    """
    sample = sample_labelled_documents(
        documents, ratings, id_col, text_col, grade_col, max_rows
    )
    return fit_ordinal(
        *collect_features(sample, text_features, max_entries), l2_penalty
    )


def with_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add the columns ``expected_grade`` and ``tail_probability``, which is ``P(grade >= min_grade)``.

    Text with no words gets the lowest grade with probability 1. A model trained on no ratings returns a null
    expected grade and a tail probability of 1 for every row.
    """
    return with_struct_fields(
        documents,
        _predict_quality(model, min_grade, text_col),
        ["expected_grade", "tail_probability"],
    )


def filter_by_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    *,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, whose tail probability (see :func:`with_quality`) is at least ``min_probability``."""
    return documents.filter(
        _predict_quality(model, min_grade, text_col)["tail_probability"]
        >= min_probability
    )


def text_features(texts: pa.Array) -> SparseFeatures:
    """Extract hashed features: square-root frequencies of words, suffixes, word lengths and repetition patterns."""
    code_points = arrays.to_code_points(texts)
    normalized = arrays.normalize_code_points(code_points.values)
    starts, ends = arrays.word_bounds(normalized)
    words = arrays.Ragged(
        arrays.hash_spans(normalized, starts, ends),
        np.searchsorted(starts, code_points.offsets),
    )
    rows = words.row_numbers()

    repeat_flags = np.zeros(len(rows), np.int64)
    for lag in (1, 2, 3):
        repeat_flags[lag:] |= (
            (words.values[lag:] == words.values[:-lag]) & (rows[lag:] == rows[:-lag])
        ) << lag
    suffixes = (
        code_points.values[ends - 2].astype(np.int64) << 21
        | code_points.values[ends - 1]
    )
    features = suffixes, np.minimum(ends - starts, _LONG_WORD_LENGTH), repeat_flags
    hashes = [
        arrays.mix64((feature * len(features) + i).view(np.uint64))
        for i, feature in enumerate(features)
    ]

    buckets = (np.stack([words.values, *hashes]) >> (64 - _HASH_BITS)).view(np.int64)
    flat_indices, counts = arrays.value_counts((rows << _HASH_BITS | buckets).ravel())
    rows = flat_indices >> _HASH_BITS
    columns = flat_indices & (_NUM_FEATURES - 1)
    return SparseFeatures(
        len(texts), rows, columns, np.sqrt(counts / words.lengths()[rows])
    )


def fit_ordinal(
    features: SparseFeatures, ratings: np.ndarray, l2_penalty: float
) -> OrdinalModel:
    """Maximize the L2-regularized log-likelihood. Gaps are fitted in log space to keep the thresholds ordered."""
    grades, ranks = np.unique(ratings.astype(float), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(_NUM_FEATURES))

    def get_threshold_gaps(params: np.ndarray) -> np.ndarray:
        return np.append(params[_NUM_FEATURES], np.exp(params[_NUM_FEATURES + 1 :]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:_NUM_FEATURES]
        gaps = get_threshold_gaps(params)
        thresholds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = features.times(weights)
        lower = thresholds[ranks] - scores
        upper = thresholds[ranks + 1] - scores
        losses = (
            np.logaddexp(0.0, -upper)
            + np.logaddexp(0.0, lower)
            - np.log(-np.expm1(lower - upper))
        )
        gap_term = 1 / np.expm1(upper - lower)
        grad_upper = -sigmoid(-upper) - gap_term
        grad_lower = sigmoid(lower) + gap_term
        grad_thresholds = (
            np.bincount(ranks, grad_upper)[:-1] + np.bincount(ranks, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(1.0, gaps[1:])
        grad_weights = (
            features.gradient(-grad_upper - grad_lower, _NUM_FEATURES)
            + l2_penalty * weights
        )
        return losses.sum() + l2_penalty / 2 * dot(weights, weights), np.concatenate(
            [grad_weights, grad_gaps]
        )

    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        solution = minimize(
            objective, np.zeros(_NUM_FEATURES + len(grades) - 1), tolerance=1e-2
        )
    return OrdinalModel(
        grades,
        np.cumsum(get_threshold_gaps(solution)),
        solution[:_NUM_FEATURES].astype(np.float32),
    )


def _predict_quality(model: OrdinalModel, min_grade: float, text_col: str) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        if len(model.grades):
            tail_probs = np.pad(model.tails(text_features(texts)), ((0, 0), (0, 1)))
            expected_grade = -np.diff(tail_probs) @ model.grades
            tail_probability = tail_probs[:, np.searchsorted(model.grades, min_grade)]
        else:
            expected_grade = pa.nulls(len(texts), pa.float64())
            tail_probability = np.ones(len(texts))
        return pa.StructArray.from_arrays(
            [expected_grade, tail_probability], ["expected_grade", "tail_probability"]
        )

    return map_texts(
        text_col,
        predict_batch,
        "struct<expected_grade: double, tail_probability: double>",
    )
