"""Tests that the ordinal quality model recovers known parameters and predicts held-out grades."""

import random

import numpy as np
import pytest

from lawloom.llm.fitting import SparseFeatures
from lawloom.llm.quality import (
    fit_ordinal,
    filter_by_quality,
    train_quality_model,
    with_quality,
)
from tests.llm.support import documents, random_text, table, with_conflicting_columns
from tests.support import collect_sorted_values


def make_ratings_df(spark, rows):
    return table(spark, rows, "doc_id long, grade int")


def generate_graded_text(rng, grade):
    """Generate synthetic text for a grade from 1 to 4, corrupting more words at lower grades."""
    return " ".join(
        word + "$$" * (rng.random() < (4 - grade) * 0.3)
        for word in random_text(rng, 150).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    grades = [1 + i % 4 for i in range(600)]
    ratings_df = make_ratings_df(
        spark, [*enumerate(grades), (0, 1), (1, None), (None, 2), (9999, 3)]
    )
    docs_df = documents(spark, [generate_graded_text(rng, grade) for grade in grades])
    return train_quality_model(
        with_conflicting_columns(docs_df, "grade"),
        with_conflicting_columns(ratings_df, "text"),
        max_rows=500,
    )


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0]
    thresholds = [-1.5, 0.0, 2.5]
    features = rng.standard_normal((20_000, 2))
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted = fit_ordinal(
        SparseFeatures(
            20_000, *np.indices(features.shape).reshape(2, -1), features.ravel()
        ),
        grades,
        0.01,
    )
    assert fitted.weights[:2] == pytest.approx(weights, abs=0.1)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.1)


def test_predicts_grades_for_held_out_texts(spark, model):
    rng = random.Random(6)
    grades = np.arange(200) % 4 + 1
    held_out_df = documents(
        spark, [generate_graded_text(rng, grade) for grade in grades.tolist()]
    )
    predictions = collect_sorted_values(
        with_quality(held_out_df, model, 3),
        "doc_id",
        "expected_grade",
        "tail_probability",
    )
    _, predicted_grades, tail_probs = np.array(predictions).T
    assert np.abs(predicted_grades - grades).mean() < 0.15
    assert ((tail_probs >= 0.5) == (grades >= 3)).mean() >= 0.95
    assert (
        collect_sorted_values(filter_by_quality(held_out_df, model, 3), "doc_id")
        == np.flatnonzero(tail_probs >= 0.5).tolist()
    )


def test_handles_edge_case_rows(spark, model):
    clean_text = random_text(random.Random(7), 150)
    long_text = random_text(random.Random(8), 200_000)
    rows = [(1, None), (2, " "), (3, clean_text), (3, clean_text), (None, long_text)]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "expected_grade"
    )
    scored_df = with_quality(input_df, model, 2)
    assert scored_df.columns == [*input_df.columns, "tail_probability"]
    actual = np.array(
        [
            row[1:]
            for row in collect_sorted_values(
                scored_df, "doc_id", "expected_grade", "tail_probability"
            )
        ]
    )
    assert actual == pytest.approx(
        np.array([(4, 1), (1, 0), (1, 0), (4, 1), (4, 1)]), abs=0.1
    )
    assert with_quality(documents(spark, []), model, 2).isEmpty()


@pytest.mark.parametrize(
    ("rated", "max_entries", "graded"),
    [([], 99, (None, 1.0)), ([(0, 1)], 99, (1.0, 0.0)), ([(0, 1)], 2, (None, 1.0))],
)
def test_handles_empty_or_minimal_training_data(spark, rated, max_entries, graded):
    docs_df = documents(spark, ["some words"])
    model = train_quality_model(
        docs_df, make_ratings_df(spark, rated), max_entries=max_entries
    )
    assert collect_sorted_values(
        with_quality(docs_df, model, 2), "expected_grade", "tail_probability"
    ) == [graded]
